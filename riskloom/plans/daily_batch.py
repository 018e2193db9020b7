"""The daily batch: load landed bars, reset weights, compute risk, build samples, optionally
train models, forecast if there are any, and export the dashboard extracts.

Each stage writes its output below ``<root>/<stage>`` as a committed version. Running the
batch again with the same root skips stages that already committed, so a batch stopped
midway resumes at the first unfinished stage and reads what earlier stages wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features as feat
from riskloom.operators import volatility_models as vm
from riskloom.operators import weights
from riskloom.operators.portfolio import priced_symbols
from riskloom.plans import jobs, load
from riskloom.plans.models import append_forecasts, train_and_store
from riskloom.plans.models import model_store as stored_model_folder
from riskloom.session import configure, ship_package, work_dir
from riskloom.sources import snapshots
from riskloom.sources.tables import SCHEMAS, tables


class _Stages:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log = spark, root, []

    def run(self, name: str, body) -> str:
        folder = f"{self.root}/{name}"
        done = snapshots.latest_version(self.spark, folder)
        if done is not None:
            self.log.append((name, "reused", done))
            return done
        version = body(folder)
        self.log.append((name, "done", version))
        return version


def daily_batch(
    spark: SparkSession,
    stored_dir: str,
    root: str,
    calc_date: dt.date | str | None = None,
    train: bool = False,
    export: bool = True,
    max_epochs: int = 80,
) -> DataFrame:
    """Run (or resume) the daily batch below ``root``; returns one row per stage."""
    configure(spark)
    ship_package(spark)
    t = tables(spark, stored_dir)
    st = _Stages(spark, root)

    loaded = st.run("load", lambda f: load.load_bars(spark, t.tickers, t.daily_prices, t.bar_files, f))
    tick = snapshots.read_table(spark, loaded, "tickers")
    prices = snapshots.read_table(spark, loaded, "daily_prices")

    def set_weights(folder: str) -> str:
        version = snapshots.new_version(folder)
        w = weights.equal_weight_portfolios(t.portfolio_holdings, tick)
        rows = jobs.holdings_table(w)
        snapshots.write_table(rows, version, "portfolio_holdings")
        snapshots.commit(spark, version, {"stage": "weights"})
        return version

    held = snapshots.read_table(spark, st.run("weights", set_weights), "portfolio_holdings")

    def risk(folder: str) -> str:
        version = snapshots.new_version(folder)
        target = f"{version}/risk_metrics"
        t.risk_metrics.write.mode("errorifexists").parquet(target)
        rows = jobs.risk_rows(held, tick, prices, calc_date)
        jobs.append_risk_metrics(spark, spark.read.parquet(target), rows, target)
        snapshots.commit(spark, version, {"stage": "risk"})
        return version

    risk_version = st.run("risk", risk)
    features = vm.features_for(prices, tick)

    def samples(folder: str) -> str:
        version = snapshots.new_version(folder)
        jobs.store_sequences(feat.sequences_from(features).select("symbol", "price_date", "x", "y"), version)
        snapshots.commit(spark, version, {"stage": "samples"})
        return version

    st.run("samples", samples)
    # Forecasts need models: those trained now, or else those stored by an earlier training.
    model_store = f"{root}/models" if train else stored_model_folder(spark, stored_dir)
    if train:
        st.run("train", lambda f: (train_and_store(spark, features, model_store, max_epochs),
                                   snapshots.latest_version(spark, model_store))[1])
    model_version = snapshots.latest_version(spark, model_store)
    if model_version is not None:
        models = snapshots.read_table(spark, model_version, "models")

        def forecast(folder: str) -> str:
            version = snapshots.new_version(folder)
            target = f"{version}/volatility_forecasts"
            t.volatility_forecasts.write.mode("errorifexists").parquet(target)
            preds = vm.forecast(features, models)
            append_forecasts(spark, spark.read.parquet(target), preds, tick, target)
            status = vm.scorable_symbols(features, priced_symbols(prices, tick), models.select("symbol"))
            snapshots.write_table(status.where("status <> 'scored'"), version, "skipped")
            snapshots.commit(spark, version, {"stage": "forecast"})
            return version

        forecast_version = st.run("forecast", forecast)
        forecasts = spark.read.schema(SCHEMAS["volatility_forecasts"]).parquet(
            f"{forecast_version}/volatility_forecasts")
    else:
        forecasts = t.volatility_forecasts
    if export:
        class _View:
            tickers, daily_prices, portfolio_holdings, volatility_forecasts = tick, prices, held, forecasts
            risk_metrics = spark.read.schema(SCHEMAS["risk_metrics"]).parquet(f"{risk_version}/risk_metrics")

        def export_all(folder: str) -> str:
            version = snapshots.new_version(folder)
            jobs.export_dashboard_to(spark, _View, version)
            snapshots.commit(spark, version, {"stage": "export"})
            return version

        st.run("export", export_all)
    return spark.createDataFrame(st.log, "stage string, status string, location string")


def run_daily_batch(spark: SparkSession, base_dir: str, root: str | None = None, train: bool = False) -> DataFrame:
    """Run the daily batch over ``base_dir``. A second call with the same ``root`` resumes a stopped run."""
    return daily_batch(spark, base_dir, root or work_dir(spark, "run_daily_batch"), train=train)
