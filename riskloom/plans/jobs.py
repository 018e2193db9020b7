"""Jobs that append to the stored history or write tables and extracts.

Appends add new part files to a table folder and never rewrite earlier rows. Whole-table
replacements and extracts are written as new committed versions (see
:mod:`riskloom.sources.snapshots`), so the newest committed version is the current one
and nothing earlier is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import portfolio, reports, weights
from riskloom.session import configure, work_dir
from riskloom.sources import snapshots
from riskloom.sources.csv_io import write_csv_extract
from riskloom.sources.tables import SCHEMAS, STORED_TABLES, read_table, tables


def next_ids(existing: DataFrame) -> Column:
    """Distinct ids above the largest existing id, with gaps: each task numbers its own rows."""
    max_id = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return (max_id + 1 + F.monotonically_increasing_id()).cast("long")


def open_history(spark: SparkSession, stored: DataFrame, target: str) -> tuple[DataFrame, int]:
    """The append-only table at ``target`` and its largest id; a new one begins with the ``stored`` rows."""
    try:
        history = spark.read.schema(stored.schema).parquet(target)
    except AnalysisException:
        stored.write.parquet(target)
        history = spark.read.schema(stored.schema).parquet(target)
    return history, history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def risk_rows(
    holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame, calc_date: dt.date | str | None = None
) -> DataFrame:
    """One run row per portfolio: historical VaR 95/99 and Sharpe rounded to 6 places."""
    summary = portfolio.risk_summary(holdings, tickers, daily_prices)
    date = F.current_date() if calc_date is None else F.lit(calc_date).cast("date")

    def metric(c: str) -> Column:
        return F.round(F.col(c), 6).try_cast("decimal(10,6)").alias(c)

    return summary.select(
        "portfolio_id", date.alias("calc_date"), metric("var_95"), metric("var_99"), metric("sharpe_ratio")
    )


def append_risk_metrics(
    spark: SparkSession,
    risk_metrics: DataFrame,
    new_rows: DataFrame,
    target: str,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Append run rows with fresh ids (above every existing id) and the run time to ``target``."""
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    ids = next_ids(risk_metrics)
    out = new_rows.select(ids.alias("id"), "portfolio_id", "calc_date", "var_95", "var_99", "sharpe_ratio",
                          stamp.alias("created_at"))
    out.write.mode("append").parquet(target)
    return spark.read.schema(SCHEMAS["risk_metrics"]).parquet(target)


def compute_risk_metrics(
    spark: SparkSession, base_dir: str, calc_date: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Compute each portfolio's run row and append it to the risk history below ``root``.

    The history begins with the stored runs and grows with every call that names the same root.
    """
    configure(spark)
    t = tables(spark, base_dir)
    target = f"{root or work_dir(spark, 'compute_risk_metrics')}/risk_metrics"
    history, last = open_history(spark, t.risk_metrics, target)
    rows = risk_rows(t.portfolio_holdings, t.tickers, t.daily_prices, calc_date)
    written = append_risk_metrics(spark, history, rows, target)
    new = written.where(F.col("id") > last)
    return new.select("portfolio_id", "calc_date", "var_95", "var_99", "sharpe_ratio")


def holdings_table(rows: DataFrame, portfolio_id: Column | None = None) -> DataFrame:
    """Holdings rows with fresh ids from (portfolio_id, ticker_id, weight) rows; ``portfolio_id``
    sets the portfolio of rows that have none. Ids are distinct and have gaps."""
    if portfolio_id is not None:
        rows = rows.withColumn("portfolio_id", portfolio_id.cast("long"))
    ids = F.monotonically_increasing_id() + 1
    return rows.select(ids.alias("id"), F.col("portfolio_id").cast("long"), "ticker_id", "weight")


def set_equal_weights(spark: SparkSession, base_dir: str, portfolio_id: int = 1, root: str | None = None) -> DataFrame:
    """Replace the single portfolio's holdings with every registered ticker at equal weight."""
    configure(spark)
    t = tables(spark, base_dir)
    if t.tickers.isEmpty():
        return t.portfolio_holdings.select("ticker_id", "weight")
    w = weights.set_equal_weights(t.tickers, t.portfolio_holdings)
    version = snapshots.new_version(root or work_dir(spark, "set_equal_weights"))
    written = snapshots.write_table(holdings_table(w, F.lit(portfolio_id)), version, "portfolio_holdings")
    snapshots.commit(spark, version, {"job": "set_equal_weights"})
    return written.select("ticker_id", "weight")


def equal_weight_portfolios(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Reset every portfolio to equal weights over the distinct registered tickers it holds, in one write."""
    configure(spark)
    t = tables(spark, base_dir)
    w = weights.equal_weight_portfolios(t.portfolio_holdings, t.tickers)
    version = snapshots.new_version(root or work_dir(spark, "equal_weight_portfolios"))
    written = snapshots.write_table(holdings_table(w), version, "portfolio_holdings")
    snapshots.commit(spark, version, {"job": "equal_weight_portfolios"})
    return written.select("portfolio_id", "ticker_id", "weight")


def store_sequences(samples: DataFrame, version: str) -> DataFrame:
    """Write samples clustered by symbol, in date order, and a per-symbol count report.

    Samples come from windows over each ticker, so that a symbol's samples are in one partition already.
    """
    clustered = samples.sortWithinPartitions("symbol", "price_date")
    clustered.write.mode("errorifexists").parquet(f"{version}/sequences")
    stored = samples.sparkSession.read.schema(samples.schema).parquet(f"{version}/sequences")
    counts = stored.groupBy("symbol").agg(F.count("*").alias("n_samples"))
    snapshots.write_table(counts, version, "sample_counts")
    return stored


def prepare_sequences(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the default training samples and store them as a table clustered by symbol."""
    configure(spark)
    t = tables(spark, base_dir)
    samples = feat.build_sequences(t.daily_prices, t.tickers)
    version = snapshots.new_version(root or work_dir(spark, "prepare_sequences"))
    stored = store_sequences(samples, version)
    snapshots.commit(spark, version, {"job": "prepare_sequences"})
    return stored


EXTRACTS: dict[str, Callable] = {
    "prices": lambda t: reports.export_prices(t.daily_prices, t.tickers),
    "risk_metrics": lambda t: reports.export_risk_metrics(t.risk_metrics),
    "volatility_forecasts": lambda t: reports.export_forecasts(t.volatility_forecasts, t.tickers),
    "portfolio_holdings": lambda t: reports.export_holdings(t.portfolio_holdings, t.tickers),
}


def _export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = EXTRACTS[name](tables(spark, base_dir))
    write_csv_extract(df, f"{work_dir(spark, 'exports')}/{name}")
    return df


def export_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir, "prices")


def export_risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir, "risk_metrics")


def export_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir, "volatility_forecasts")


def export_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir, "portfolio_holdings")


def export_dashboard_to(spark: SparkSession, t, root: str) -> DataFrame:
    """Write the four extracts below ``root`` (a new version of each) and count their rows."""
    counts = []
    for name, build in EXTRACTS.items():
        written = write_csv_extract(build(t), f"{root}/{name}")
        counts.append((name, written))
    return spark.createDataFrame(counts, "extract string, row_count bigint")


def export_dashboard(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the four extracts below ``root``, where each replaces the one of an earlier call."""
    configure(spark)
    return export_dashboard_to(spark, tables(spark, base_dir), root or work_dir(spark, "export_dashboard"))


def extract_tables(
    spark: SparkSession, read: Callable[[str], DataFrame], target_root: str, names=STORED_TABLES
) -> DataFrame:
    """Copy each table whole, cast to its declared schema, into a new committed version.

    ``read(name)`` returns the source table; :func:`riskloom.sources.jdbc.jdbc_reader`
    gives one that reads a database table in parallel key ranges.
    """
    version = snapshots.new_version(target_root)
    counts = []
    for name in names:
        src = read(name)
        typed = src.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        written = snapshots.write_table(typed, version, name)
        counts.append((name, written.count()))
    snapshots.commit(spark, version, {"job": "extract_database_tables"})
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def extract_database_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the five stored tables of ``base_dir`` into typed Parquet tables below the work folder."""
    configure(spark)
    return extract_tables(spark, lambda n: read_table(spark, base_dir, n), work_dir(spark, "extract_database_tables"))


def land_bars(spark: SparkSession, bars: DataFrame, landing_root: str, run_tag: str | None = None) -> DataFrame:
    """Write each symbol's bars as ``<landing_root>/run=<tag>/<SYMBOL>.csv`` in the vendor layout
    and return the files read back as typed bars.

    Every run lands into its own run folder, so a symbol's newer file supersedes its older
    one for readers that take the latest run, without deleting anything.
    """
    from riskloom.sources.csv_io import write_vendor_files
    from riskloom.sources.landing import read_bar_csv_folder, read_raw_bars

    tag = run_tag or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H%M%S%f")
    run_dir = f"{landing_root}/run={tag}"
    write_vendor_files(spark, bars, run_dir)
    back = read_raw_bars(read_bar_csv_folder(spark, run_dir))
    return back.select(
        "symbol", "price_date",
        F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume",
    )


def land_raw_bars(
    spark: SparkSession, base_dir: str, symbols=None, start=None, end=None, root: str | None = None
) -> DataFrame:
    """Land the selected stored bars as vendor-layout CSV files and read them back.

    Calls that name the same ``root`` share one landing, where a symbol's newest file counts.
    """
    from riskloom.operators.lookup import select_bars

    configure(spark)
    t = tables(spark, base_dir)
    bars = select_bars(t.daily_prices, t.tickers, symbols, start, end)
    return land_bars(spark, bars, f"{root or work_dir(spark, 'land_raw_bars')}/landing")
