"""Write jobs, streams and round trips over the sf0.01 tables (landing splits are made up here)."""

import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import spark_rows
from riskloom.operators import lookup
from riskloom.plans import jobs, load
from riskloom.session import work_dir
from riskloom.sources import snapshots
from riskloom.sources.tables import tables


def same(a, b):
    return spark_rows(a)[1] == spark_rows(b.select(*a.columns))[1]


def split_landing(src_dir, out_dir, parts):
    """Write bar_files as ``parts`` parquet files of whole landed files, in landed order."""
    table = pq.read_table(f"{src_dir}/bar_files.parquet")
    df = table.to_pandas()
    order = df.groupby("path")["landed_at"].max().sort_values(kind="stable").index.tolist()
    os.makedirs(out_dir)
    for k in range(parts):
        chunk = set(order[k::parts])
        piece = df[df["path"].isin(chunk)]
        pq.write_table(type(table).from_pandas(piece, schema=table.schema, preserve_index=False),
                       f"{out_dir}/bar_files-{k:03d}.parquet")


def test_incremental_load_converges(spark, sf001):
    t = tables(spark, sf001)
    root = work_dir(spark, "test_incremental")
    paths = sorted(r[0] for r in t.bar_files.select("path").distinct().collect())
    first_half = t.bar_files.where(F.col("path").isin(paths[: len(paths) // 2]))
    load.load_incremental(spark, t.tickers, t.daily_prices, first_half, root)
    v2 = load.load_incremental(spark, t.tickers, t.daily_prices, t.bar_files, root)
    full = load.load_bar_files(spark, sf001)
    assert same(full, load.snapshot_history(spark, v2))
    v3 = load.load_incremental(spark, t.tickers, t.daily_prices, t.bar_files, root)
    assert same(load.snapshot_history(spark, v2), load.snapshot_history(spark, v3))


def test_load_is_idempotent(spark, sf001):
    t = tables(spark, sf001)
    v1 = load.load_bars(spark, t.tickers, t.daily_prices, t.bar_files, work_dir(spark, "test_idem"))
    tick = snapshots.read_table(spark, v1, "tickers")
    prices = snapshots.read_table(spark, v1, "daily_prices")
    v2 = load.load_bars(spark, tick, prices, t.bar_files, work_dir(spark, "test_idem2"))
    assert same(load.snapshot_history(spark, v1), load.snapshot_history(spark, v2))


def test_land_raw_bars_round_trip(spark, sf001):
    t = tables(spark, sf001)
    symbols = [r[0] for r in t.tickers.select("symbol").limit(3).collect()]
    back = jobs.land_raw_bars(spark, sf001, symbols=symbols, start="2015-01-01", end="2020-01-01")
    expected = lookup.select_bars(t.daily_prices, t.tickers, symbols, "2015-01-01", "2020-01-01")
    expected = expected.select("symbol", "price_date", *[F.col(c).cast("double").alias(c) for c in
                               ["open_price", "high_price", "low_price", "close_price"]], "volume")
    assert same(expected, back)


def test_compute_risk_metrics_appends(spark, sf001):
    out = jobs.compute_risk_metrics(spark, sf001, calc_date="2026-12-31")
    rows = out.collect()
    assert rows and all(str(r["calc_date"]) == "2026-12-31" for r in rows)


def test_append_keeps_earlier_rows_and_ids_grow(spark, sf001):
    t = tables(spark, sf001)
    target = f"{work_dir(spark, 'test_append')}/risk_metrics"
    t.risk_metrics.write.parquet(target)
    rows = jobs.risk_rows(t.portfolio_holdings, t.tickers, t.daily_prices, "2026-12-31")
    after = jobs.append_risk_metrics(spark, spark.read.parquet(target), rows, target)
    before_ids = {r[0] for r in t.risk_metrics.select("id").collect()}
    new = after.where(~F.col("id").isin(list(before_ids))).collect()
    assert len(new) == rows.count() and min(r["id"] for r in new) > max(before_ids)
    assert same(t.risk_metrics, after.where(F.col("id").isin(list(before_ids))))


def test_export_dashboard_writes_csv_with_header(spark, sf001):
    out = {r["extract"]: r["row_count"] for r in jobs.export_dashboard(spark, sf001).collect()}
    assert out["prices"] == tables(spark, sf001).daily_prices.count()
    assert set(out) == {"prices", "risk_metrics", "volatility_forecasts", "portfolio_holdings"}


def test_extract_tables_counts(spark, sf001):
    out = {r["table_name"]: r["row_count"] for r in jobs.extract_database_tables(spark, sf001).collect()}
    t = tables(spark, sf001)
    assert out["daily_prices"] == t.daily_prices.count() and len(out) == 5


def test_snapshot_without_manifest_is_ignored(spark):
    root = work_dir(spark, f"test_manifest_{uuid.uuid4().hex[:6]}")
    v = snapshots.new_version(root)
    spark.range(3).write.parquet(f"{v}/t")
    assert snapshots.latest_version(spark, root) is None
    snapshots.commit(spark, v, {})
    assert snapshots.latest_version(spark, root) == v
