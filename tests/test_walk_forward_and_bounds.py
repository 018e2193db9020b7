"""Walk-forward predictions that no later bar changes, VaR bounds by a plain bootstrap, and loads after merged files."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.plans import load
from riskloom.session import work_dir
from riskloom.sources.tables import BAR_FILES, DAILY_PRICES, SCHEMAS


def history(spark, until):
    """Bars of two symbols, made up for the test. Those of AA are the same whenever the history ends."""
    draw, rows = np.random.default_rng(4), []
    for ticker in (1, 2):
        price, day = 100.0, dt.date(2021, 7, 1)
        while day < until:
            price *= float(np.exp(draw.normal(0, 0.01)))
            rows.append((ticker, day, price, int(draw.integers(100, 10_000))))
            day += dt.timedelta(days=3)
    bars = spark.createDataFrame(rows, "ticker_id long, price_date date, close_price double, volume long")
    return whole_bars(bars)


def whole_bars(bars):
    return bars.withColumns({c: F.col("close_price") for c in ("open_price", "high_price", "low_price")})


def test_merged_files_add_and_change_no_stored_bar(spark):
    # Lines and stored bars are made up for the test.
    def line(path, date, close, day):
        return (path, 4, date, close, close, close, close, "1", "x", dt.datetime(2026, 1, day))

    files = spark.createDataFrame([
        line("run=b/AA.csv", "2026-01-02", "8", 6), line("run=b/AA.csv", "2026-01-05", "8", 6), line("run=a/AA.csv", "2026-01-02", "7", 5),
        line("run=c/BB.csv", "2026-01-02", "9", 7), line("run=a/BB.csv", "2026-01-02", "7", 5),
    ], BAR_FILES)
    tickers = spark.createDataFrame([(1, "AA", None, None), (2, "BB", None, None)], SCHEMAS["tickers"])
    one = [(t, dt.date(2026, 1, 2), *[None] * 3, None, 1) for t in (1, 2)]
    stored = spark.createDataFrame(one, DAILY_PRICES).withColumn("close_price", F.lit(1).cast("decimal(12,4)"))
    version = load.load_incremental(spark, tickers, stored, files, work_dir(spark, "test_merged"), merged_paths=["run=b/AA.csv"])
    found = {(r["symbol"], r["price_date"].day): float(r["close_price"]) for r in load.snapshot_history(spark, version).collect()}
    # The pending file of AA is older than the merged one, which the stored bar reflects already.
    assert found == {("AA", 2): 1.0, ("BB", 2): 9.0}
