"""Version history against reloads of the files landed so far, and past risk against the history rebuilt for its time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import versions
from riskloom.plans import audit
from riskloom.sources.tables import BAR_FILES, SCHEMAS


def known_at(history, moment):
    """The bars current at a time."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


@pytest.fixture(scope="module")
def lines(spark):
    """Landed lines made up for the test: revisions, repeats in one file, files that land together, nulls."""
    first, second, third = (dt.datetime(2026, 1, d) for d in (5, 6, 7))

    def line(path, no, date, close, opened="1", high="9", at=first):
        return (path, no, date, close, high, "0.5", opened, "100", "x", at)

    rows = [
        line("run=a/AA.csv", 4, "2026-01-02", "2"), line("run=a/AA.csv", 5, "2026-01-02", "3"),
        line("run=b/AA.csv", 4, "2026-01-02", "3.00004", high="8", at=second), line("run=c/AA.csv", 4, "2026-01-02", None, at=third),
        line("run=d/AA.csv", 4, "2026-01-02", None, opened="1.5", at=third), line("run=b/BB.csv", 4, "2026-01-05", None, at=second),
        line("run=c/BB.csv", 4, "2026-01-05", None, high="7", at=third), line("run=a/MUCHTOOLONG.csv", 4, "2026-01-02", "2"),
        ("run=a/AA.csv", 2, "Ticker", "AA", "AA", "AA", "AA", "AA", None, first),
    ]
    return spark.createDataFrame(rows, BAR_FILES).repartition(4)


def test_versions_of_each_bar_by_hand(lines):
    found = sorted(versions.bar_versions(lines).collect())
    short = [(r.symbol, r.valid_from.day, r.valid_to and r.valid_to.day, *(None if x is None else float(x) for x in (r.open_price, r.high_price, r.close_price))) for r in found]
    assert short == [("AA", 5, 7, 1.0, 9.0, 3.0), ("AA", 7, None, 1.5, 9.0, None), ("BB", 6, None, 1.0, 9.0, None)]


def test_a_bad_date_fails_the_history(spark, lines):
    bad = spark.createDataFrame([("run=a/AA.csv", 9, "soon", "2", "2", "2", "2", "1", "x", dt.datetime(2026, 1, 5))], BAR_FILES)
    with pytest.raises(Exception, match="bad bar date"):
        versions.bar_versions(lines.union(bad)).collect()


def test_runs_that_knew_the_same_share_one_state(spark, lines):
    history = versions.bar_versions(lines)
    runs = [(i, p, None, None, None, None, at) for i, p, at in [
        (1, 7, dt.datetime(2026, 1, 5)), (2, 7, dt.datetime(2026, 1, 5, 12)), (3, 7, dt.datetime(2026, 1, 6, 1)), (4, 7, dt.datetime(2026, 1, 4)),
        (5, None, dt.datetime(2026, 1, 6)), (6, 7, None), (7, 8, dt.datetime(2026, 1, 8)),
    ]]
    metrics = spark.createDataFrame(runs, SCHEMAS["risk_metrics"])
    tickers = spark.createDataFrame([(1, "AA", None, None), (2, "BB", None, None)], SCHEMAS["tickers"])
    holdings = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 8, 1), (4, 8, 1)], "id long, portfolio_id long, ticker_id long").withColumn("weight", F.lit(0.5).cast("decimal(5,4)"))
    held = versions.known_portfolios(metrics, holdings, tickers, history)
    assert {r["id"]: r["state"] for r in held.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 7: 7}
    found = versions.risk_as_known(held, versions.known_bars(held, history)).collect()
    # Nothing had landed before run 4, and portfolio 8 holds a ticker twice.
    assert {r["id"]: r["n_dates"] for r in found} == {1: 0, 2: 0, 3: 0}
