"""Jobs called again with the same root resume, append or replace; hand-made cases of the merge rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.operators import portfolio
from riskloom.plans import jobs, load
from riskloom.session import checkpoint_root
from riskloom.sources import snapshots
from riskloom.sources.tables import BAR_FILES, DAILY_PRICES, PORTFOLIO_HOLDINGS, TICKERS

DAY = dt.date(2024, 1, 2)


def bars(spark, *rows):
    lines = [(path, 4, str(DAY), close, close, close, close, "10", None, landed) for path, close, landed in rows]
    return spark.createDataFrame(lines, BAR_FILES)


def stored(spark, *rows):
    from decimal import Decimal

    return spark.createDataFrame([(t, DAY, *[Decimal(p)] * 4, 10) for t, p in rows], DAILY_PRICES)


def tickers(spark, *rows):
    return spark.createDataFrame([(i, s, None, None) for i, s in rows], TICKERS)


def test_new_symbols_get_ids_above_those_of_unregistered_bars(spark, tmp_path):
    landed = bars(spark, ("landing/run=1/NEW.csv", "5", dt.datetime(2024, 1, 3)))
    version = load.load_bars(spark, tickers(spark, (1, "OLD")), stored(spark, (1, "1"), (2, "2")), landed, str(tmp_path))
    keys = [r.ticker_id for r in snapshots.read_table(spark, version, "daily_prices").collect()]
    assert len(keys) == len(set(keys)) == 3


def test_pending_file_older_than_a_merged_one_does_not_overwrite_it(spark, tmp_path):
    landed = bars(spark, ("run=2/A.csv", "20", dt.datetime(2024, 1, 4)), ("run=1/A.csv", "10", dt.datetime(2024, 1, 3)))
    version = load.load_incremental(spark, tickers(spark, (1, "A")), stored(spark, (1, "20")), landed, str(tmp_path), ["run=2/A.csv"])
    assert [float(r.close_price) for r in snapshots.read_table(spark, version, "daily_prices").collect()] == [20.0]
    again = load.load_incremental(spark, tickers(spark, (1, "A")), stored(spark, (1, "20")), landed, str(tmp_path))
    assert snapshots.read_table(spark, again, "merged_paths").count() == 2
    assert load.load_incremental(spark, tickers(spark, (1, "A")), stored(spark, (1, "20")), landed, str(tmp_path)) == again


def test_backfilled_sharpe_is_null_without_variation(spark):
    from decimal import Decimal

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    prices = spark.createDataFrame([(1, d, *[Decimal(10 + i % 7)] * 4, 1) for i, d in enumerate(days)], DAILY_PRICES)
    held = spark.createDataFrame([(1, 1, 1, Decimal(0))], PORTFOLIO_HOLDINGS)
    rows = portfolio.backfill_risk_metrics(held, tickers(spark, (1, "A")), prices).collect()
    assert rows and all(r.sharpe_ratio is None for r in rows)


def test_risk_history_accumulates_below_one_root(spark, sf0001, tmp_path):
    root = str(tmp_path)
    before = spark.read.parquet(f"{sf0001}/risk_metrics.parquet").count()
    first = jobs.compute_risk_metrics(spark, sf0001, DAY, root).count()
    second = jobs.compute_risk_metrics(spark, sf0001, DAY, root).count()
    history = spark.read.parquet(f"{root}/risk_metrics")
    assert first == second > 0
    assert history.count() == before + first + second == history.select(F.count_distinct("id")).first()[0]


def test_cluster_session_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default: None)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError):
        checkpoint_root(Session)


@pytest.mark.parametrize("limit", ["-1", "10485760"])
def test_portfolio_returns_with_and_without_broadcast(spark, limit):
    from decimal import Decimal

    prices = spark.createDataFrame([(t, dt.date(2024, 1, d), *[Decimal(t * 10 + d)] * 4, 1) for t in (1, 2) for d in range(1, 6)], DAILY_PRICES)
    held = spark.createDataFrame([(1, 1, 1, Decimal("0.5")), (2, 1, 2, Decimal("0.5")), (3, 2, 1, Decimal(1))], PORTFOLIO_HOLDINGS)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        rows = {(r.portfolio_id, r.price_date.day): r.portfolio_return for r in portfolio.portfolio_returns(held, tickers(spark, (1, "A"), (2, "B")), prices).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    from math import log

    assert len(rows) == 8
    assert rows[2, 3] == pytest.approx(log(13 / 12))
    assert rows[1, 3] == pytest.approx(0.5 * log(13 / 12) + 0.5 * log(23 / 22))
