"""Panels, latest windows, quantile sketches, equal weights and the daily batch on hand-made bars."""

import datetime as dt
from decimal import Decimal
from math import ceil, floor, log

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features, lookup, portfolio, weights
from riskloom.plans import daily_batch
from riskloom.sources.tables import DAILY_PRICES, PORTFOLIO_HOLDINGS, TICKERS

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
CLOSES = [10 + (i * i) % 17 for i in range(40)]
RETURNS = [log(b / a) for a, b in zip(CLOSES, CLOSES[1:])]


@pytest.fixture(scope="module")
def tickers(spark):
    return spark.createDataFrame([(1, "A", None, None), (2, "B", None, None)], TICKERS)


@pytest.fixture(scope="module")
def prices(spark):
    """A on every day; B on the last two, without a close on the last."""
    rows = [(1, d, *[Decimal(c)] * 4, 100 + i) for i, (d, c) in enumerate(zip(DAYS, CLOSES))]
    rows += [(2, DAYS[-2], *[Decimal(5)] * 4, 7), (2, DAYS[-1], Decimal(5), Decimal(5), Decimal(5), None, None)]
    return spark.createDataFrame(rows, DAILY_PRICES)


def test_panels_hold_the_symbols_of_each_date(prices, tickers):
    closes = {r.price_date: r.closes for r in lookup.price_matrix(prices, tickers).collect()}
    volumes = {r.price_date: r.volumes for r in lookup.volume_matrix(prices, tickers).collect()}
    assert set(closes) == set(volumes) == set(DAYS)
    assert closes[DAYS[0]] == {"A": CLOSES[0]}
    assert closes[DAYS[-2]] == {"A": CLOSES[-2], "B": 5.0}
    assert closes[DAYS[-1]] == {"A": CLOSES[-1], "B": None}
    assert volumes[DAYS[-1]] == {"A": 139.0, "B": None}


def test_latest_window_holds_the_last_rows_oldest_first(prices, tickers):
    (row,) = features.latest_window(prices, tickers).collect()
    assert (row.symbol, row.first_date, row.last_date) == ("A", DAYS[-20], DAYS[-1])
    assert [step[0] for step in row.window] == pytest.approx(RETURNS[-20:])


def test_sketched_quantiles_are_elements_of_the_right_rank(spark, prices, tickers):
    held = spark.createDataFrame([(1, 9, 1, Decimal(1))], PORTFOLIO_HOLDINGS)
    only = prices.where("ticker_id = 1")
    (one,) = portfolio.approx_symbol_var(only, tickers).where("symbol = 'A'").collect()
    (all_held,) = portfolio.approx_historical_var(held, tickers, only).collect()
    n, ordered = len(RETURNS), sorted(RETURNS)
    for found in (one, all_held):
        assert found.n_dates == n
        for value, q in ((found.var_95, 0.05), (found.var_99, 0.01)):
            near = ordered[max(0, floor((n - 1) * q - 0.001 * n)) : ceil((n - 1) * q + 0.001 * n) + 1]
            assert any(value == pytest.approx(x) for x in near)


def test_equal_weights_round_as_python_does(spark):
    found = spark.range(1, 20_002).select("id", weights.equal_weight_col(F.col("id")).cast("double").alias("w")).collect()
    assert [r.id for r in found if r.w != round(1 / r.id, 4)] == []


def test_daily_batch_called_again_reuses_every_stage(spark, sf0001, tmp_path):
    first = daily_batch.run_daily_batch(spark, sf0001, str(tmp_path)).collect()
    again = daily_batch.run_daily_batch(spark, sf0001, str(tmp_path)).collect()
    assert {r.status for r in first} == {"done"}
    assert [(r.stage, "reused", r.location) for r in first] == [tuple(r) for r in again]
