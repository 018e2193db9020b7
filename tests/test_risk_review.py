"""Risk reviews against the laws that tie them to the risk measures, and a plain walk over each series."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.plans import analytics


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_contributions_sum_to_the_portfolios_risk(spark, folder):
    parts = analytics.risk_contributions(spark, folder).groupBy("portfolio_id").agg(
        F.sum("var_contribution").alias("var"), F.sum("risk_share").alias("share")
    )
    rows = analytics.risk_summary(spark, folder).join(parts, "portfolio_id", "left").collect()
    assert any(r["n_dates"] > 1 for r in rows)
    for r in rows:
        if r["n_dates"] > 1:
            assert r["var"] == pytest.approx(r["param_var_95"], rel=1e-9)
            assert r["share"] == pytest.approx(1)
        else:
            assert r["var"] is None and r["share"] is None


def test_yearly_exceptions_sum_to_the_backtest(spark, folder):
    years = defaultdict(lambda: [0, 0])
    for r in analytics.rolling_var_exceptions_by_year(spark, folder).collect():
        years[r["portfolio_id"]][0] += r["n_tested"]
        years[r["portfolio_id"]][1] += r["n_exceptions"]
        assert (r["exception_rate"] is None) == (r["n_tested"] == 0)
    for r in analytics.var_exceptions(spark, folder).collect():
        assert years[r["portfolio_id"]] == [r["n_tested"], r["n_exceptions"]]


def test_drawdowns_match_a_walk_over_the_series(spark, folder):
    series = defaultdict(list)
    for r in analytics.portfolio_returns(spark, folder).orderBy("price_date").collect():
        series[r["portfolio_id"]].append((r["price_date"], r["portfolio_return"]))
    expected = {}
    for pid, days in series.items():
        level = peak = 0.0
        run = []
        for date, value in [*days, (None, None)]:
            if date is not None:
                level += value
                peak = max(peak, level)
            if date is not None and peak - level > 1e-12:
                run.append((date, level - peak))
                continue
            if run:
                lowest = min(x for _, x in run)
                trough = next(d for d, x in run if x <= lowest + 1e-12)
                expected[pid, run[0][0]] = (trough, date, round(math.exp(lowest) - 1, 9), len(run))
            run = []
    found = analytics.drawdown_episodes(spark, folder).collect()
    assert {(r["portfolio_id"], r["start_date"]): (r["trough_date"], r["recovery_date"], round(r["depth"], 9), r["n_dates"]) for r in found} == expected
    assert expected and len(found) == len(expected)
