"""Monthly results of two weightings against a plain loop over each portfolio's own returns."""

import datetime as dt
import os

import numpy as np
import pytest

from riskloom.operators import returns as ret
from riskloom.operators.allocation import weighting_backtest
from riskloom.plans import analytics
from riskloom.sources.tables import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_results_are_those_of_a_plain_loop(spark, folder):
    t = tables(spark, folder)
    rows = analytics.weighting_backtest(spark, folder).collect()
    found = {(r["portfolio_id"], r["month"]): r for r in rows}
    assert len(found) == len(rows) > 0
    seen = 0
    for p in {r["portfolio_id"] for r in rows}:
        symbols = sorted(next(r["weights"] for r in rows if r["portfolio_id"] == p))
        own = ret.log_returns(t.daily_prices, t.tickers, symbols).select("price_date", "symbol", "log_return").toPandas()
        x = own.pivot(index="price_date", columns="symbol", values="log_return")[symbols].sort_index()
        months = np.array([d.replace(day=1) for d in x.index])
        for month in sorted(set(months)):
            start = int(np.argmax(months == month))
            if start < 250:
                assert (p, month) not in found
                continue
            r, held, past = found[p, month], x[months == month].to_numpy(), x.iloc[start - 250 : start].to_numpy()
            w = np.array([r["weights"][s] for s in symbols])
            assert w.min() >= 0 and w.sum() == pytest.approx(1, abs=1e-6)
            slope = np.atleast_2d(np.cov(past.T)) @ w
            assert 2 * (w @ slope - slope.min()) <= 1e-4 * (w @ slope) + 1e-12
            assert r["n_dates"] == len(held)
            assert r["min_variance_return"] == pytest.approx((held @ w).sum(), abs=1e-12)
            assert r["equal_return"] == pytest.approx(held.mean(1).sum(), abs=1e-12)
            for c, daily in (("min_variance_vol", held @ w), ("equal_vol", held.mean(1))):
                assert r[c] == (pytest.approx(daily.std(ddof=1), abs=1e-12) if len(held) > 1 else None)
            seen += 1
    assert seen == len(rows)


def test_later_bars_change_no_weights_and_short_histories_have_no_rows(spark, folder):
    t = tables(spark, folder)
    month = dt.date(2020, 3, 1)
    before = {(r["portfolio_id"], r["month"]): r["weights"] for r in analytics.weighting_backtest(spark, folder).collect()}
    # Closes from the month on are changed for the test.
    changed = t.daily_prices.selectExpr(
        "* except (close_price)",
        f"cast(if(price_date >= date'{month}', close_price * (1 + 0.1 * pmod(hash(ticker_id, price_date), 7)), close_price) as decimal(12,4)) as close_price",
    )
    after = {(r["portfolio_id"], r["month"]): r["weights"] for r in weighting_backtest(t.portfolio_holdings, t.tickers, changed).collect()}
    past = [k for k in before if k[1] <= month]
    assert past and all(after[k] == pytest.approx(before[k], abs=1e-12) for k in past)
    assert any(after[k] != before[k] for k in before if k[1] > month)
    assert weighting_backtest(t.portfolio_holdings, t.tickers, t.daily_prices.where("price_date < date'2011-06-01'")).count() == 0
