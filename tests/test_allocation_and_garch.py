"""Minimum-variance weights against fine grids and optimality, GARCH fits against wide searches."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from riskloom.models import garch, min_variance
from riskloom.operators import returns as ret
from riskloom.operators.allocation import minimum_variance_weights
from riskloom.plans import analytics
from riskloom.sources.tables import SCHEMAS, tables


@pytest.mark.parametrize("k", [2, 3])
def test_weights_are_no_worse_than_any_of_a_fine_grid(k):
    draw = np.random.default_rng(k)
    for _ in range(40):
        x = draw.normal(size=(60, k)) @ draw.normal(size=(k, k)) * 0.01
        cov = np.cov(x.T)
        w = min_variance.least_variance_weights(cov)
        steps = np.arange(401) / 400
        grid = np.array([p for p in itertools.product(steps, repeat=k - 1) if sum(p) <= 1 + 1e-12])
        grid = np.column_stack((grid, 1 - grid.sum(1)))
        least = np.einsum("ij,jk,ik->i", grid, cov, grid).min()
        assert w.min() >= 0 and w.sum() == pytest.approx(1, abs=1e-9)
        assert w @ cov @ w <= 1.0001 * least + 1e-12


def test_weights_of_many_tickers_with_few_dates_are_optimal():
    draw = np.random.default_rng(5)
    for n, k in ((50, 200), (400, 200), (30, 1)):
        cov = np.atleast_2d(np.cov((draw.normal(size=(n, k)) + draw.normal(size=(n, 1))).T * 0.01))
        w = min_variance.least_variance_weights(cov)
        variance = w @ cov @ w
        # By convexity, no weighting is better by more than this gap.
        assert 2 * (variance - (cov @ w).min()) <= 5e-5 * variance + 1e-12
    assert min_variance.least_variance_weights(np.zeros((3, 3))).sum() == 1


def test_portfolio_weights_fit_the_returns_of_their_own_tickers(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = tables(spark, folder)
    found = analytics.minimum_variance_weights(spark, folder).collect()
    assert found
    for portfolio_id in {r["portfolio_id"] for r in found}:
        rows = [r for r in found if r["portfolio_id"] == portfolio_id]
        symbols = [r["symbol"] for r in rows]
        own = ret.log_returns(t.daily_prices, t.tickers, symbols).select("price_date", "symbol", "log_return").toPandas()
        x = own.pivot(index="price_date", columns="symbol", values="log_return")[symbols]
        w = np.array([r["weight"] for r in rows])
        assert {r["n_dates"] for r in rows} == {len(x)}
        assert [r["volatility"] for r in rows] == [pytest.approx((x @ w).std(ddof=1), rel=1e-9)] * len(rows)
        slope = np.atleast_2d(np.cov(x.T)) @ w
        assert 2 * (w @ slope - slope.min()) <= 1e-4 * (w @ slope) + 1e-12


def test_portfolios_with_repeated_tickers_one_ticker_or_few_dates(spark):
    # Prices are made up for the test.
    closes = {1: [10, 11, 10, 12], 2: [5, 5, 6, 5], 3: [7, 8]}
    days = [dt.date(2026, 1, d) for d in (5, 6, 7, 8)]
    bars = [(t, d, None, None, None, c, None) for t, own in closes.items() for d, c in zip(days, own, strict=False)]
    prices = spark.createDataFrame(bars, "ticker_id long, price_date date, open_price int, high_price int, low_price int, close_price int, volume long")
    tickers = spark.createDataFrame([(i, f"T{i}", None, None) for i in (1, 2, 3, 4)], SCHEMAS["tickers"])
    held = [(1, 1), (1, 1), (1, 2), (1, 4), (1, 99), (2, 1), (3, 3), (4, 1), (4, 3), (5, 4)]
    holdings = spark.createDataFrame([(i, p, t, None) for i, (p, t) in enumerate(held)], SCHEMAS["portfolio_holdings"])
    found = {(r["portfolio_id"], r["symbol"]): r for r in minimum_variance_weights(holdings, tickers, prices).collect()}
    assert set(found) == {(1, "T1"), (1, "T2"), (2, "T1")}
    assert found[2, "T1"]["weight"] == 1 and found[2, "T1"]["n_dates"] == 3
    assert minimum_variance_weights(holdings.where("false"), tickers, prices).count() == 0


def series(omega, alpha, beta, n, seed):
    draw, h, out = np.random.default_rng(seed), omega / (1 - alpha - beta), []
    for z in draw.normal(size=n):
        out.append(z * np.sqrt(h))
        h = omega + alpha * out[-1] ** 2 + beta * h
    return np.array(out)


def plain_likelihood(r, omega, alpha, beta):
    e = r - r.mean()
    h, total = np.mean(e**2), 0.0
    for x in e:
        total -= 0.5 * (np.log(2 * np.pi) + np.log(h) + x * x / h)
        h = omega + alpha * x * x + beta * h
    return total, np.sqrt(h)


@pytest.mark.parametrize(("omega", "alpha", "beta", "n"), [(2e-6, 0.08, 0.9, 800), (1e-4, 0.0, 0.0, 300), (5e-5, 0.6, 0.1, 400), (1e-7, 0.02, 0.979, 500), (3e-5, 0.3, 0.0, 100)])
def test_no_wide_search_beats_the_fit(omega, alpha, beta, n):
    r = series(omega, alpha, beta, n, n)
    found = garch.fit(r)
    own, after = plain_likelihood(r, found["omega"], found["alpha"], found["beta"])
    assert found["log_likelihood"] == pytest.approx(own, abs=1e-6)
    assert found["next_volatility"] == pytest.approx(after)
    level = np.mean((r - r.mean()) ** 2)
    assert found["omega"] >= 1e-6 * level * (1 - 1e-9) and min(found["alpha"], found["beta"]) >= 0
    assert found["alpha"] + found["beta"] <= 0.9999 + 1e-12
    draw = np.random.default_rng(1)
    memory = 1 - np.exp(draw.uniform(np.log(1e-4), 0, 40_000))
    part = draw.uniform(0, 1, 40_000)
    around = np.abs(np.array([found["omega"], found["alpha"], found["beta"]]) * draw.normal(1, 0.05, (20_000, 3)))
    a, b = np.append(memory * part, around[:, 1]), np.append(memory * (1 - part), around[:, 2])
    w = np.append(np.exp(draw.uniform(np.log(1e-6), np.log(3), 40_000)) * level, np.maximum(around[:, 0], 1e-6 * level))
    allowed = a + b <= 0.9999
    others, _ = garch.log_likelihoods((r - r.mean()) ** 2, w[allowed], a[allowed], b[allowed])
    assert found["log_likelihood"] >= others.max() - 0.05


def test_scaling_prices_changes_no_fit_and_equal_returns_have_none():
    r = series(2e-6, 0.1, 0.85, 300, 9)
    assert garch.fit(np.full(200, 0.01)) is None
    first, again = garch.fit(r), garch.fit(r + 1e-17)
    assert first == pytest.approx(again, rel=1e-6)


def test_symbols_with_few_returns_have_no_model(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(d) for d in range(130)]
    draw = np.random.default_rng(3)
    closes = {1: 100 * np.exp(np.cumsum(draw.normal(0, 0.01, 130))), 2: np.full(130, 5.0), 3: np.full(90, 5.0)}
    bars = [(t, d, float(c), 1) for t, own in closes.items() for d, c in zip(days, own, strict=False)]
    prices = spark.createDataFrame(bars, "ticker_id long, price_date date, close_price double, volume long")
    for c in ("open_price", "high_price", "low_price"):
        prices = prices.withColumn(c, prices["close_price"])
    tickers = spark.createDataFrame([(i, f"T{i}", None, None) for i in closes], SCHEMAS["tickers"])
    from riskloom.operators.garch import garch_volatility

    found = {r["symbol"]: r for r in garch_volatility(prices, tickers).collect()}
    assert set(found) == {"T1", "T2"}
    assert found["T1"]["n_returns"] == 129 and found["T1"]["next_volatility"] > 0
    assert tuple(found["T2"])[2:] == (None,) * 5
