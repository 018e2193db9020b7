"""The tree of correlated symbols against one built from all pairs, with one block and with many."""

import datetime as dt

import numpy as np
import pytest

from riskloom.operators import correlation_tree as tree
from riskloom.operators.returns import log_returns
from riskloom.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def made_up(spark):
    # Prices are made up for the test: three groups, flat, short and late histories, and one with gaps.
    draw = np.random.default_rng(3)
    days = [dt.date(2025, 1, 1) + dt.timedelta(d) for d in range(200)]
    common = draw.normal(0, 0.02, (3, 200))
    bars = []
    for t in range(1, 25):
        closes = 50 * np.exp(np.cumsum(common[t % 3] + draw.normal(0, 0.015, 200)))
        span = {20: days[:50], 21: days[:90], 22: days[120:]}.get(t, days)
        for d, c in zip(days, np.full(200, 5.0) if t == 19 else closes, strict=True):
            if d in span and (t != 7 or d.day % 9):
                bars.append((t, d, None, None, None, float(c), None))
    prices = spark.createDataFrame(bars, "ticker_id long, price_date date, open_price double, high_price double, low_price double, close_price double, volume long")
    return prices, spark.createDataFrame([(i, f"T{i}", None, None) for i in range(1, 25)], SCHEMAS["tickers"])


@pytest.mark.parametrize("block", [256, 5])
def test_links_are_those_of_a_tree_over_all_pairs(made_up, monkeypatch, block):
    monkeypatch.setattr(tree, "BLOCK", block)
    x = log_returns(*made_up, align="symbol").toPandas().pivot(index="price_date", columns="symbol", values="log_return")
    pairs = []
    for a in x.columns:
        for b in x.columns:
            both = x[[a, b]].dropna() if a < b else x[:0]
            if len(both) >= 60 and both[a].nunique() > 1 and both[b].nunique() > 1:
                pairs.append((float(np.corrcoef(both[a], both[b])[0, 1]), a, b, len(both)))
    group, expected = {s: {s} for s in x.columns}, {}
    for c, a, b, n in sorted(pairs, reverse=True):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for s in group[b]:
                group[s] = group[a]
            expected[a, b] = (pytest.approx(c, abs=1e-9), n)
    rows = tree.correlation_tree(*made_up).collect()
    found = {(r["symbol_a"], r["symbol_b"]): (r["correlation"], r["n_dates"]) for r in rows}
    assert found == expected and len(rows) == len(found)
    assert not {"T19", "T20"} & {s for pair in found for s in pair}


def test_without_bars_there_are_no_links(made_up):
    prices, tickers = made_up
    assert tree.correlation_tree(prices.where("false"), tickers).count() == 0
