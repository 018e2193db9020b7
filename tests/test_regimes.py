"""Calm and turbulent regimes against wide searches, all paths of short series, and by hand."""

import datetime as dt
import itertools

import numpy as np
import pytest

from riskloom.models import regimes
from riskloom.operators.regimes import volatility_regimes
from riskloom.sources.tables import SCHEMAS


def series(n, calm, turbulent, stay_calm, stay_turbulent, seed):
    draw, state, out = np.random.default_rng(seed), 0, []
    for _ in range(n):
        out.append(draw.normal() * (turbulent if state else calm))
        state = state if draw.random() < (stay_turbulent if state else stay_calm) else 1 - state
    return np.array(out)


def plain_likelihood(r, calm, turbulent, stay_calm, stay_turbulent):
    sd, move = np.array([calm, turbulent]), np.array([[stay_calm, 1 - stay_calm], [1 - stay_turbulent, stay_turbulent]])
    p, total = np.array([0.5, 0.5]), 0.0
    for i, x in enumerate(r):
        p = (p @ move if i else p) * np.exp(-0.5 * (x / sd) ** 2) / sd / np.sqrt(2 * np.pi)
        total += np.log(p.sum())
        p = p / p.sum()
    return total


CASES = [
    (900, 0.008, 0.025, 0.98, 0.95), (400, 0.01, 0.01, 0.9, 0.9), (300, 0.005, 0.05, 0.97, 0.1),
    (150, 0.01, 0.02, 0.5, 0.5), (500, 0.0, 0.02, 0.9, 0.9), (250, 0.01, 0.03, 0.05, 0.05),
]


@pytest.mark.parametrize("case", CASES)
def test_no_wide_search_beats_the_fit(case):
    r = series(*case, seed=case[0])
    found = regimes.fit(r)
    s = np.sqrt(np.mean(r**2))
    assert s / 10 <= found[0] * (1 + 1e-9) and found[0] <= found[1]
    own = plain_likelihood(r, *found)
    assert own == pytest.approx(regimes.log_likelihoods(r, *(np.array([v]) for v in found))[0], abs=1e-6)
    draw = np.random.default_rng(1)
    wide = np.column_stack((
        np.exp(draw.uniform(np.log(0.1), 0.3, 60_000)) * s, np.exp(draw.uniform(-0.5, 2.5, 60_000)) * s,
        1 / (1 + np.exp(draw.uniform(-8, 8, (60_000, 2)))),
    ))
    odds = np.log(np.array(found[2:]) / (1 - np.array(found[2:])))
    near = np.column_stack((np.array(found[:2]) * np.exp(draw.normal(0, 0.08, (30_000, 2))), 1 / (1 + np.exp(-odds - draw.normal(0, 0.7, (30_000, 2))))))
    tried = np.vstack((wide, near))
    tried = tried[(tried[:, 0] >= s / 10) & (tried[:, 0] <= tried[:, 1])]
    assert own >= regimes.log_likelihoods(r, *tried.T).max() - 0.05


def test_a_fit_tries_few_parameters(monkeypatch):
    tried, likelihoods = [], regimes.log_likelihoods

    def counted(returns, *parameters):
        tried.append(np.broadcast(*parameters).size)
        return likelihoods(returns, *parameters)

    monkeypatch.setattr(regimes, "log_likelihoods", counted)
    regimes.fit(series(*CASES[0], seed=CASES[0][0]))
    assert sum(tried) < 8_000


def test_states_are_the_best_of_all_paths():
    draw = np.random.default_rng(4)
    for _ in range(30):
        r = draw.normal(size=9) * draw.choice([0.5, 3.0], 9)
        model = (0.5, 3.0, *draw.uniform(0.05, 0.95, 2))

        def chance(path, r=r, model=model):
            total = np.log(0.5)
            for i, state in enumerate(path):
                if i:
                    stay = model[2 + path[i - 1]]
                    total += np.log(stay if state == path[i - 1] else 1 - stay)
                total += -np.log(model[state]) - 0.5 * (r[i] / model[state]) ** 2
            return total

        best = max(chance(p) for p in itertools.product((0, 1), repeat=9))
        assert chance([int(s) for s in regimes.likeliest_states(r, *model)]) == pytest.approx(best, abs=1e-9)


def test_runs_cover_every_return_once_and_short_or_flat_symbols_have_none(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(d) for d in range(301)]
    # Prices are made up for the test: a calm stretch, a turbulent one, and another calm one.
    draw = np.random.default_rng(2)
    moves = draw.normal(size=300) * np.repeat([0.005, 0.05, 0.005], 100)
    closes = {1: 100 * np.exp(np.append(0, np.cumsum(moves))), 2: np.full(301, 5.0), 3: np.linspace(5, 9, 100)}
    bars = [(t, d, None, None, None, float(c), None) for t, own in closes.items() for d, c in zip(days, own, strict=False)]
    prices = spark.createDataFrame(bars, "ticker_id long, price_date date, open_price double, high_price double, low_price double, close_price double, volume long")
    tickers = spark.createDataFrame([(i, f"T{i}", None, None) for i in closes], SCHEMAS["tickers"])
    found = sorted(volatility_regimes(prices, tickers).collect(), key=lambda r: r["start_date"])
    assert {r["symbol"] for r in found} == {"T1"} and [r["regime"] for r in found] == ["calm", "turbulent", "calm"]
    assert sum(r["n_dates"] for r in found) == 300
    assert found[0]["start_date"] == days[1] and found[-1]["end_date"] == days[-1]
    assert all(b["start_date"] == a["end_date"] + dt.timedelta(1) for a, b in itertools.pairwise(found))
    assert abs(found[1]["n_dates"] - 100) < 10
    assert volatility_regimes(prices.where("false"), tickers).count() == 0
