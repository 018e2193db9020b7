"""Calm and turbulent stretches of each symbol's history, from a hidden Markov model fitted on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models import regimes
from riskloom.operators.returns import priced_bars, symbol_aligned_returns
from riskloom.session import spread

LEAST_RETURNS = 100
_PARAMETERS = ["calm_sd", "turbulent_sd", "stay_calm", "stay_turbulent"]


def _stretches(table: pa.Table) -> pa.Table:
    """The runs of equal states of one symbol."""
    table = table.sort_by("price_date")
    r = table["log_return"].to_numpy()
    fitted = regimes.fit(r) if len(r) >= LEAST_RETURNS else None
    first = last = np.zeros(0, np.int64)
    turbulent = np.zeros(0, bool)
    if fitted:
        turbulent = regimes.likeliest_states(r, *fitted)
        first = np.flatnonzero(np.append(True, turbulent[1:] != turbulent[:-1]))
        last = np.append(first[1:], len(r)) - 1
    return pa.table({
        "symbol": table["symbol"].take(pa.array(first)),
        "start_date": table["price_date"].take(pa.array(first)),
        "end_date": table["price_date"].take(pa.array(last)),
        "regime": pa.array(np.where(turbulent[first], "turbulent", "calm").tolist(), pa.string()),
        "n_dates": pa.array(last - first + 1, pa.int64()),
        **{c: pa.array([v] * len(first), pa.float64()) for c, v in zip(_PARAMETERS, fitted or [None] * 4, strict=True)},
    })


def volatility_regimes(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per longest run of calm or turbulent returns, with the symbol's fitted model.

    Symbols with fewer than 100 returns, or with zeros only, have no rows. A series is bounded by the span
    of trading days.
    """
    series = symbol_aligned_returns(priced_bars(daily_prices, tickers)).select("symbol", "price_date", "log_return")
    return spread(series, "symbol").groupBy("symbol").applyInArrow(
        _stretches,
        "symbol string, start_date date, end_date date, regime string, n_dates long, " + ", ".join(f"{c} double" for c in _PARAMETERS),
    )
