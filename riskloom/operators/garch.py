"""Classical volatility forecasts: a GARCH(1,1) model for each symbol, fitted on the executors."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models import garch
from riskloom.operators.returns import priced_bars, symbol_aligned_returns
from riskloom.session import spread

LEAST_RETURNS = 100
_FITTED = ["omega", "alpha", "beta", "log_likelihood", "next_volatility"]


def _fitted(table: pa.Table) -> pa.Table:
    n = table.num_rows
    if n < LEAST_RETURNS:
        return pa.table({"symbol": pa.array([], pa.string()), "n_returns": pa.array([], pa.int64()), **{c: pa.array([], pa.float64()) for c in _FITTED}})
    found = garch.fit(table.sort_by("price_date")["log_return"].to_numpy()) or {}
    return pa.table({"symbol": table["symbol"].slice(0, 1), "n_returns": [n], **{c: pa.array([found.get(c)], pa.float64()) for c in _FITTED}})


def garch_volatility(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Parameters, log-likelihood and next day's volatility of every symbol with 100 returns or more.

    A symbol whose returns are all equal has nulls. A series is bounded by the span of trading days.
    """
    series = symbol_aligned_returns(priced_bars(daily_prices, tickers)).select("symbol", "price_date", "log_return")
    return spread(series, "symbol").groupBy("symbol").applyInArrow(_fitted, "symbol string, n_returns long, " + ", ".join(f"{c} double" for c in _FITTED))
