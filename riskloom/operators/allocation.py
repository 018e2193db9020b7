"""Minimum-variance allocation: long-only weights that give a portfolio's daily return the least variance.

Spark gathers each portfolio's returns into one row per complete date and sums their products over
blocks of dates. What is solved in one place is a matrix of tickers by tickers, whatever the length of
the history.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.min_variance import least_variance_weights
from riskloom.operators import portfolio
from riskloom.operators.returns import own_lag_returns, priced_bars

#: Blocks of dates whose products are summed apart.
DATE_BLOCKS = 16
_RESULTS = ["min_variance_return", "equal_return", "min_variance_vol", "equal_vol"]


def return_vectors(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """One row per portfolio and complete date: its tickers' log returns, in the order of their ids.

    A portfolio's tickers are the registered ones it holds that have a bar, each once; weights play no part.
    """
    once = holdings.select("portfolio_id", "ticker_id").distinct().withColumn("weight", F.lit(1))
    held = portfolio.valid_holdings(once, tickers, daily_prices)
    universe = held.groupBy("portfolio_id").agg(F.count("*").alias("n_symbols"))
    returns = own_lag_returns(priced_bars(daily_prices, tickers)).where("log_return is not null")
    by_date = (
        portfolio.held_returns(returns.select("ticker_id", "price_date", "prev_date", "log_return"), held)
        .groupBy("portfolio_id", "price_date")
        .agg(F.collect_list(F.struct("ticker_id", "log_return")).alias("r"), F.min("prev_date").alias("low"), F.max("prev_date").alias("high"))
    )
    complete = by_date.join(universe, "portfolio_id").where((F.size("r") == F.col("n_symbols")) & (F.col("low") == F.col("high")))
    return complete.select("portfolio_id", "price_date", F.array_sort("r").alias("r")).select(
        "portfolio_id", "price_date", F.col("r.ticker_id").alias("ticker_ids"), F.col("r.log_return").alias("log_returns")
    )


def _products(table: pa.Table) -> pa.Table:
    """Number, sums and summed products of the return vectors of one block of dates."""
    ids = table["ticker_ids"][0].as_py()
    x = table["log_returns"].combine_chunks().flatten().to_numpy().reshape(-1, len(ids))
    return pa.table({
        "portfolio_id": table["portfolio_id"].slice(0, 1),
        "n": pa.array([len(x)], pa.int64()),
        "ticker_ids": pa.array([ids], pa.list_(pa.int64())),
        "sums": pa.array([x.sum(0)], pa.list_(pa.float64())),
        "products": pa.array([(x.T @ x).ravel()], pa.list_(pa.float64())),
    })


def _solved(table: pa.Table) -> pa.Table:
    """The weights of one portfolio, from the sums of all its blocks."""
    ids, n = table["ticker_ids"][0].as_py(), sum(table["n"].to_pylist())
    k = len(ids)
    sums, products = (sum(x.values.to_numpy() for x in table[c]) for c in ("sums", "products"))
    cov = (products.reshape(k, k) - np.outer(sums, sums) / n) / max(1, n - 1)
    weights = least_variance_weights(cov)
    volatility = float(np.sqrt(max(0.0, weights @ cov @ weights)))
    rows = k if n > 1 else 0
    return pa.table({
        "portfolio_id": pa.array([table["portfolio_id"][0].as_py()] * rows, pa.int64()),
        "ticker_id": pa.array(ids[:rows], pa.int64()),
        "weight": pa.array(weights[:rows], pa.float64()),
        "n_dates": pa.array([n] * rows, pa.int64()),
        "volatility": pa.array([volatility] * rows, pa.float64()),
    })


def minimum_variance_weights(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Weights of every portfolio's tickers, and the daily volatility that they give together.

    Weights are at least 0 and sum to 1. A portfolio with fewer than two complete dates has no rows.
    """
    vectors = return_vectors(holdings, tickers, daily_prices).withColumn("block", F.pmod(F.hash("price_date"), F.lit(DATE_BLOCKS)))
    blocks = vectors.groupBy("portfolio_id", "block").applyInArrow(
        _products, "portfolio_id long, n long, ticker_ids array<long>, sums array<double>, products array<double>"
    )
    weights = blocks.groupBy("portfolio_id").applyInArrow(
        _solved, "portfolio_id long, ticker_id long, weight double, n_dates long, volatility double"
    )
    names = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return weights.join(names, "ticker_id").select("portfolio_id", "symbol", "weight", "n_dates", "volatility")


def _tested_months(table: pa.Table, history: int) -> pa.Table:
    """Both weightings' results in the months of one block, from the block's dates and those before it."""
    table = table.sort_by("position")
    position, first = table["position"].to_numpy(), table["month_position"].to_numpy()
    x = np.array(table["log_returns"].to_pylist())
    # A block also holds dates that serve only as history; their months are tested in other blocks.
    months = np.unique(first[(first >= history) & (first // history == table["block"][0].as_py())])
    rows = []
    for start in months.tolist():
        past = x[(position >= start - history) & (position < start)]
        weights = least_variance_weights(np.atleast_2d(np.cov(past.T)))
        held = x[first == start]
        daily = {"min_variance": held @ weights, "equal": held.mean(1)}
        rows.append({
            "portfolio_id": table["portfolio_id"][0].as_py(),
            "month": table["price_date"][int(np.searchsorted(position, start))].as_py().replace(day=1),
            "n_dates": len(held),
            "weights": weights.tolist(),
            **{f"{k}_return": float(r.sum()) for k, r in daily.items()},
            **{f"{k}_vol": float(r.std(ddof=1)) if len(r) > 1 else None for k, r in daily.items()},
        })
    return pa.Table.from_pylist(rows, pa.schema([
        ("portfolio_id", pa.int64()), ("month", pa.date32()), ("n_dates", pa.int64()), ("weights", pa.list_(pa.float64())),
        *[(c, pa.float64()) for c in _RESULTS],
    ]))


def weighting_backtest(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame, history: int = 250) -> DataFrame:
    """Monthly results of minimum-variance weights and of equal weights, side by side.

    Weights come from the last ``history`` complete dates before a month and stay the same throughout it.
    Months without a complete date, or with too few before them, have no rows; a volatility of one date is null.

    A portfolio's dates are dealt into blocks of ``history`` positions, and each date also goes to the next block,
    whose months may need it. So no task's work grows with the length of the history.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("price_date")
    month = Window.partitionBy("portfolio_id", F.trunc("price_date", "month"))
    placed = (
        return_vectors(holdings, tickers, daily_prices)
        .withColumn("position", F.row_number().over(by_date) - 1)
        .withColumn("month_position", F.min("position").over(month))
    )
    own = F.floor(F.col("position") / history)
    blocks = F.array_distinct(F.array(F.floor(F.col("month_position") / history), own, own + 1))
    tested = (
        placed.select("portfolio_id", "price_date", "log_returns", "position", "month_position", F.explode(blocks).alias("block"))
        .groupBy("portfolio_id", "block")
        .applyInArrow(
            lambda table: _tested_months(table, history),
            "portfolio_id long, month date, n_dates long, weights array<double>, " + ", ".join(f"{c} double" for c in _RESULTS),
        )
    )
    once = holdings.select("portfolio_id", "ticker_id").distinct().withColumn("weight", F.lit(1))
    held = portfolio.valid_holdings(once, tickers, daily_prices)
    symbols = held.groupBy("portfolio_id").agg(F.array_sort(F.collect_list(F.struct("ticker_id", "symbol"))).alias("held"))
    return tested.join(symbols, "portfolio_id").select(
        "portfolio_id", "month", "n_dates", F.map_from_arrays("held.symbol", "weights").alias("weights"), *_RESULTS
    )
