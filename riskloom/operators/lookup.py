"""Dimension joins, symbol lookups, bar selection and date-by-symbol panels.

The ticker dimension grows slowly with the data (hundreds of symbols per million bars), so
these joins leave the strategy to the planner: a broadcast hash join while the estimated or,
under adaptive execution, measured size of ``tickers`` stays under the broadcast threshold,
and a sort-merge join beyond it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]


def symbol_list(spark: SparkSession, symbols: Iterable[str]) -> DataFrame:
    """A one-column DataFrame of distinct symbols from a parameter list."""
    rows = [(s,) for s in dict.fromkeys(symbols)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("symbol", T.StringType())]))


def prices_with_symbol(daily_prices: DataFrame, tickers: DataFrame, keep_id: bool = False) -> DataFrame:
    """Stored bars of registered tickers with their symbol; bars of unknown ids are dropped."""
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    out = daily_prices.join(t, "ticker_id")
    cols = (["ticker_id"] if keep_id else []) + ["symbol", "price_date"] + BAR_COLUMNS
    return out.select(*cols)


def holdings_with_symbol(holdings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Holdings of registered tickers with their symbol and the weight as a double."""
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return holdings.join(t, "ticker_id").select(
        "id", "portfolio_id", "symbol", F.col("weight").cast("double").alias("weight")
    )


def forecasts_with_symbol(forecasts: DataFrame, tickers: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Stored forecasts of registered tickers with their symbol; re-runs stay separate rows."""
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return forecasts.join(t, "ticker_id").select(
        "id", "symbol", "forecast_date", "predicted_volatility", "horizon_days", *extra
    )


def lookup_tickers(tickers: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Ids of the listed symbols, matched exactly; all registered symbols when none are listed."""
    out = tickers.select("symbol", "id")
    if symbols is None:
        return out
    wanted = symbol_list(tickers.sparkSession, symbols)
    return out.join(F.broadcast(wanted), "symbol", "left_semi")


def select_bars(
    daily_prices: DataFrame,
    tickers: DataFrame,
    symbols: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Stored bars of the listed symbols with start <= price_date < end, tagged with the symbol.

    The date range is applied to ``daily_prices`` before the join, so it reaches the
    Parquet scan as a pushed filter; the symbol list becomes a semi join on the dimension.
    """
    bars = daily_prices
    if start is not None:
        bars = bars.where(F.col("price_date") >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.where(F.col("price_date") < F.lit(end).cast("date"))
    t = tickers if symbols is None else lookup_tickers(tickers, symbols).select("id", "symbol")
    return prices_with_symbol(bars, t)


def ordered_history(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Stored closes sorted by date, then symbol by code point (a global range-partitioned sort)."""
    return (
        prices_with_symbol(daily_prices, tickers)
        .select("price_date", "symbol", "close_price")
        .orderBy("price_date", "symbol")
    )


def _panel(daily_prices: DataFrame, tickers: DataFrame, column: str, alias: str) -> DataFrame:
    bars = prices_with_symbol(daily_prices, tickers)
    entry = F.struct(F.col("symbol"), F.col(column).cast("double"))
    return bars.groupBy("price_date").agg(F.map_from_entries(F.collect_list(entry)).alias(alias))


def price_matrix(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per date: a map from each symbol with a bar that day to its close (null kept)."""
    return _panel(daily_prices, tickers, "close_price", "closes")


def volume_matrix(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per date: a map from each symbol with a bar that day to its volume (null kept)."""
    return _panel(daily_prices, tickers, "volume", "volumes")
