"""Bars, the shared calendar and log returns.

A symbol's return on calendar date d exists when it has bars on d and on the calendar date
just before d, both with a close above 0; a gap is never bridged. The calendar is the set
of distinct bar dates of a universe of symbols.

Scale notes. Per-symbol windows partition by ticker id; a symbol holds at most one bar per
trading day, so no window partition grows with the number of symbols. The calendar has one
row per trading day, a size bounded by the date span rather than by the data, which is why
it is the only side broadcast explicitly. Completeness of a date for a universe is decided
by one grouped aggregation (partial on the map side) instead of a symbol-by-date cross
product: a date is complete when every universe symbol has a valid own-lag return on it and
all those returns start from the same previous date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import log_ratio
from riskloom.operators.lookup import prices_with_symbol, symbol_list


def priced_bars(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Registered bars reduced to what returns need: ids, symbol, date, close and volume."""
    return prices_with_symbol(daily_prices, tickers, keep_id=True).select(
        "ticker_id", "symbol", "price_date", "close_price", "volume"
    )


def restrict_universe(bars: DataFrame, universe: Iterable[str] | DataFrame | None) -> DataFrame:
    """Bars of the universe symbols only; None keeps every priced symbol."""
    if universe is None:
        return bars
    if not isinstance(universe, DataFrame):
        universe = symbol_list(bars.sparkSession, universe)
    return bars.join(universe.select("symbol").distinct(), "symbol", "left_semi")


def own_lag_returns(bars: DataFrame) -> DataFrame:
    """Each bar with its symbol's previous bar date and the log return from that bar.

    ``log_return`` is null unless both closes are above 0. Exact copies of a (ticker, date)
    row are dropped here, inside the same window, without another shuffle.
    """
    w = Window.partitionBy("ticker_id").orderBy("price_date")
    prev_date = F.lag("price_date").over(w)
    prev_close = F.lag("close_price").over(w)
    return (
        bars.select(
            "*",
            prev_date.alias("prev_date"),
            log_ratio(F.col("close_price"), prev_close).alias("log_return"),
        )
        .where(F.col("prev_date").isNull() | (F.col("prev_date") != F.col("price_date")))
    )


def calendar(bars: DataFrame) -> DataFrame:
    """Distinct bar dates with the calendar date just before each (one row per trading day)."""
    dates = bars.select("price_date").distinct()
    return dates.select(
        "price_date",
        F.lag("price_date").over(Window.orderBy("price_date")).alias("prev_cal_date"),
    )


def symbol_aligned_returns(bars: DataFrame) -> DataFrame:
    """Returns on the universe calendar, each symbol on its own: no gap is bridged.

    One row per symbol and date where its return exists, whatever other symbols do.
    """
    cal = F.broadcast(calendar(bars))
    r = own_lag_returns(bars).join(cal, "price_date")
    return r.where(F.col("log_return").isNotNull() & (F.col("prev_date") == F.col("prev_cal_date"))).drop(
        "prev_cal_date"
    )


def complete_date_stats(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, date): how many symbols have a valid own-lag return and whether they agree.

    ``returns`` is the output of :func:`own_lag_returns`, possibly joined with group keys
    and a ``weight`` column; ``contribution`` sums weight times return when present.
    """
    valid = F.col("log_return").isNotNull()
    aggs = [
        F.count_if(valid).alias("n_returns"),
        F.min(F.when(valid, F.col("prev_date"))).alias("min_prev"),
        F.max(F.when(valid, F.col("prev_date"))).alias("max_prev"),
    ]
    if "weight" in returns.columns:
        aggs.append(F.sum(F.col("weight") * F.col("log_return")).alias("contribution"))
    return returns.groupBy(*keys, "price_date").agg(*aggs)


def complete_dates(
    daily_prices: DataFrame, tickers: DataFrame, universe: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Dates on which every universe symbol has a return (default universe: all priced symbols)."""
    bars = restrict_universe(priced_bars(daily_prices, tickers), universe)
    n_symbols = bars.select(F.count_distinct("ticker_id")).scalar()
    stats = complete_date_stats(own_lag_returns(bars), [])
    return stats.where(
        (F.col("n_returns") == n_symbols) & (F.col("min_prev") == F.col("max_prev"))
    ).select("price_date")


def log_returns(
    daily_prices: DataFrame,
    tickers: DataFrame,
    universe: Iterable[str] | DataFrame | None = None,
    align: str = "all",
) -> DataFrame:
    """Daily log returns per symbol; align 'all' keeps complete dates only, 'symbol' each own return."""
    bars = restrict_universe(priced_bars(daily_prices, tickers), universe)
    if align == "symbol":
        r = symbol_aligned_returns(bars)
    elif align == "all":
        n_symbols = bars.select(F.count_distinct("ticker_id")).scalar()
        r = own_lag_returns(bars)
        stats = complete_date_stats(r, [])
        complete = stats.where(
            (F.col("n_returns") == n_symbols) & (F.col("min_prev") == F.col("max_prev"))
        ).select("price_date")
        r = r.join(F.broadcast(complete), "price_date", "left_semi")
    else:
        raise ValueError(f"align must be 'all' or 'symbol', not {align!r}")
    return r.select("ticker_id", "symbol", "price_date", "log_return", "volume")

