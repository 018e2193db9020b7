"""Data-quality checks: constraint violations, ticker coverage and gaps in bar histories.

Each rule is a count from one aggregation or anti join; rules of one table share its scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import file_stem
from riskloom.operators.lookup import prices_with_symbol
from riskloom.sources.landing import MAX_SYMBOL_LENGTH

MAX_NAME_LENGTH = 100


def _rule(table: str, rule: str, count_df: DataFrame) -> DataFrame:
    """``count_df`` has one row with one column ``violations``."""
    return count_df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           F.col("violations").cast("long"))


def _duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key appears more than once, as one count."""
    return (
        df.groupBy(*keys).count().where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
    )


def _unknown_ticker(df: DataFrame, tickers: DataFrame) -> DataFrame:
    ids = tickers.select(F.col("id").alias("ticker_id"))
    return df.join(ids, "ticker_id", "left_anti").agg(F.count("*").alias("violations"))


def integrity_violations(
    tickers: DataFrame,
    daily_prices: DataFrame,
    holdings: DataFrame,
    forecasts: DataFrame,
    risk_metrics: DataFrame,
    bar_files: DataFrame,
) -> DataFrame:
    """One row per constraint rule of the stored tables with the number of offending rows."""
    tick = tickers.agg(
        F.count_if(F.col("symbol").isNull()).alias("null_symbol"),
        F.count_if(F.char_length("symbol") > MAX_SYMBOL_LENGTH).alias("symbol_too_long"),
        F.count_if(F.char_length("name") > MAX_NAME_LENGTH).alias("name_too_long"),
    )
    rules = [
        _rule("tickers", "null_symbol", tick.select(F.col("null_symbol").alias("violations"))),
        _rule("tickers", "duplicate_symbol", _duplicate_rows(tickers.where(F.col("symbol").isNotNull()), ["symbol"])),
        _rule("tickers", "symbol_too_long", tick.select(F.col("symbol_too_long").alias("violations"))),
        _rule("tickers", "name_too_long", tick.select(F.col("name_too_long").alias("violations"))),
        _rule("daily_prices", "duplicate_key", _duplicate_rows(daily_prices, ["ticker_id", "price_date"])),
        _rule("daily_prices", "unknown_ticker", _unknown_ticker(daily_prices, tickers)),
        _rule("portfolio_holdings", "unknown_ticker", _unknown_ticker(holdings, tickers)),
        _rule("portfolio_holdings", "duplicate_holding", _duplicate_rows(holdings, ["portfolio_id", "ticker_id"])),
        _rule("portfolio_holdings", "null_weight",
              holdings.agg(F.count_if(F.col("weight").isNull()).alias("violations"))),
        _rule("volatility_forecasts", "unknown_ticker", _unknown_ticker(forecasts, tickers)),
        _rule("risk_metrics", "null_calc_date",
              risk_metrics.agg(F.count_if(F.col("calc_date").isNull()).alias("violations"))),
        _rule("bar_files", "symbol_too_long",
              bar_files.agg(F.count_if(F.char_length(file_stem(F.col("path"))) > MAX_SYMBOL_LENGTH)
                            .alias("violations"))),
    ]
    return reduce(DataFrame.unionByName, rules)


def ticker_coverage(tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Per registered ticker: first and last bar date, bar count and counts of bad bars."""
    stats = daily_prices.groupBy("ticker_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count("*").alias("n_bars"),
        F.count_if(F.col("close_price").isNull()).alias("n_null_close"),
        F.count_if(F.col("volume").isNull()).alias("n_null_volume"),
        F.count_if(F.col("high_price") < F.col("low_price")).alias("n_bad_range"),
    )
    t = tickers.select("id", "symbol")
    out = t.join(stats, t["id"] == stats["ticker_id"], "left")
    counts = ["n_bars", "n_null_close", "n_null_volume", "n_bad_range"]
    return out.select("id", "symbol", "first_date", "last_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def numbered_calendar(bars: DataFrame) -> DataFrame:
    """Distinct bar dates numbered 1.. in order (one row per trading day)."""
    return bars.select("price_date").distinct().select(
        "price_date", F.row_number().over(Window.orderBy("price_date")).alias("ord")
    )


def bar_gaps(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Calendar dates inside each symbol's history with no bar, a null close or a close <= 0.

    Missing dates are found between consecutive bars of a symbol by calendar ordinal and
    expanded only where a gap exists, so the work is proportional to the bars plus the gaps.
    """
    bars = prices_with_symbol(daily_prices, tickers, keep_id=True).select(
        "ticker_id", "symbol", "price_date", "close_price"
    )
    cal = F.broadcast(numbered_calendar(bars))
    numbered = bars.join(cal, "price_date")
    w = Window.partitionBy("ticker_id").orderBy("price_date")
    prev_ord = F.lag("ord").over(w)
    holes = (
        numbered.select("symbol", "ord", prev_ord.alias("prev_ord"))
        .where(F.col("ord") - F.col("prev_ord") > 1)
        .select("symbol", F.explode(F.sequence(F.col("prev_ord") + 1, F.col("ord") - 1)).alias("ord"))
        .join(cal, "ord")
        .select("symbol", "price_date", F.lit("no_bar").alias("reason"))
    )
    bad = numbered.where(F.col("close_price").isNull() | (F.col("close_price") <= 0)).select(
        "symbol",
        "price_date",
        F.when(F.col("close_price").isNull(), "null_close").otherwise("bad_close").alias("reason"),
    )
    return holes.unionByName(bad)
