"""Equal portfolio weights.

A weight is 1/N rounded to four places the way Python's ``round`` does it: on the exact
binary value of the double nearest 1/N, with ties to even. Spark rounds halves of the
decimal form up, which gives another weight only for N = 32: 1/32 is exact in binary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_PLACES = 4


def equal_weight(n: int, places: int = WEIGHT_PLACES) -> float:
    """round(1/n, places) as Python computes it."""
    return round(1.0 / n, places)


def equal_weight_col(n: Column) -> Column:
    """:func:`equal_weight` of a column of counts, as decimal(5,4); null for 0."""
    share = F.try_divide(F.lit(1.0), n)
    rounded = F.when(n == 32, F.bround(share, WEIGHT_PLACES)).otherwise(F.round(share, WEIGHT_PLACES))
    return rounded.cast("decimal(5,4)")


def set_equal_weights(tickers: DataFrame, holdings: DataFrame) -> DataFrame:
    """(ticker_id, weight) of every registered ticker at 1/N; the existing holdings when N = 0.

    N is one number for the whole table, so it is computed once and the weight becomes a
    literal in the plan.
    """
    n = tickers.count()
    if n == 0:
        return holdings.select("ticker_id", "weight")
    w = F.lit(equal_weight(n)).cast("decimal(5,4)")
    return tickers.select(F.col("id").alias("ticker_id"), w.alias("weight"))


def equal_weight_portfolios(holdings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each portfolio reset to equal weights over the distinct registered tickers it holds."""
    ids = tickers.select(F.col("id").alias("ticker_id"))
    held = holdings.select("portfolio_id", "ticker_id").distinct().join(ids, "ticker_id", "left_semi")
    sizes = held.groupBy("portfolio_id").agg(F.count("*").alias("n"))
    weights = sizes.select("portfolio_id", equal_weight_col(F.col("n")).alias("weight"))
    return held.join(weights, "portfolio_id").select("portfolio_id", "ticker_id", "weight")
