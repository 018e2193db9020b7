"""Reviews of a portfolio's risk: where it comes from, how its VaR held up, and its drawdowns.

All of them start from the portfolio series of :mod:`riskloom.operators.portfolio`, one row per
portfolio and trading day, so that a window over one portfolio is bounded by the date span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import Z_95
from riskloom.operators import portfolio
from riskloom.operators.returns import own_lag_returns, priced_bars

#: Log returns that differ by less count as equal, as running sums carry rounding errors.
TOLERANCE = 1e-12


def risk_contributions(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """What each holding adds to its portfolio's volatility and parametric VaR.

    The parts of a portfolio sum to its volatility and VaR. They are null with fewer than two complete
    dates; a portfolio whose return never changes has no volatility to share out.
    """
    held = portfolio.valid_holdings(holdings, tickers, daily_prices)
    series = portfolio.portfolio_returns(holdings, tickers, daily_prices)
    own = own_lag_returns(priced_bars(daily_prices, tickers)).select("ticker_id", "price_date", "log_return")
    stats = (
        portfolio.held_returns(own, held)
        .join(series, ["portfolio_id", "price_date"])
        .groupBy("portfolio_id", "ticker_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("log_return").alias("mean"),
            F.covar_samp("log_return", "portfolio_return").alias("cov"),
            F.stddev_samp("portfolio_return").alias("sd"),
            (F.min("portfolio_return") < F.max("portfolio_return")).alias("moves"),
        )
        .where("n > 1")
    )
    volatility = F.when(F.col("moves"), F.col("weight") * F.col("cov") / F.col("sd")).when(~F.col("moves"), 0.0)
    return (
        held.join(stats, ["portfolio_id", "ticker_id"], "left")
        .withColumn("vol_contribution", volatility)
        .select(
            "portfolio_id",
            "symbol",
            "weight",
            "vol_contribution",
            (F.col("weight") * F.col("mean") + F.lit(Z_95) * F.col("vol_contribution")).alias("var_contribution"),
            F.when(F.col("moves"), F.col("vol_contribution") / F.col("sd")).alias("risk_share"),
        )
    )


def rolling_var_exceptions_by_year(
    holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame, window: int = 250, confidence: float = 0.95
) -> DataFrame:
    """Per portfolio and calendar year: tested days and days whose return fell below the rolling VaR."""
    tested = portfolio.tested_returns(holdings, tickers, daily_prices, window, confidence)
    counts = tested.groupBy("portfolio_id", F.year("price_date").alias("year")).agg(*portfolio.exception_counts())
    return counts.withColumn("exception_rate", F.when(F.col("n_tested") > 0, F.col("n_exceptions") / F.col("n_tested")))


def drawdown_episodes(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Every unbroken run of dates on which a portfolio stood below its earlier peak.

    ``recovery_date`` is the first date after the run; it is null while the portfolio is still below.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("price_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    level, peak = F.col("level"), F.col("peak")
    below = (
        portfolio.portfolio_returns(holdings, tickers, daily_prices)
        .withColumns({"level": F.sum("portfolio_return").over(so_far), "next_date": F.lead("price_date").over(by_date)})
        .withColumn("peak", F.greatest(F.max("level").over(so_far), F.lit(0.0)))
        # Dates of one run have the same number of dates at a peak before them.
        .withColumn("run", F.count_if(peak - level <= TOLERANCE).over(so_far))
        .where(peak - level > TOLERANCE)
        .withColumn("lowest", F.min("level").over(Window.partitionBy("portfolio_id", "run")))
    )
    at_lowest = F.when(level <= F.col("lowest") + TOLERANCE, F.col("price_date"))
    return (
        below.groupBy("portfolio_id", "run")
        .agg(
            F.min("price_date").alias("start_date"),
            F.min(at_lowest).alias("trough_date"),
            F.max_by("next_date", "price_date").alias("recovery_date"),
            F.min_by(F.expm1(level - peak), at_lowest).alias("depth"),
            F.count("*").alias("n_dates"),
        )
        .drop("run")
    )
