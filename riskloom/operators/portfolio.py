"""Portfolio series and risk measures: VaR, parametric VaR, Sharpe, rolling and per-symbol.

A portfolio's universe is its held registered tickers that have at least one bar; a date
counts only when every universe symbol has a return on it, whatever its weight. Weights are
used as stored and never renormalised. A portfolio that holds a ticker in more than one row
is rejected.

Scale notes. Holdings meet per-symbol returns in one join followed, in the same stage, by a
partial aggregation per (portfolio, date), so what is shuffled is at most one row per
portfolio, date and map task. Every later step works on portfolio series, one row per
portfolio and trading day; exact quantiles collect one such series per group, a size
bounded by the date span.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import RISK_FREE_RATE, TRADING_DAYS, Z_95, sharpe
from riskloom.operators.returns import (
    complete_date_stats,
    own_lag_returns,
    priced_bars,
    symbol_aligned_returns,
)

METRIC_COLUMNS = ["n_dates", "var_95", "var_99", "param_var_95", "sharpe_ratio"]

#: Keys that the dates of one ticker are dealt out over.
TICKER_PARTS = 16


def valid_holdings(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """(portfolio_id, ticker_id, symbol, weight) of portfolios that hold no ticker twice,
    restricted to registered tickers with at least one bar."""
    dup = (
        holdings.groupBy("portfolio_id", "ticker_id").count().where(F.col("count") > 1).select("portfolio_id")
    )
    ok = holdings.join(dup, "portfolio_id", "left_anti")
    priced = daily_prices.select("ticker_id").distinct()
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return (
        ok.join(t, "ticker_id")
        .join(priced, "ticker_id", "left_semi")
        .select("portfolio_id", "ticker_id", "symbol", F.col("weight").cast("double").alias("weight"))
    )


def align_weights(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Every priced symbol's weight in each portfolio of the holdings: held weight or 0.

    The result is by definition dense (portfolios by priced symbols); it is built from the
    two distinct dimension lists.
    """
    dup = (
        holdings.groupBy("portfolio_id", "ticker_id").count().where(F.col("count") > 1).select("portfolio_id")
    )
    portfolios = holdings.select("portfolio_id").distinct().join(dup.distinct(), "portfolio_id", "left_anti")
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    priced = daily_prices.select("ticker_id").distinct().join(t, "ticker_id")
    held = valid_holdings(holdings, tickers, daily_prices).select("portfolio_id", "ticker_id", "weight")
    grid = portfolios.crossJoin(priced)
    return grid.join(held, ["portfolio_id", "ticker_id"], "left").select(
        "portfolio_id", "symbol", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )


def covered_portfolios(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Portfolios with a non-empty universe and no ticker held twice, with the universe size."""
    return valid_holdings(holdings, tickers, daily_prices).groupBy("portfolio_id").agg(
        F.count("*").alias("n_symbols")
    )


def held_returns(returns: DataFrame, held: DataFrame) -> DataFrame:
    """Each return once for every portfolio that holds its ticker.

    A ticker's dates are dealt out over ``TICKER_PARTS`` keys and its holdings repeated for each, so that a
    benchmark held by very many portfolios expands in several tasks, whichever join is chosen.
    """
    part = F.pmod(F.hash("price_date"), F.lit(TICKER_PARTS))
    r = returns.withColumn("part", part).repartition("ticker_id", "part")
    h = held.select("portfolio_id", "ticker_id", "weight", F.explode(F.sequence(F.lit(0), F.lit(TICKER_PARTS - 1))).alias("part"))
    return r.join(h, ["ticker_id", "part"]).drop("part")


def portfolio_returns(holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """(portfolio_id, price_date, portfolio_return) on each portfolio's complete dates."""
    held = valid_holdings(holdings, tickers, daily_prices)
    universe = held.groupBy("portfolio_id").agg(F.count("*").alias("n_symbols"))
    r = own_lag_returns(priced_bars(daily_prices, tickers)).select("ticker_id", "price_date", "prev_date", "log_return")
    stats = complete_date_stats(held_returns(r, held), ["portfolio_id"]).join(universe, "portfolio_id")
    return stats.where(
        (F.col("n_returns") == F.col("n_symbols")) & (F.col("min_prev") == F.col("max_prev"))
    ).select("portfolio_id", "price_date", F.col("contribution").alias("portfolio_return"))


def metric_aggregates(value: str, rf: float = RISK_FREE_RATE, periods: int = TRADING_DAYS) -> list[Column]:
    """Aggregates giving n_dates, historical VaR 95/99, parametric VaR 95 and Sharpe of ``value``."""
    v = F.col(value)
    e = v - F.lit(rf / periods)
    return [
        F.count(v).alias("n_dates"),
        F.percentile(v, 0.05).alias("var_95"),
        F.percentile(v, 0.01).alias("var_99"),
        (F.avg(v) + F.lit(Z_95) * F.stddev_samp(v)).alias("param_var_95"),
        F.avg(e).alias("_mean_excess"),
        F.stddev_samp(e).alias("_sd_excess"),
    ]


def finish_metrics(df: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    return df.withColumn("sharpe_ratio", sharpe(F.col("_mean_excess"), F.col("_sd_excess"), periods)).drop(
        "_mean_excess", "_sd_excess"
    )


def series_metrics(
    series: DataFrame, keys: list[str], value: str, rf: float = RISK_FREE_RATE, periods: int = TRADING_DAYS
) -> DataFrame:
    return finish_metrics(series.groupBy(*keys).agg(*metric_aggregates(value, rf, periods)), periods)


def with_empty_metrics(groups: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join metrics onto every group so groups without data get n_dates 0 and nulls."""
    out = groups.select(*keys).join(metrics, keys, "left")
    return out.select(*keys, F.coalesce("n_dates", F.lit(0)).alias("n_dates"), *METRIC_COLUMNS[1:])


def risk_summary(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    rf: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Per covered portfolio: n_dates, historical VaR 95/99, parametric VaR 95 and Sharpe."""
    p = portfolio_returns(holdings, tickers, daily_prices)
    m = series_metrics(p, ["portfolio_id"], "portfolio_return", rf, periods)
    return with_empty_metrics(covered_portfolios(holdings, tickers, daily_prices), m, ["portfolio_id"])


def risk_summary_all_symbols(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    portfolio_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Portfolio risk on the calendar shared by every priced symbol, unheld ones at weight 0.

    ``portfolio_ids`` selects portfolios; None gives one row per portfolio in the holdings.
    """
    h = holdings if portfolio_ids is None else holdings.where(F.col("portfolio_id").isin(list(portfolio_ids)))
    bars = priced_bars(daily_prices, tickers)
    n_symbols = bars.select(F.count_distinct("ticker_id")).scalar()
    r = own_lag_returns(bars)
    stats = complete_date_stats(r, [])
    complete = stats.where(
        (F.col("n_returns") == n_symbols) & (F.col("min_prev") == F.col("max_prev"))
    ).select("price_date")
    dup = h.groupBy("portfolio_id", "ticker_id").count().where(F.col("count") > 1).select("portfolio_id")
    portfolios = h.select("portfolio_id").distinct().join(dup.distinct(), "portfolio_id", "left_anti")
    held = valid_holdings(h, tickers, daily_prices).select("portfolio_id", "ticker_id", "weight")
    on_complete = r.join(F.broadcast(complete), "price_date", "left_semi")
    contrib = (
        held_returns(on_complete, held)
        .groupBy("portfolio_id", "price_date")
        .agg(F.sum(F.col("weight") * F.col("log_return")).alias("portfolio_return"))
    )
    # A portfolio holding a priced symbol has a contribution on every complete date (all
    # priced symbols have returns there); one holding none has a zero return on each of them.
    m = series_metrics(contrib, ["portfolio_id"], "portfolio_return")
    n = complete.select(F.count("*")).scalar()
    zero = F.when(n > 0, F.lit(0.0))
    flat = portfolios.join(contrib.select("portfolio_id").distinct(), "portfolio_id", "left_anti").select(
        "portfolio_id",
        n.alias("n_dates"),
        zero.alias("var_95"),
        zero.alias("var_99"),
        F.when(n > 1, F.lit(0.0)).alias("param_var_95"),
        F.lit(None).cast("double").alias("sharpe_ratio"),
    )
    return with_empty_metrics(portfolios, m, ["portfolio_id"]).join(
        flat.select("portfolio_id"), "portfolio_id", "left_anti"
    ).unionByName(flat)


def rolling_sharpe(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    window: int = 60,
    rf: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Annualised Sharpe over each portfolio's trailing ``window`` dates; null until the frame is full."""
    p = portfolio_returns(holdings, tickers, daily_prices)
    w = Window.partitionBy("portfolio_id").orderBy("price_date").rowsBetween(-(window - 1), 0)
    e = F.col("portfolio_return") - F.lit(rf / periods)
    n = F.count(e).over(w)
    mean, sd = F.avg(e).over(w), F.stddev_samp(e).over(w)
    return p.select(
        "portfolio_id",
        "price_date",
        F.when(n >= window, sharpe(mean, sd, periods)).alias("rolling_sharpe"),
    )


def rolling_quantile(value: str, keys: list[str], order: str, window: int, q: float) -> Column:
    """Exact interpolated quantile over the trailing ``window`` rows; null until the frame is full."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(window - 1), 0)
    return F.when(F.count(value).over(w) >= window, F.percentile(value, q).over(w))


def rolling_var(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    window: int = 250,
    confidence: float = 0.95,
) -> DataFrame:
    """Historical one-day VaR over each portfolio's trailing ``window`` dates."""
    p = portfolio_returns(holdings, tickers, daily_prices)
    return p.select(
        "portfolio_id",
        "price_date",
        rolling_quantile("portfolio_return", ["portfolio_id"], "price_date", window, 1 - confidence).alias(
            "rolling_var"
        ),
    )


def tested_returns(
    holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame, window: int, confidence: float
) -> DataFrame:
    """The portfolio series with ``v_prev``, the rolling VaR of the preceding date (null: not tested)."""
    p = portfolio_returns(holdings, tickers, daily_prices)
    v = rolling_quantile("portfolio_return", ["portfolio_id"], "price_date", window, 1 - confidence)
    w = Window.partitionBy("portfolio_id").orderBy("price_date")
    return p.select("portfolio_id", "price_date", "portfolio_return", v.alias("v")).select(
        "portfolio_id", "price_date", "portfolio_return", F.lag("v").over(w).alias("v_prev")
    )


def exception_counts() -> list[Column]:
    return [
        F.count("v_prev").alias("n_tested"),
        F.count_if(F.col("portfolio_return") < F.col("v_prev")).alias("n_exceptions"),
    ]


def var_exceptions(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    window: int = 250,
    confidence: float = 0.95,
) -> DataFrame:
    """VaR backtest: days whose return fell below the rolling VaR of the preceding date."""
    tested = tested_returns(holdings, tickers, daily_prices, window, confidence)
    counts = tested.groupBy("portfolio_id").agg(*exception_counts())
    out = covered_portfolios(holdings, tickers, daily_prices).select("portfolio_id").join(
        counts, "portfolio_id", "left"
    )
    n_tested = F.coalesce("n_tested", F.lit(0))
    n_exc = F.coalesce("n_exceptions", F.lit(0))
    return out.select(
        "portfolio_id",
        n_tested.alias("n_tested"),
        n_exc.alias("n_exceptions"),
        F.when(n_tested > 0, n_exc / n_tested).alias("exception_rate"),
    )


def symbol_returns(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each priced symbol's own returns on the shared calendar (align 'symbol')."""
    return symbol_aligned_returns(priced_bars(daily_prices, tickers))


def priced_symbols(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return daily_prices.select("ticker_id").distinct().join(t, "ticker_id").select("symbol")


def symbol_risk(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """risk_summary's measures applied to each priced symbol's own return series."""
    r = symbol_returns(daily_prices, tickers)
    m = series_metrics(r, ["symbol"], "log_return")
    return with_empty_metrics(priced_symbols(daily_prices, tickers), m, ["symbol"])


APPROX_ACCURACY = 10000  # rank error at most n / 10000, inside the 0.001 n bound


def approx_symbol_var(daily_prices: DataFrame, tickers: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per-symbol VaR 95/99 from a mergeable quantile sketch (percentile_approx)."""
    r = symbol_returns(daily_prices, tickers)
    q = F.percentile_approx("log_return", [0.05, 0.01], accuracy)
    m = r.groupBy("symbol").agg(F.count("log_return").alias("n_dates"), q.alias("q"))
    out = priced_symbols(daily_prices, tickers).join(m, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce("n_dates", F.lit(0)).alias("n_dates"),
        F.col("q")[0].alias("var_95"),
        F.col("q")[1].alias("var_99"),
    )


def approx_historical_var(
    holdings: DataFrame, tickers: DataFrame, daily_prices: DataFrame, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per-portfolio VaR 95/99 from a mergeable quantile sketch, for very long histories."""
    p = portfolio_returns(holdings, tickers, daily_prices)
    q = F.percentile_approx("portfolio_return", [0.05, 0.01], accuracy)
    m = p.groupBy("portfolio_id").agg(F.count("portfolio_return").alias("n_dates"), q.alias("q"))
    out = covered_portfolios(holdings, tickers, daily_prices).select("portfolio_id").join(m, "portfolio_id", "left")
    return out.select(
        "portfolio_id",
        F.coalesce("n_dates", F.lit(0)).alias("n_dates"),
        F.col("q")[0].alias("var_95"),
        F.col("q")[1].alias("var_99"),
    )


BACKFILL_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("n_dates", T.LongType()),
    T.StructField("var_95", T.DoubleType()),
    T.StructField("var_99", T.DoubleType()),
    T.StructField("param_var_95", T.DoubleType()),
    T.StructField("sharpe_ratio", T.DoubleType()),
])


def _quantile(sorted_values: np.ndarray, q: float) -> float:
    n = len(sorted_values)
    pos = (n - 1) * q
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    return float(sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo))


def _prefix_metrics(as_of_dates: list, rf: float, periods: int):
    daily = rf / periods

    def per_portfolio(pdf: pd.DataFrame) -> pd.DataFrame:
        pid = pdf["portfolio_id"].iloc[0]
        s = pdf.dropna(subset=["price_date", "portfolio_return"]).sort_values("price_date")
        dates = s["price_date"].to_numpy()
        values = s["portfolio_return"].to_numpy(dtype=float)
        rows = []
        for a in as_of_dates:
            k = int(np.searchsorted(dates, a, side="right")) if len(dates) else 0
            row = {"portfolio_id": pid, "as_of": a, "n_dates": k, "var_95": None, "var_99": None,
                   "param_var_95": None, "sharpe_ratio": None}
            if k > 0:
                v = np.sort(values[:k])
                row["var_95"] = _quantile(v, 0.05)
                row["var_99"] = _quantile(v, 0.01)
            if k > 1:
                x = values[:k]
                row["param_var_95"] = float(x.mean() + Z_95 * x.std(ddof=1))
                e = x - daily
                # The computed deviation of equal values can differ from 0 by rounding.
                sd = e.std(ddof=1) if x.min() < x.max() else 0.0
                row["sharpe_ratio"] = float(e.mean() / sd * math.sqrt(periods)) if sd != 0 else None
            rows.append(row)
        return pd.DataFrame(rows, columns=BACKFILL_SCHEMA.names)

    return per_portfolio


def month_end_dates(daily_prices: DataFrame) -> DataFrame:
    """The last stored bar date of each calendar month (one row per month)."""
    return daily_prices.groupBy(F.trunc("price_date", "month")).agg(F.max("price_date").alias("as_of")).select(
        "as_of"
    )


def backfill_risk_metrics(
    holdings: DataFrame,
    tickers: DataFrame,
    daily_prices: DataFrame,
    as_of_dates: Iterable | None = None,
    rf: float = RISK_FREE_RATE,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Each covered portfolio's risk measures as of every as-of date, over its series up to it.

    Complete dates come from the full history. One grouped pandas task per portfolio walks
    its series (one row per trading day) once for all as-of dates, instead of pairing every
    return with every later as-of date. The as-of list is one date per month.
    """
    if as_of_dates is None:
        as_of_dates = [r["as_of"] for r in month_end_dates(daily_prices).orderBy("as_of").collect()]
    as_of_dates = sorted(set(as_of_dates))
    p = portfolio_returns(holdings, tickers, daily_prices)
    # A marker row per covered portfolio keeps portfolios without complete dates in the output.
    markers = covered_portfolios(holdings, tickers, daily_prices).select(
        "portfolio_id", F.lit(None).cast("date").alias("price_date"), F.lit(None).cast("double").alias("portfolio_return")
    )
    series = p.unionByName(markers)
    fn = _prefix_metrics(as_of_dates, rf, periods)
    return series.groupBy("portfolio_id").applyInPandas(fn, BACKFILL_SCHEMA)
