"""Dashboard panels, extracts and latest-run views over the stored tables.

All are plain joins and grouped aggregations; partial aggregation runs before every
shuffle, so what moves is at most one row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.lookup import forecasts_with_symbol, holdings_with_symbol, prices_with_symbol


def allocation_view(holdings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each symbol's summed weight in a portfolio and its share of the portfolio total."""
    by_symbol = holdings_with_symbol(holdings, tickers).groupBy("portfolio_id", "symbol").agg(
        F.sum("weight").alias("weight")
    )
    total = F.sum("weight").over(Window.partitionBy("portfolio_id"))
    return by_symbol.select(
        "portfolio_id", "symbol", "weight", F.when(total != 0, F.col("weight") / total).alias("share")
    )


def price_history_view(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Average non-null close per symbol and day."""
    return (
        prices_with_symbol(daily_prices, tickers)
        .groupBy("symbol", "price_date")
        .agg(F.avg(F.col("close_price").cast("double")).alias("avg_close"))
    )


def risk_view(risk_metrics: DataFrame) -> DataFrame:
    """Average VaR 95, VaR 99 and Sharpe per portfolio and day of the month of the run date."""
    return risk_metrics.groupBy("portfolio_id", F.dayofmonth("calc_date").alias("day_of_month")).agg(
        F.avg(F.col("var_95").cast("double")).alias("avg_var_95"),
        F.avg(F.col("var_99").cast("double")).alias("avg_var_99"),
        F.avg(F.col("sharpe_ratio").cast("double")).alias("avg_sharpe"),
    )


def forecast_view(forecasts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Sum of predicted volatility per symbol over every stored run, and the row count."""
    return forecast_totals(forecasts_with_symbol(forecasts, tickers))


def forecast_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("symbol").agg(
        F.sum("predicted_volatility").cast("decimal(20,6)").alias("total"), F.count("*").alias("n_rows")
    )


def _latest(df: DataFrame, keys: list[str], created: str = "created_at") -> DataFrame:
    """Per group, the row with the greatest created_at (nulls oldest, ties to the greatest id)."""
    order = F.struct(F.col(created).isNotNull(), F.col(created), F.col("id"))
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in df.columns if c not in keys]), order).alias("_r"),
        F.count("*").alias("n_runs"),
    )


def latest_forecasts(forecasts: DataFrame, tickers: DataFrame) -> DataFrame:
    rows = forecasts_with_symbol(forecasts, tickers, extra=["created_at"]).select(
        "symbol", "forecast_date", "id", "predicted_volatility", "created_at"
    )
    g = _latest(rows, ["symbol", "forecast_date"])
    return g.select("symbol", "forecast_date", "_r.id", "_r.predicted_volatility", "n_runs")


def latest_risk_runs(risk_metrics: DataFrame) -> DataFrame:
    g = _latest(risk_metrics, ["portfolio_id", "calc_date"])
    return g.select(
        "portfolio_id", "calc_date", "_r.id", "_r.var_95", "_r.var_99", "_r.sharpe_ratio", "n_runs"
    )


def export_prices(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    return prices_with_symbol(daily_prices, tickers).orderBy("price_date")


def export_risk_metrics(risk_metrics: DataFrame) -> DataFrame:
    return risk_metrics.select(
        "id", "portfolio_id", "calc_date", "var_95", "var_99", "sharpe_ratio", "created_at"
    ).orderBy("calc_date", "id")


def export_forecasts(forecasts: DataFrame, tickers: DataFrame) -> DataFrame:
    return (
        forecasts_with_symbol(forecasts, tickers)
        .select("symbol", "forecast_date", "predicted_volatility", "horizon_days")
        .orderBy("forecast_date")
    )


def export_holdings(holdings: DataFrame, tickers: DataFrame) -> DataFrame:
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return holdings.join(t, "ticker_id").select("portfolio_id", "symbol", "weight")
