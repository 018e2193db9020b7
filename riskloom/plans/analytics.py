"""Read-only analytics jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding ``<table>.parquet`` files and
returns a lazy DataFrame; nothing is collected or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features as feat
from riskloom.operators import allocation, garch, lookup, portfolio, quality, regimes, reports, risk_review
from riskloom.operators import correlation_tree as tree
from riskloom.operators import similar_windows as similar
from riskloom.operators import var_confidence as bounds
from riskloom.operators import returns as ret
from riskloom.session import configure
from riskloom.sources.tables import tables


def _t(spark: SparkSession, base_dir: str):
    configure(spark)
    return tables(spark, base_dir)


# Dimension joins and panels

def prices_with_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.prices_with_symbol(t.daily_prices, t.tickers)


def holdings_with_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.holdings_with_symbol(t.portfolio_holdings, t.tickers)


def forecasts_with_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.forecasts_with_symbol(t.volatility_forecasts, t.tickers)


def lookup_tickers(spark: SparkSession, base_dir: str, symbols=None) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.lookup_tickers(t.tickers, symbols)


def select_bars(spark: SparkSession, base_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.select_bars(t.daily_prices, t.tickers, symbols, start, end)


def ordered_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.ordered_history(t.daily_prices, t.tickers)


def price_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.price_matrix(t.daily_prices, t.tickers)


def volume_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lookup.volume_matrix(t.daily_prices, t.tickers)


# Calendar and returns

def complete_dates(spark: SparkSession, base_dir: str, universe=None) -> DataFrame:
    t = _t(spark, base_dir)
    return ret.complete_dates(t.daily_prices, t.tickers, universe)


def log_returns(spark: SparkSession, base_dir: str, universe=None, align: str = "all") -> DataFrame:
    t = _t(spark, base_dir)
    return ret.log_returns(t.daily_prices, t.tickers, universe, align).select("symbol", "price_date", "log_return")


# Portfolio risk

def align_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.align_weights(t.portfolio_holdings, t.tickers, t.daily_prices)


def portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.portfolio_returns(t.portfolio_holdings, t.tickers, t.daily_prices)


def risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.risk_summary(t.portfolio_holdings, t.tickers, t.daily_prices)


def risk_summary_all_symbols(spark: SparkSession, base_dir: str, portfolio_ids=None) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.risk_summary_all_symbols(t.portfolio_holdings, t.tickers, t.daily_prices, portfolio_ids)


def rolling_sharpe(spark: SparkSession, base_dir: str, window: int = 60) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.rolling_sharpe(t.portfolio_holdings, t.tickers, t.daily_prices, window)


def rolling_var(spark: SparkSession, base_dir: str, window: int = 250, confidence: float = 0.95) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.rolling_var(t.portfolio_holdings, t.tickers, t.daily_prices, window, confidence)


def var_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.var_exceptions(t.portfolio_holdings, t.tickers, t.daily_prices)


def symbol_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.symbol_risk(t.daily_prices, t.tickers)


def approx_symbol_var(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.approx_symbol_var(t.daily_prices, t.tickers)


def approx_historical_var(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.approx_historical_var(t.portfolio_holdings, t.tickers, t.daily_prices)


def backfill_risk_metrics(spark: SparkSession, base_dir: str, as_of_dates=None) -> DataFrame:
    t = _t(spark, base_dir)
    return portfolio.backfill_risk_metrics(t.portfolio_holdings, t.tickers, t.daily_prices, as_of_dates)


def risk_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return risk_review.risk_contributions(t.portfolio_holdings, t.tickers, t.daily_prices)


def rolling_var_exceptions_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return risk_review.rolling_var_exceptions_by_year(t.portfolio_holdings, t.tickers, t.daily_prices)


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return risk_review.drawdown_episodes(t.portfolio_holdings, t.tickers, t.daily_prices)


# Features and samples

def aligned_features(spark: SparkSession, base_dir: str, align: str = "symbol") -> DataFrame:
    t = _t(spark, base_dir)
    return feat.aligned_features(t.daily_prices, t.tickers, align)


def rolling_volatility(spark: SparkSession, base_dir: str, window: int = 5, align: str = "symbol") -> DataFrame:
    t = _t(spark, base_dir)
    return feat.rolling_volatility(t.daily_prices, t.tickers, window, align)


def volume_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.volume_zscore(t.daily_prices, t.tickers)


def volatility_target(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.volatility_target(t.daily_prices, t.tickers)


def build_sequences(spark: SparkSession, base_dir: str, seq_len: int = 20, label_gap: int = 1) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.build_sequences(t.daily_prices, t.tickers, seq_len, label_gap)


def chronological_split(spark: SparkSession, base_dir: str, test_frac: float = 0.15) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.chronological_split(t.daily_prices, t.tickers, test_frac)


def validation_split(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.validation_split(t.daily_prices, t.tickers)


def latest_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.latest_window(t.daily_prices, t.tickers)


def forecast_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.forecast_date(t.daily_prices, t.tickers)


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.dataset_counts(t.daily_prices, t.tickers)


def naive_volatility_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.naive_volatility_forecast(t.daily_prices, t.tickers)


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return feat.forecast_errors(t.daily_prices, t.tickers)


# Reports

def allocation_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return reports.allocation_view(t.portfolio_holdings, t.tickers)


def price_history_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return reports.price_history_view(t.daily_prices, t.tickers)


def risk_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_view(_t(spark, base_dir).risk_metrics)


def forecast_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return reports.forecast_view(t.volatility_forecasts, t.tickers)


def latest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return reports.latest_forecasts(t.volatility_forecasts, t.tickers)


def latest_risk_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_risk_runs(_t(spark, base_dir).risk_metrics)


# Data quality

def integrity_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.integrity_violations(
        t.tickers, t.daily_prices, t.portfolio_holdings, t.volatility_forecasts, t.risk_metrics, t.bar_files
    )


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.ticker_coverage(t.tickers, t.daily_prices)


def bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.bar_gaps(t.daily_prices, t.tickers)


# Allocation and volatility models

def minimum_variance_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return allocation.minimum_variance_weights(t.portfolio_holdings, t.tickers, t.daily_prices)


def garch_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return garch.garch_volatility(t.daily_prices, t.tickers)


def weighting_backtest(spark: SparkSession, base_dir: str, history: int = 250) -> DataFrame:
    t = _t(spark, base_dir)
    return allocation.weighting_backtest(t.portfolio_holdings, t.tickers, t.daily_prices, history)


def volatility_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return regimes.volatility_regimes(t.daily_prices, t.tickers)


def similar_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return similar.similar_windows(t.daily_prices, t.tickers)


def correlation_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return tree.correlation_tree(t.daily_prices, t.tickers)


def var_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return bounds.var_confidence(t.portfolio_holdings, t.tickers, t.daily_prices)
