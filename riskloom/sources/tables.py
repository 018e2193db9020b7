"""Declared schemas and typed readers for the stored tables.

Every table is read with its declared schema, so no job depends on inference and a
column of the wrong type fails at the scan, not deep inside a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
WEIGHT = T.DecimalType(5, 4)
METRIC = T.DecimalType(10, 6)

TICKERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("ticker_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("volume", T.LongType()),
])

BAR_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PORTFOLIO_HOLDINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("ticker_id", T.LongType()),
    T.StructField("weight", WEIGHT),
])

RISK_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("calc_date", T.DateType()),
    T.StructField("var_95", METRIC),
    T.StructField("var_99", METRIC),
    T.StructField("sharpe_ratio", METRIC),
    T.StructField("created_at", T.TimestampType()),
])

VOLATILITY_FORECASTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker_id", T.LongType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("predicted_volatility", METRIC),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "tickers": TICKERS,
    "daily_prices": DAILY_PRICES,
    "bar_files": BAR_FILES,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
    "risk_metrics": RISK_METRICS,
    "volatility_forecasts": VOLATILITY_FORECASTS,
}

STORED_TABLES = ("tickers", "daily_prices", "portfolio_holdings", "risk_metrics", "volatility_forecasts")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """The stored tables of one data folder, read lazily with declared schemas."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
