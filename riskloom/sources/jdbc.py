"""Reading the stored tables from a relational database over JDBC.

Large tables are read in parallel ranges of their integer key: the key's bounds come
from one aggregate query, and Spark splits [min, max] into ``num_partitions`` ranges read
by separate tasks. Small tables are read in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

KEYS = {
    "tickers": "id",
    "daily_prices": "ticker_id",
    "portfolio_holdings": "id",
    "risk_metrics": "id",
    "volatility_forecasts": "id",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, props: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, props: dict, num_partitions: int = 64, key: str | None = None
) -> DataFrame:
    """One database table, read in ``num_partitions`` parallel key ranges when it has rows."""
    key = key or KEYS.get(table)
    bounds = key_bounds(spark, url, table, key, props) if key else None
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props,
    )


def jdbc_reader(spark: SparkSession, url: str, props: dict, num_partitions: int = 64) -> Callable[[str], DataFrame]:
    """A ``read(name)`` function for :func:`riskloom.plans.jobs.extract_tables`."""
    return lambda name: read_table_jdbc(spark, url, name, props, num_partitions)
