"""Read-only jobs over the landed bar files: parsing, diagnostics and merge previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import ingest
from riskloom.session import configure
from riskloom.sources import landing
from riskloom.sources.tables import tables


def _t(spark: SparkSession, base_dir: str):
    configure(spark)
    return tables(spark, base_dir)


def read_raw_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.read_raw_bars(_t(spark, base_dir).bar_files)


def clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.clean_bars_table(_t(spark, base_dir).bar_files)


def landing_repeated_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_repeated_dates(_t(spark, base_dir).bar_files)


def landing_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return landing.landing_file_report(t.bar_files, t.tickers)


def landing_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest.landing_revisions(t.daily_prices, t.tickers, t.bar_files)
