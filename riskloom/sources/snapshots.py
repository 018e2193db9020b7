"""Versioned table snapshots on shared storage.

A job writes every table of a new version into ``<root>/v=<version>/<table>`` and writes
the version's manifest last. Readers take the newest version that has a manifest, so a
run stopped midway leaves the previous version current, and a job never overwrites the
data it is reading.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, version: str, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write one table of a version and return it read back (which also cuts the lineage)."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    path = f"{version}/{name}"
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit(spark: SparkSession, version: str, info: dict) -> None:
    """Mark the version complete; until this runs readers ignore it."""
    body = json.dumps({"version": version, **info}, default=str)
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{version}/{MANIFEST}"
    )


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version below ``root``, or None."""
    try:
        manifests = spark.read.text(f"{root.rstrip('/')}/v=*/{MANIFEST}")
        rows = manifests.select(F.get_json_object("value", "$.version").alias("v")).agg(F.max("v")).first()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def read_table(spark: SparkSession, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{version}/{name}")
