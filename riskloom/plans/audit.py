"""Jobs that rebuild the past: the version history of landed bars, and risk runs as they could be made then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import ingest, versions
from riskloom.session import configure, work_dir
from riskloom.sources import snapshots
from riskloom.sources.tables import tables


def bar_version_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write every version of each landed bar, with its time span, as a new snapshot below ``root``."""
    configure(spark)
    version = snapshots.new_version(root or work_dir(spark, "bar_version_history"))
    found = versions.bar_versions(tables(spark, base_dir).bar_files)
    written = snapshots.write_table(found, version, "bar_versions", [*ingest.KEY, "valid_from"])
    snapshots.commit(spark, version, {"job": "bar_version_history"})
    return written


def risk_as_known(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each stored risk run computed anew from the bars that had landed when it ran."""
    root = root or work_dir(spark, "risk_as_known")
    history = bar_version_history(spark, base_dir, f"{root}/versions")
    t = tables(spark, base_dir)
    version = snapshots.new_version(root)
    held = versions.known_portfolios(t.risk_metrics, t.portfolio_holdings, t.tickers, history)
    held = snapshots.write_table(held, version, "known_portfolios")
    bars = snapshots.write_table(versions.known_bars(held, history), version, "known_bars")
    found = snapshots.write_table(versions.risk_as_known(held, bars), version, "risk_as_known")
    snapshots.commit(spark, version, {"job": "risk_as_known"})
    return found
