"""Loading landed bar files into the stored history as new snapshots.

``load_bars`` parses every landed line with a fixed schema (a bad date fails the job),
quarantines files whose symbol does not fit the ticker table, registers new symbols,
merges the bars (see :mod:`riskloom.operators.ingest`) and writes a new snapshot holding
the extended ticker table, the merge state, the resulting ``daily_prices``, the paths
merged so far and a per-file load report. The manifest is written last, so a stopped run
leaves the previous snapshot current.

Keeping the merge state (first and last occurrence with their order keys) in the snapshot
makes later incremental loads exact whatever order files arrive in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import file_stem
from riskloom.operators import ingest
from riskloom.session import configure, work_dir
from riskloom.sources import snapshots
from riskloom.sources.landing import MAX_SYMBOL_LENGTH, clean_bars, is_data_line
from riskloom.sources.tables import DAILY_PRICES, tables

PATHS = T.StructType([T.StructField("path", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def history_with_symbol(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    t = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    return daily_prices.join(t, "ticker_id").select("symbol", *DAILY_PRICES.names[1:])


def load_report(bar_files: DataFrame) -> DataFrame:
    """Per file: symbol, landed_at, data lines and whether they were loaded or quarantined."""
    g = bar_files.groupBy("path").agg(
        F.max("landed_at").alias("landed_at"), F.count_if(is_data_line(F.col("price"))).alias("n_lines")
    )
    symbol = file_stem(F.col("path"))
    return g.select(
        "path",
        symbol.alias("symbol"),
        "landed_at",
        "n_lines",
        F.when(F.char_length(symbol) > MAX_SYMBOL_LENGTH, "quarantined").otherwise("loaded").alias("status"),
    )


def merge_into_snapshot(
    spark: SparkSession,
    root: str,
    tickers: DataFrame,
    base_state: DataFrame,
    unknown_stored: DataFrame,
    done_paths: DataFrame,
    bar_files: DataFrame,
    update_columns: Sequence[str] = ingest.UPDATE_COLUMNS,
) -> str:
    """Merge ``bar_files`` into ``base_state`` and write the result as a new committed version."""
    version = snapshots.new_version(root)
    ext = ingest.register_tickers(tickers, ingest.landed_symbols(bar_files), used_ids=unknown_stored)
    ext = snapshots.write_table(ext.drop("is_new"), version, "tickers", ["id"])
    landed = ingest.landed_states(ingest.loadable(clean_bars(bar_files)))
    state = ingest.combine_states(base_state.unionByName(landed))
    state = snapshots.write_table(state, version, "bar_state", ingest.KEY)
    bars = ingest.finish_states(state, update_columns)
    ids = ext.select(F.col("id").alias("ticker_id"), "symbol")
    prices = bars.join(ids, "symbol").select(*DAILY_PRICES.names).unionByName(unknown_stored)
    snapshots.write_table(prices, version, "daily_prices", ["ticker_id", "price_date"])
    paths = done_paths.unionByName(bar_files.groupBy("path").agg(F.max("landed_at").alias("landed_at"))).distinct()
    snapshots.write_table(paths, version, "merged_paths")
    snapshots.write_table(load_report(bar_files), version, "load_report")
    snapshots.commit(spark, version, {"job": "load_bar_files"})
    return version


def unknown_ticker_rows(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Stored bars whose ticker id is not registered: carried over unchanged."""
    return daily_prices.join(tickers.select(F.col("id").alias("ticker_id")), "ticker_id", "left_anti")


def load_bars(
    spark: SparkSession,
    tickers: DataFrame,
    daily_prices: DataFrame,
    bar_files: DataFrame,
    root: str,
    update_columns: Sequence[str] = ingest.UPDATE_COLUMNS,
) -> str:
    """Full load of every landed file over the stored tables; returns the new version path."""
    empty = spark.createDataFrame([], PATHS)
    return merge_into_snapshot(
        spark,
        root,
        tickers,
        ingest.stored_states(daily_prices, tickers),
        unknown_ticker_rows(daily_prices, tickers),
        empty,
        bar_files,
        update_columns,
    )


def load_incremental(
    spark: SparkSession,
    tickers: DataFrame,
    daily_prices: DataFrame,
    bar_files: DataFrame,
    root: str,
    merged_paths: Iterable[str] | None = None,
) -> str:
    """Merge only files not merged yet; the first run starts from the stored tables.

    The set of merged paths lives in the snapshot next to the history it produced. Without
    a snapshot, ``merged_paths`` names files the stored tables already reflect; their lines only tell which
    stored values are newer than the pending files, and add or change no bar. With nothing pending, the
    current version stays.
    """
    current = snapshots.latest_version(spark, root)
    if current is None:
        rows = [(p, None) for p in dict.fromkeys(merged_paths or [])]
        done = spark.createDataFrame(rows, PATHS)
        merged = bar_files.join(done.select("path"), "path", "left_semi")
        newest = clean_bars(merged).groupBy(*ingest.KEY).agg(F.max(ingest.landed_order()).alias("landed"))
        base = ingest.stored_states(daily_prices, tickers).join(newest, ingest.KEY, "left")
        base = base.withColumn("last_ord", F.coalesce("landed", "last_ord")).drop("landed")
        unknown = unknown_ticker_rows(daily_prices, tickers)
        tick = tickers
    else:
        done = snapshots.read_table(spark, current, "merged_paths")
        base = snapshots.read_table(spark, current, "bar_state")
        tick = snapshots.read_table(spark, current, "tickers")
        unknown = unknown_ticker_rows(snapshots.read_table(spark, current, "daily_prices"), tick)
    pending = bar_files.join(done.select("path"), "path", "left_anti")
    if current is not None and pending.isEmpty():
        return current
    return merge_into_snapshot(spark, root, tick, base, unknown, done, pending)


def snapshot_history(spark: SparkSession, version: str) -> DataFrame:
    return history_with_symbol(
        snapshots.read_table(spark, version, "daily_prices"), snapshots.read_table(spark, version, "tickers")
    )


# Jobs over a folder of stored tables, writing below the session's checkpoint folder.

def load_bar_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    configure(spark)
    t = tables(spark, base_dir)
    version = load_bars(spark, t.tickers, t.daily_prices, t.bar_files, root or work_dir(spark, "load_bar_files"))
    return snapshot_history(spark, version)


def incremental_bar_load(
    spark: SparkSession, base_dir: str, merged_paths: Iterable[str] | None = None, root: str | None = None
) -> DataFrame:
    """Merge the files that earlier calls with the same ``root`` have not merged; return the history."""
    configure(spark)
    t = tables(spark, base_dir)
    root = root or work_dir(spark, "incremental_bar_load")
    version = load_incremental(spark, t.tickers, t.daily_prices, t.bar_files, root, merged_paths)
    return snapshot_history(spark, version)


def register_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ticker table extended with landed symbols; return id, symbol and is_new."""
    configure(spark)
    t = tables(spark, base_dir)
    version = snapshots.new_version(work_dir(spark, "register_tickers"))
    ext = ingest.register_tickers(t.tickers, ingest.landed_symbols(t.bar_files))
    ext = snapshots.write_table(ext, version, "tickers_registered", ["id"])
    snapshots.write_table(ext.drop("is_new"), version, "tickers", ["id"])
    snapshots.commit(spark, version, {"job": "register_tickers"})
    return ext.select("id", "symbol", "is_new")


def upsert_prices(spark: SparkSession, base_dir: str, update_columns=ingest.UPDATE_COLUMNS) -> DataFrame:
    """Merge every cleaned landed line into the stored bars and write the result as a new snapshot."""
    configure(spark)
    t = tables(spark, base_dir)
    version = snapshots.new_version(work_dir(spark, "upsert_prices"))
    merged = ingest.upsert_prices(t.daily_prices, t.tickers, t.bar_files, update_columns)
    out = snapshots.write_table(merged, version, "prices_by_symbol", ingest.KEY)
    snapshots.commit(spark, version, {"job": "upsert_prices"})
    return out
