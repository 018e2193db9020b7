"""CSV extracts and the vendor-layout bar files.

Extracts are written as a new committed version of a folder of CSV part files with a
header line each; the newest committed version replaces earlier ones for readers, and
nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources import snapshots
from riskloom.sources.landing import CSV_HEADER


def write_csv_extract(df: DataFrame, folder: str) -> int:
    """Write ``df`` as CSV with a header below a new version of ``folder``; return the rows written."""
    version = snapshots.new_version(folder)
    df.write.mode("errorifexists").option("header", True).csv(f"{version}/data")
    written = df.sparkSession.read.schema(df.schema).option("header", True).csv(f"{version}/data").count()
    snapshots.commit(df.sparkSession, version, {"rows": written})
    return written


def _text(c: str):
    """A column as CSV text: empty for null."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def vendor_lines(bars: DataFrame) -> DataFrame:
    """Every line of each symbol's vendor-layout file, numbered within the file.

    Line 0 is the column header, line 1 carries the symbol in every price column, line 2
    starts with 'Date', then one line per bar in date order: date, close, high, low, open,
    volume and the symbol tag.
    """
    symbols = bars.select("symbol").distinct()
    head = symbols.select("symbol", F.lit(0).alias("n"), F.lit(CSV_HEADER).alias("value"))
    tick = symbols.select(
        "symbol", F.lit(1).alias("n"),
        F.concat_ws(",", F.lit("Ticker"), *[F.col("symbol")] * 5, F.lit("")).alias("value"),
    )
    date = symbols.select("symbol", F.lit(2).alias("n"), F.lit("Date,,,,,,").alias("value"))
    body = bars.select(
        "symbol",
        (F.lit(2) + F.row_number().over(Window.partitionBy("symbol").orderBy("price_date"))).alias("n"),
        F.concat_ws(
            ",",
            F.date_format("price_date", "yyyy-MM-dd"),
            _text("close_price"), _text("high_price"), _text("low_price"), _text("open_price"), _text("volume"),
            F.col("symbol"),
        ).alias("value"),
    )
    return head.unionByName(tick).unionByName(date).unionByName(body)


def write_vendor_files(spark: SparkSession, bars: DataFrame, run_dir: str) -> list[str]:
    """Write one ``<SYMBOL>.csv`` per symbol into ``run_dir``; returns the symbols written.

    Spark writes one part file per symbol folder (each symbol's lines go to one task, in
    order); the part files are then renamed to their symbol through the Hadoop file system
    of ``run_dir``, a metadata operation per file.
    """
    lines = vendor_lines(bars).withColumn("k", F.hex(F.encode("symbol", "UTF-8")))
    staging = f"{run_dir}/_staging"
    (
        lines.repartition("k")
        .sortWithinPartitions("k", "n")
        .select("k", "value")
        .write.mode("errorifexists")
        .partitionBy("k")
        .text(staging)
    )
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    root = path_cls(staging)
    fs = root.getFileSystem(conf)
    written = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("k="):
            continue
        symbol = bytes.fromhex(name[2:]).decode("utf-8")
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {symbol}, found {len(parts)}")
        if not fs.rename(parts[0], path_cls(f"{run_dir}/{symbol}.csv")):
            raise RuntimeError(f"could not place {symbol}.csv in {run_dir}")
        written.append(symbol)
    fs.delete(root, True)
    return written
