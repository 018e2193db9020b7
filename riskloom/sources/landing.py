"""Landed per-symbol bar files: parsing, cleaning and per-file diagnostics.

A fetch run lands one CSV per symbol, ``.../run=<tag>/<SYMBOL>.csv``. After the column
header come two vendor header lines (price text 'Ticker', then 'Date'); every other line
is one bar. The symbol is the file name without '.csv', exactly as written.

The landing table holds one row per file line (``path``, ``line_no``, the raw column texts
and ``landed_at``). Parsing is a narrow projection, so it pipelines with the scan; the
benchmark symbol, re-landed by every run, is a tenth of all lines but spread over many
files, and every grouping below keys on the file or on (file, date), never on the symbol
alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import decimal_price, file_stem, finite_double, iso_date, truncated_long
from riskloom.sources.tables import BAR_FILES

HEADER_TEXTS = ("Ticker", "Date")
MAX_SYMBOL_LENGTH = 10
CSV_HEADER = "Price,Close,High,Low,Open,Volume,ticker"


def is_data_line(price: Column) -> Column:
    """Lines other than the two vendor header lines (a null price text is a data line)."""
    return F.coalesce(~price.isin(*HEADER_TEXTS), F.lit(True))


def parsed_date(path: Column, line_no: Column, price: Column, on_bad_date: str = "fail") -> Column:
    d = iso_date(price)
    if on_bad_date == "skip":
        return d
    if on_bad_date != "fail":
        raise ValueError("on_bad_date must be 'fail' or 'skip'")
    msg = F.concat(
        F.lit("bad bar date "), F.coalesce(F.to_json(F.struct(price)), F.lit("null")),
        F.lit(" in "), path, F.lit(" line "), line_no.cast("string"),
    )
    return F.when(d.isNull(), F.raise_error(msg)).otherwise(d)


def read_raw_bars(bar_files: DataFrame, on_bad_date: str = "fail") -> DataFrame:
    """One typed bar per data line; a data line without an ISO date fails the job by default.

    Prices are doubles (empty, NaN and other non-finite text give null) and volume is the
    number truncated toward zero. The ``ticker`` tag column is ignored.
    """
    lines = bar_files.where(is_data_line(F.col("price")))
    out = lines.select(
        "path",
        "line_no",
        "landed_at",
        file_stem(F.col("path")).alias("symbol"),
        parsed_date(F.col("path"), F.col("line_no"), F.col("price"), on_bad_date).alias("price_date"),
        finite_double(F.col("open")).alias("open"),
        finite_double(F.col("high")).alias("high"),
        finite_double(F.col("low")).alias("low"),
        finite_double(F.col("close")).alias("close"),
        truncated_long(F.col("volume")).alias("volume"),
    )
    return out.where(F.col("price_date").isNotNull()) if on_bad_date == "skip" else out


def clean_bars(bar_files: DataFrame, on_bad_date: str = "fail") -> DataFrame:
    """Table-ready bars: prices rounded half away from zero from the decimal text to decimal(12,4)."""
    lines = bar_files.where(is_data_line(F.col("price")))
    out = lines.select(
        "path",
        "line_no",
        "landed_at",
        file_stem(F.col("path")).alias("symbol"),
        parsed_date(F.col("path"), F.col("line_no"), F.col("price"), on_bad_date).alias("price_date"),
        decimal_price(F.col("open")).alias("open_price"),
        decimal_price(F.col("high")).alias("high_price"),
        decimal_price(F.col("low")).alias("low_price"),
        decimal_price(F.col("close")).alias("close_price"),
        truncated_long(F.col("volume")).alias("volume"),
    )
    return out.where(F.col("price_date").isNotNull()) if on_bad_date == "skip" else out


def clean_bars_table(bar_files: DataFrame) -> DataFrame:
    return clean_bars(bar_files).drop("landed_at")


def landing_repeated_dates(bar_files: DataFrame) -> DataFrame:
    """(path, date) pairs on two or more data lines of one file, and whether the lines agree."""
    lines = bar_files.where(is_data_line(F.col("price"))).select(
        "path",
        "line_no",
        parsed_date(F.col("path"), F.col("line_no"), F.col("price")).alias("price_date"),
        F.struct("open", "high", "low", "close", "volume").alias("v"),
    )
    g = lines.groupBy("path", "price_date").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(F.to_json(F.col("v"), {"ignoreNullFields": "false"})).alias("_variants"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    return g.where(F.col("n_lines") > 1).select(
        "path", "price_date", "n_lines", (F.col("_variants") == 1).alias("identical"), "first_line", "last_line"
    )


def landing_file_report(bar_files: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per landed file: symbol, data lines, missing closes, repeated dates, load status, registration."""
    data = is_data_line(F.col("price"))
    per_date = (
        bar_files.where(data)
        .select("path", iso_date(F.col("price")).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("path", "d")
        .agg(F.count("*").alias("n"))
        .groupBy("path")
        .agg(F.count_if(F.col("n") > 1).alias("n_repeated_dates"))
    )
    missing_close = data & finite_double(F.col("close")).isNull()
    files = bar_files.groupBy("path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(data).alias("n_lines"),
        F.count_if(missing_close).alias("n_missing_close"),
    )
    registered = tickers.select(F.col("symbol").alias("_s"), F.lit(True).alias("_reg")).distinct()
    out = files.join(per_date, "path", "left").withColumn("symbol", file_stem(F.col("path")))
    out = out.join(registered, F.col("symbol") == F.col("_s"), "left")
    return out.select(
        "path",
        "symbol",
        "landed_at",
        "n_lines",
        "n_missing_close",
        F.coalesce("n_repeated_dates", F.lit(0)).alias("n_repeated_dates"),
        F.when(F.length("symbol") > MAX_SYMBOL_LENGTH, "quarantined").otherwise("loaded").alias("status"),
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    )


def read_bar_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed CSV files (``<folder>/**/<SYMBOL>.csv``) into the landing-table layout.

    The declared schema holds the seven text columns; ``path`` is the file's URI from the
    file metadata, percent-decoded so the file name is the symbol as written, and ``line_no`` counts lines after the column header, starting at 2. Files
    are small (one symbol's history), so each file is numbered inside one task.
    """
    from pyspark.sql import Window
    from pyspark.sql import types as T

    text_cols = ["price", "close", "high", "low", "open", "volume", "ticker"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in text_cols])
    raw = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .schema(schema)
        .csv(folder)
        .select(*text_cols, F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")).alias("path"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
                F.monotonically_increasing_id().alias("_pos"))
    )
    line_no = F.row_number().over(Window.partitionBy("path").orderBy("_pos")) + 1
    return raw.select(
        "path", line_no.cast("int").alias("line_no"), *text_cols[:-1], "ticker", "landed_at"
    ).select(*BAR_FILES.names)
