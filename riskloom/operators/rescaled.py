"""Price histories on one scale, from landed files that were adjusted for splits and dividends at different times.

The newest file that has a date gives its bar. So a file's factor depends only on newer files' factors and on the
ratios of closes on shared dates. Spark finds these ratios date by date; a pass over each symbol's files, newest
first, then keeps no more than one number for each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import file_stem
from riskloom.functions.runs import runs
from riskloom.operators import ingest
from riskloom.operators.lookup import prices_with_symbol
from riskloom.sources.landing import MAX_SYMBOL_LENGTH, clean_bars

PRICES = ["open", "high", "low", "close"]


def file_bars(bar_files: DataFrame, tickers: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """The bars that each landed file gives alone, with the file's ``age`` among its symbol's: 0 for the newest.

    A symbol's stored bars count as its oldest file. Files with symbols that are too long are left out.
    """
    files = bar_files.groupBy("path", file_stem(F.col("path")).alias("symbol")).agg(F.max("landed_at").alias("landed_at"))
    files = files.where(F.char_length("symbol") <= MAX_SYMBOL_LENGTH)
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("landed_at"), F.desc("path"))
    ages = files.select("path", (F.row_number().over(newest_first) - 1).alias("age"))
    lines = ingest.landed_states(ingest.loadable(clean_bars(bar_files))).withColumn("path", F.col("first_ord.path"))
    prices = [
        F.col("last" if f"{c}_price" in ingest.UPDATE_COLUMNS else "first")[f"{c}_price"].cast("double").alias(c) for c in PRICES
    ]
    landed = ingest.combine_states(lines, "path").join(ages, "path").select("symbol", "age", "price_date", *prices)
    oldest = files.groupBy("symbol").agg(F.count("*").cast("int").alias("age"))
    stored = prices_with_symbol(daily_prices, tickers).join(oldest, "symbol", "left").select(
        "symbol", F.coalesce("age", F.lit(0)).alias("age"), "price_date", *[F.col(f"{c}_price").cast("double").alias(c) for c in PRICES]
    )
    return landed.unionByName(stored.dropDuplicates(["symbol", "price_date"]))


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's factor, from those of its symbol's newer files; shared dates arrive by symbol, newest file first.

    Files without shared dates don't arrive: their factor is 1.
    """
    current, known = None, {}
    for file in runs(batches, "symbol", "age"):
        symbol, age = file["symbol"][0].as_py(), file["age"][0].as_py()
        if symbol != current:
            current, known = symbol, {}
        newer, place = np.unique(file["newer"].to_numpy(), return_inverse=True)
        known[age] = float(np.median(np.array([known.get(a, 1.0) for a in newer.tolist()])[place] * file["ratio"].to_numpy()))
        yield pa.RecordBatch.from_pydict({"symbol": [symbol], "age": pa.array([age], pa.int32()), "factor": [known[age]]})


def rescaled_history(bars: DataFrame) -> DataFrame:
    """One bar per symbol and date of ``file_bars``, all on the scale of the symbol's newest file.

    An older file adds only dates that no newer one has. Its ``factor`` is the median ratio of the history's
    closes to its own over shared dates on which both exceed 0, or 1 without such dates. Nulls stay null.
    """
    newest = Window.partitionBy("symbol", "price_date").orderBy("age")
    placed = bars.withColumns({"newer": F.first("age").over(newest), "newer_close": F.first("close").over(newest)})
    both = (F.col("age") > F.col("newer")) & (F.col("close") > 0) & (F.col("newer_close") > 0)
    # One row for each shared date: a file's dates come together only in the task that needs them.
    factors = (
        placed.where(both)
        .select("symbol", "age", "newer", (F.col("newer_close") / F.col("close")).alias("ratio"))
        .repartition("symbol")
        .sortWithinPartitions("symbol", "age")
        .mapInArrow(_factors, "symbol string, age int, factor double")
    )
    placed = placed.where("age = newer").join(factors, ["symbol", "age"], "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    return placed.select("symbol", "price_date", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICES], "factor")
