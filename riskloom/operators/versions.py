"""What was known when: versions of landed bars, and risk as it stood at past runs.

The load keeps a bar's first high, low and volume and its latest open and close. So a bar changes only
when a later file brings another open or close, and its versions are found in one window over
the lines of a (symbol, date), which no symbol's number of files or dates can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import ingest, portfolio
from riskloom.sources.landing import clean_bars


def bar_versions(bar_files: DataFrame) -> DataFrame:
    """Every version of each landed bar with the time span in which it was current.

    A file takes effect when it lands; of lines that take effect together, the last one counts.
    Values that land again unchanged make no new version. ``valid_to`` is null for the current one.
    """
    bar = Window.partitionBy(*ingest.KEY)
    in_order = bar.orderBy("landed_at", "path", "line_no")
    later = F.struct("open_price", "close_price")
    lines = ingest.loadable(clean_bars(bar_files)).select(
        *ingest.KEY,
        F.col("landed_at").alias("valid_from"),
        later.alias("later"),
        *[F.first(c).over(in_order).alias(c) for c in ("high_price", "low_price", "volume")],
        F.lead("landed_at").over(in_order).alias("next"),
    )
    settled = lines.where(~F.col("next").eqNullSafe(F.col("valid_from")))
    by_time = bar.orderBy("valid_from")
    before = F.lag("later").over(by_time)
    changed = settled.withColumn("new", before.isNull() | (before != F.col("later"))).where("new")
    return changed.select(
        *ingest.KEY,
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        *[(F.col("later")[c] if c in ingest.UPDATE_COLUMNS else F.col(c)).alias(c) for c in ingest.VALUE_COLUMNS],
    )


def known_moments(moments: DataFrame, versions: DataFrame) -> DataFrame:
    """For each (symbol, created_at) of ``moments``, ``known``: the last change of the symbol's bars up to then."""
    changes = versions.select("symbol", F.col("valid_from").alias("at"), F.lit(0).alias("asks"), F.col("valid_from").alias("change")).distinct()
    asked = moments.select("symbol", F.col("created_at").alias("at"), F.lit(1).alias("asks"), F.lit(None).cast("timestamp").alias("change")).distinct()
    so_far = Window.partitionBy("symbol").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    both = changes.union(asked).withColumn("known", F.last("change", ignorenulls=True).over(so_far))
    return both.where("asks = 1").select("symbol", F.col("at").alias("created_at"), "known")


def known_portfolios(risk_metrics: DataFrame, holdings: DataFrame, tickers: DataFrame, versions: DataFrame) -> DataFrame:
    """The holdings of every stored run, each ticker as it was known then.

    A ticker known in the same state has the same ``ticker_id`` in all runs, and runs that knew the same
    of one portfolio share a ``state``, the smallest of their ids.
    """
    runs = risk_metrics.where("portfolio_id is not null and created_at is not null").select("id", "portfolio_id", "created_at")
    names = tickers.select(F.col("id").alias("ticker_id"), "symbol")
    held = runs.join(holdings.select("portfolio_id", "ticker_id", "weight"), "portfolio_id").join(names, "ticker_id", "left")
    held = held.join(known_moments(held.where("symbol is not null"), versions), ["symbol", "created_at"], "left")
    held = held.withColumn("ticker_id", F.xxhash64("ticker_id", "known"))
    same = held.groupBy("id", "portfolio_id").agg(F.array_sort(F.collect_list("ticker_id")).alias("tickers"))
    same = same.withColumn("state", F.min("id").over(Window.partitionBy("portfolio_id", "tickers"))).select("id", "state")
    return held.join(same, "id").select("id", "portfolio_id", "state", "ticker_id", "symbol", "known", "weight")


def known_bars(held: DataFrame, versions: DataFrame) -> DataFrame:
    """The bars of each ticker of ``known_portfolios`` in the state in which it was known."""
    wanted = held.where("known is not null").select("ticker_id", "symbol", "known").distinct()
    current = (F.col("valid_from") <= F.col("known")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("known")))
    return versions.join(wanted, "symbol").where(current).select("ticker_id", "price_date", *ingest.VALUE_COLUMNS)


def risk_as_known(held: DataFrame, bars: DataFrame) -> DataFrame:
    """Risk measures of each run of ``known_portfolios`` on the ``known_bars`` of its time."""
    once = held.where("id = state").select(F.col("state").alias("portfolio_id"), "ticker_id", "weight")
    names = held.where("symbol is not null").select(F.col("ticker_id").alias("id"), "symbol").distinct()
    found = portfolio.risk_summary(once, names, bars).withColumnRenamed("portfolio_id", "state")
    runs = held.select("id", "portfolio_id", "state").distinct()
    return runs.join(found, "state").select("id", "portfolio_id", *portfolio.METRIC_COLUMNS)
