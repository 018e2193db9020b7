"""Symbols that move together, linked into a tree of greatest correlation.

Symbols are dealt into blocks, and each pair of blocks finds its own correlations. Of these it keeps only the
links of its own best forest, as a link that isn't in the best forest of some symbols is in none of more
symbols. The forests are then merged step by step, so that no task holds all returns or all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.returns import priced_bars, symbol_aligned_returns

#: Shared return dates that a link needs.
LEAST_DATES = 60
#: Symbols in a block on average (each series is sent once for every block, so that few large ones are best), and blocks that merge in one step along each side.
BLOCK, MERGED = 1024, 16
#: Sums tell nothing about a variance below this share of the mean square; such pairs are computed singly.
FLAT = 1e-6

_LINKS = "low long, high long, symbol_a string, symbol_b string, correlation double, n_dates long"
_SCHEMA = pa.schema([
    ("low", pa.int64()), ("high", pa.int64()), ("symbol_a", pa.string()), ("symbol_b", pa.string()), ("correlation", pa.float64()), ("n_dates", pa.int64()),
])


def best_links(a: np.ndarray, b: np.ndarray, correlation: np.ndarray) -> list[int]:
    """Positions of the links of a spanning forest with the greatest total correlation.

    Nodes are numbers in the order of their symbols; of equal correlations the first pair in this order counts.
    """
    parent = list(range(int(max(a.max(), b.max())) + 1)) if len(a) else []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    for i in np.lexsort((b, a, -correlation)).tolist():
        x, y = root(int(a[i])), root(int(b[i]))
        if x != y:
            parent[x] = y
            kept.append(i)
    return kept


def _correlations(returns: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each two rows over the dates that both know, NaN without a link, and the numbers of dates."""
    mask = known.astype(float)
    n = mask @ mask.T
    sums, squares, products = returns @ mask.T, returns**2 @ mask.T, returns @ returns.T
    with np.errstate(all="ignore"):
        spread = squares - sums**2 / n
        found = (products - sums * sums.T / n) / np.sqrt(spread * spread.T)
    found[n < LEAST_DATES] = np.nan
    unsure = (n >= LEAST_DATES) & ((spread <= FLAT * squares) | (spread.T <= FLAT * squares.T))
    for i, j in np.argwhere(np.triu(unsure, 1)).tolist():
        both = known[i] & known[j]
        x, y = returns[i, both], returns[j, both]
        flat = x.min() == x.max() or y.min() == y.max()
        found[i, j] = np.nan if flat else np.corrcoef(x, y)[0, 1]
    return np.clip(found, -1, 1), n


def _block_links(table: pa.Table) -> pa.Table:
    """The best links between two blocks of symbols, or within one."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    table = table.take(pa.array(np.array(sorted(range(table.num_rows), key=table["symbol"].to_pylist().__getitem__), np.int64)))
    names, block = table["symbol"].to_pylist(), table["block"].to_numpy()
    days = table["days"].combine_chunks()
    owner = np.repeat(np.arange(len(names)), np.diff(days.offsets.to_numpy()))
    dates, column = np.unique(days.flatten().to_numpy(), return_inverse=True)
    returns, known = np.zeros((len(names), len(dates))), np.zeros((len(names), len(dates)), bool)
    returns[owner, column] = table["returns"].combine_chunks().flatten().to_numpy()
    known[owner, column] = True
    found, n = _correlations(returns, known)
    linked = np.triu(~np.isnan(found), 1) & ((block[:, None] != block) | (low == high))
    a, b = np.nonzero(linked)
    kept = best_links(a, b, found[a, b])
    a, b = a[kept], b[kept]
    return pa.table([
        [low] * len(a), [high] * len(a), [names[i] for i in a], [names[i] for i in b], found[a, b], n[a, b].astype(np.int64),
    ], schema=_SCHEMA)


def _merged_links(table: pa.Table) -> pa.Table:
    """The best links of several forests."""
    ends = table["symbol_a"].to_pylist(), table["symbol_b"].to_pylist()
    number = {s: i for i, s in enumerate(sorted({*ends[0], *ends[1]}))}
    a, b = (np.array([number[s] for s in e], np.int64) for e in ends)
    return table.take(pa.array(best_links(a, b, table["correlation"].to_numpy()), pa.int64()))


def correlation_tree(daily_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """The links of the spanning forest of symbols that has the greatest total correlation.

    Two symbols can be linked when they share 60 return dates or more and neither has the same return on all of
    these. Symbols without such a partner have no rows. The last merge holds links only, a few for each symbol.
    """
    bars = priced_bars(daily_prices, tickers)
    n_blocks = bars.select(F.ceil(F.count_distinct("ticker_id") / BLOCK)).scalar()
    series = (
        symbol_aligned_returns(bars)
        .groupBy("symbol")
        .agg(F.array_sort(F.collect_list(F.struct(F.unix_date("price_date").alias("day"), "log_return"))).alias("r"))
        .where(F.size("r") >= LEAST_DATES)
        .select("symbol", F.pmod(F.xxhash64("symbol"), n_blocks).alias("block"), F.col("r.day").alias("days"), F.col("r.log_return").alias("returns"))
    )
    pairs = series.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    links = pairs.groupBy("low", "high").applyInArrow(_block_links, _LINKS)
    for _ in range(2):
        merged = links.withColumns({c: F.floor(F.col(c) / MERGED) for c in ("low", "high")})
        # Links of one group now carry the same numbers.
        links = merged.groupBy("low", "high").applyInArrow(_merged_links, _LINKS)
    links = links.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(0).cast("long")}).groupBy("low").applyInArrow(_merged_links, _LINKS)
    return links.select("symbol_a", "symbol_b", "correlation", "n_dates")
