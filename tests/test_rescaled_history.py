"""Histories on one scale against a plain loop over each symbol's files."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.operators import rescaled
from riskloom.sources.tables import tables

SCHEMA = "symbol string, age int, price_date date, open double, high double, low double, close double"


def plain(rows):
    files, out = {}, {}
    for r in rows:
        files.setdefault(r["symbol"], {}).setdefault(r["age"], {})[r["price_date"]] = r
    for symbol, by_age in files.items():
        history = {}
        for _, bars in sorted(by_age.items()):
            ratios = [history[d][3] / b["close"] for d, b in bars.items() if d in history and (history[d][3] or 0) > 0 and (b["close"] or 0) > 0]
            factor = float(np.median(ratios)) if ratios else 1.0
            for d, b in bars.items():
                history.setdefault(d, (*(None if b[c] is None else b[c] * factor for c in rescaled.PRICES), factor))
        out |= {(symbol, d): pytest.approx(v, rel=1e-9) if None not in v else v for d, v in history.items()}
    return out


def found(df):
    rows = df.collect()
    out = {(r["symbol"], r["price_date"]): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_chains_of_files_nulls_and_files_without_shared_dates(spark):
    # Prices are made up for the test.
    draw, rows = np.random.default_rng(1), []
    for age in range(6):
        for day in range(60 - 10 * age, 78 - 10 * age):
            close = float(draw.uniform(9, 11)) / (1 + age) if draw.random() > 0.1 else [None, 0.0][day % 2]
            rows.append(("A", age, day, 1.0, 2.0, 0.5, close))
    rows += [("B", 0, 5, 1.0, 1.0, 1.0, 1.0), ("B", 1, 4, 2.0, 2.0, 2.0, 2.0)]
    bars = spark.createDataFrame(rows, SCHEMA.replace("price_date date", "day int")).withColumn("price_date", F.date_from_unix_date("day")).drop("day")
    result = found(rescaled.rescaled_history(bars))
    assert result == plain(bars.collect())
    assert [v[4] for k, v in result.items() if k[0] == "B"] == [1.0, 1.0]


def test_stored_and_landed_bars_and_a_constant_that_changes_only_factors(spark, data_root):
    t = tables(spark, os.path.join(data_root, "sf0.001"))
    bars = rescaled.file_bars(t.bar_files, t.tickers, t.daily_prices)
    first = found(rescaled.rescaled_history(bars))
    assert first == plain(bars.collect()) and first
    tripled = bars.withColumns({c: F.when(F.col("age") == 1, F.col(c) * 3).otherwise(F.col(c)) for c in rescaled.PRICES})
    shared = bars.where("age = 0").select("symbol", "price_date").intersect(bars.where("age = 1 and close > 0").select("symbol", "price_date"))
    linked = {r["symbol"] for r in shared.select("symbol").distinct().collect()}
    for k, v in found(rescaled.rescaled_history(tripled)).items():
        if k[0] in linked:
            assert v[3] == (None if first[k][3] is None else pytest.approx(first[k][3], rel=1e-9))


def test_a_files_dates_may_arrive_in_several_batches():
    # Ratios are made up for the test. File 1 has no shared date, so that its factor is 1.
    rows = [("AA", 2, 0, 2.0), ("AA", 2, 1, 4.0), ("AA", 2, 0, 3.0), ("AA", 3, 2, 5.0), ("BB", 1, 0, 7.0)]
    table = pa.table(dict(zip(("symbol", "age", "newer", "ratio"), map(list, zip(*rows, strict=True)), strict=True)))
    for size in (1, 2, 5):
        found = pa.Table.from_batches(rescaled._factors(iter(table.to_batches(max_chunksize=size))))
        assert found.to_pydict() == {"symbol": ["AA", "AA", "BB"], "age": [2, 3, 1], "factor": [3.0, 15.0, 7.0]}
