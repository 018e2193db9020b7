"""Places of a regular expression in a text column, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches in order: start and end in characters (end exclusive), and value.

    Matches lie between the pieces that splitting by the pattern leaves. The pattern mustn't
    match the empty string.
    """
    by = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.split(text, by, -1)

    def add(s: Column, pair: Column) -> Column:
        start = s["at"] + F.char_length(pair["piece"])
        end = start + F.char_length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(one)).alias("found"))

    values = F.regexp_extract_all(text, by, F.lit(0))
    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(pieces) - 1).alias("piece"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))
    return F.aggregate(pairs, start, add, lambda s: s["found"])
