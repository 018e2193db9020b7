"""Personal data: fixed forms, and more identifiers found by bootstrapping from their contexts.

Entities of fixed form are seeds. What stands before them makes lexical patterns; identifiers in the
text and the patterns that they occur in form a graph, over which Spark spreads trust for a few
rounds: a pattern is as good as the identifiers in it, an identifier as good as its best pattern.
Patterns of plain words stand before all sorts of things, so they can't vouch for themselves.
Patterns that end up trusted mark identifiers that no fixed form knows. Texts are read once; the
graph holds only identifiers and their contexts, counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.matches import MATCHES, matches
from riskloom.llm.runtime import brought_back, set_aside, stored

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "id")

# A match can only begin where a run of its first characters does, or where the last match ended.
# Saying so, and giving nothing back, keeps the time in proportion to a text's length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: An identifier is a run of eight or more such characters with a digit among them.
IDENTIFIER = r"(?<![A-Za-z0-9._%+@-])[A-Za-z._%+@-]*+[0-9][A-Za-z0-9._%+@-]*+(?<=[A-Za-z0-9._%+@-]{8})"
#: Keys are seeds as well: 32 hexadecimal digits or more.
KEY = r"^[0-9a-f]{32,}$|^[0-9A-F]{32,}$"
#: What stands before an identifier on its line: a word with a sign that a value follows, or else the last one to three words.
CONTEXT = r"([^\s\d]{1,40}[^\S\n]*[=:#][^\S\n]*[\"'(]?)$"
WORDS = [rf"(?<=\s)((?:[^\s\d]{{1,40}}[^\S\n]+){{{n}}}[\"'(]?)$" for n in (1, 2, 3)]
CONTEXT_CHARS = 60
ROUNDS = 3
#: A pattern is trusted from this mean score on, if it holds so many different identifiers.
TRUST, SUPPORT = 0.5, 3

_SPANS = "array<struct<kind:int,start:int,end:int>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the check digit that payment cards have."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(number, F.char_length(number) - i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(number) - 1), F.lit(0), add) % 10 == 0


def _kept(kind: str, m: Column) -> Column:
    n = F.char_length(digits(m["value"]))
    if kind == "ip":
        # Without leading zeros, at most three digits and 255.
        parts = F.transform(F.split(m["value"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255")))
    if kind == "card":
        return (n >= 13) & (n <= 19) & passes_luhn(F.substring(digits(m["value"]), 1, 19))
    if kind == "phone":
        return (n >= 9) & (n <= 15)
    return F.lit(True)


def fixed_forms(text: Column) -> Column:
    """Spans (kind, start, end) of e-mail and IP addresses, payment cards and phone numbers, in this order."""
    forms = [("email", EMAIL, "@"), ("ip", IP, "."), ("card", CARD, ""), ("phone", PHONE, "+")]
    return F.concat(*[_spans(text, number, *form) for number, form in enumerate(forms)])


def _spans(text: Column, number: int, kind: str, pattern: str, sign: str) -> Column:
    found = F.filter(matches(text, pattern), lambda m: _kept(kind, m))
    spans = F.transform(found, lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    likely = F.contains(text, F.lit(sign)) & F.rlike(text, F.lit(pattern))
    return F.when(likely, spans.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _overlaps(spans: Column, m: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))


def learn_patterns(found: DataFrame) -> DataFrame:
    """Trusted contexts, from ``found``: context, value, seed (1 or 0) of every identifier."""
    signed = F.rlike("context", F.lit(CONTEXT))
    graph = stored(found.groupBy("context", "value").agg(F.max("seed").cast("double").alias("seed")), "identifiers")
    score = graph.select("context", "value", F.col("seed").alias("score"))
    for _ in range(ROUNDS):
        patterns = score.groupBy("context").agg(F.avg("score").alias("trust"), F.count("*").alias("n")).where(F.col("n") >= SUPPORT)
        best = graph.join(patterns, "context").groupBy("value").agg(F.max("trust").alias("best"), F.max(F.when(signed, F.col("trust"))).alias("best_signed"))
        given = F.when(signed, F.col("best")).otherwise(F.col("best_signed"))
        score = stored(graph.join(best, "value", "left").select("context", "value", F.greatest("seed", F.coalesce(given, F.lit(0.0))).alias("score")), "scores")
    trusted = score.groupBy("context").agg(F.avg("score").alias("trust"), F.count("*").alias("n"))
    return trusted.where((F.col("trust") >= TRUST) & (F.col("n") >= SUPPORT)).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key and ``spans``.

    Spans have kind (position in ``KINDS``), start and end in characters, end exclusive, sorted.
    The kinds of fixed form are complete; identifiers from learned patterns are added where they
    overlap none of them. Null and empty texts have none. ``text_key`` is a hash of the text, which
    tells rows with an equal doc_id apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    identifiers = F.when(F.rlike(F.col("text"), F.lit("[0-9]")), matches(F.col("text"), IDENTIFIER)).otherwise(F.array().cast(MATCHES))

    def described(m: Column, value: Column, seed: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS)))
        before = F.lower(F.concat(F.when(m["start"] <= CONTEXT_CHARS, "\n").otherwise(""), before))
        words = F.array(*[F.regexp_replace(F.regexp_extract(before, w, 1), r"\s+", " ") for w in WORDS])
        signed = F.regexp_extract(before, CONTEXT, 1)
        contexts = F.when(signed != "", F.array(signed)).otherwise(F.filter(words, lambda c: c != ""))
        return F.struct(contexts.alias("contexts"), value.alias("value"), m["start"].alias("start"), m["end"].alias("end"), seed.cast("int").alias("seed"))

    seeds = F.transform("fixed", lambda s: described(s, F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]), F.lit(1)))
    others = F.transform(F.filter(identifiers, lambda m: ~_overlaps(F.col("fixed"), m)), lambda m: described(m, m["value"], F.rlike(m["value"], F.lit(KEY))))

    read = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", "text", F.xxhash64("text").alias("text_key"), fixed_forms(F.col("text")).alias("fixed"))
        .select("doc_id", "text_key", "fixed", F.concat(seeds, others).alias("identifiers"))
    )
    read = stored(read, "personal-data")
    each = read.select("doc_id", "text_key", "fixed", F.explode("identifiers").alias("m")).select("doc_id", "text_key", "fixed", "m.*")
    each = each.withColumn("context", F.explode("contexts")).drop("contexts")
    trusted = learn_patterns(each)
    new = each.join(trusted, "context").where(~_overlaps(F.col("fixed"), F.struct("start", "end")))
    span = F.struct(F.lit(KINDS.index("id")).alias("kind"), "start", "end")
    new = new.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.array_sort(F.collect_set(span)).alias("new"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    spans = F.concat("fixed", F.coalesce("new", F.array().cast(_SPANS)))
    return read.join(new, same, "left").select("doc_id", "text_key", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind in brackets in place of all personal data in ``text``; rows and columns stay."""
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("spans"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col("text")

    def cut(s: Column, span: Column) -> Column:
        start = F.greatest(span["start"], s["at"])
        more = F.when(span["end"] <= s["at"], F.lit("")).otherwise(F.concat(F.substring(text, s["at"] + 1, start - s["at"]), F.when(span["start"] >= s["at"], names[span["kind"]]).otherwise("")))
        return F.struct(F.greatest(span["end"], s["at"]).alias("at"), F.concat(s["text"], more).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    new = F.aggregate("spans", start, cut, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.char_length(text))))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("key"))
    cleaned = set_aside(docs).join(found, same, "left").withColumn("text", F.when(F.col("spans").isNotNull(), new).otherwise(text))
    return cleaned.select(*brought_back(docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many of each fixed form, a digest of these spans, and all spans as text."""
    found = find_personal_data(docs)

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    fixed = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
