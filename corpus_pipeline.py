"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the documents that the one before kept and returns documents with the same columns;
the last one adds their tokens. ``run`` writes every stage's result below the session's shared
checkpoint folder and reads it back, so that a stage starts from files and never repeats another.

Documents need a doc_id and a text; all their other columns stay as they are, whatever their
names. Stages read whole texts, however long, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, jaccard, pii, toxicity
from riskloom.llm.linear import held_out
from riskloom.llm.queries import table
from riskloom.llm.runtime import brought_back, set_aside, stored

#: Up to so many ids are sent to every task (about 130 MB), as a join would otherwise shuffle all texts.
SENT_IDS = 2_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject. Null and empty texts stay, and so do all without usable labels."""
    labels = toxicity.chain_labels(table(spark, sf_dir, "labels")).where(~held_out(F.col("doc_id")))
    chain = toxicity.train_toxicity(docs, labels)
    found = toxicity.score_toxicity(set_aside(docs), chain).where("not toxic or coalesce(text, '') = ''")
    return found.select(*brought_back(docs.columns))


def _sent(ids: DataFrame) -> DataFrame:
    """``ids``, to be sent to every task unless there are too many."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id.

    Of rows with one doc_id, one stays. Rows without an id stay, and so do null and empty texts.
    """
    groups = stored(jaccard.near_duplicates(docs), "groups")
    copies = _sent(groups.where("component_id <> doc_id").select("doc_id"))
    repeated = _sent(stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids"))
    kept = docs.join(copies, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(single).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a phrase of the benchmark. Null and empty texts hold none."""
    found = decontamination.find_contamination(set_aside(docs), table(spark, sf_dir, "benchmark"))
    found = found.where(F.size("spans") == 0)
    return found.select(*brought_back(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of any personal data in its place; n_chars, if there, is made to match."""
    clean = pii.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids in a new last column: ids, or ids_ where documents have such a column.

    Null and empty texts have no tokens.
    """
    name = "ids"
    while name in docs.columns:
        name += "_"
    found = bpe.encode_texts(set_aside(docs), bpe.read_vocabulary())
    return found.select(*brought_back(docs.columns), F.col("ids").alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
