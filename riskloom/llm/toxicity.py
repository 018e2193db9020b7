"""Toxicity by a classifier chain: first whether a text is junk, then, knowing that, whether it is toxic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.linear import Chain, Rows, held_out, indicators, scored, train
from riskloom.llm.runtime import prepare

#: Categories in the chain's order. The last one decides.
CATEGORIES = ("junk", "toxic")
THRESHOLD = 0.5
#: Bytes of a word's beginning that are features, besides the word.
BEGINNINGS = (3, 4, 5, 6, 8)


def features(texts: pa.Array) -> Rows:
    """Words of letters and digits, and their beginnings, so that inflected insults are known too."""
    w = words.scan(texts, words.ALNUM)
    owner, found = w.owner(), [w.hashes()]
    owners = [owner]
    for k in BEGINNINGS:
        long = w.ends - w.starts > k
        found.append(words.mix(w.hashes(w.starts[long], w.starts[long] + k) + np.uint64(k)))
        owners.append(owner[long])
    return indicators(np.concatenate(owners), np.concatenate(found), len(w.counts))


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> Chain:
    """Fit the chain on ``labels`` (doc_id and a column of 0 or 1 for each category)."""
    prepare(docs.sparkSession)
    return train(docs, labels, list(categories), features)


def score_toxicity(docs: DataFrame, chain: Chain, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``docs`` with ``p_<category>`` for each category, and ``toxic``: the last one's chance is 0.5 or more.

    Whole texts are read. A null or empty text has no words and gets the chance of a text without evidence.
    Columns with these names are replaced. Without labelled documents, all chances are 0.
    """
    prepare(docs.sparkSession)
    names = [f"p_{c}" for c in categories]
    return scored(docs.drop("toxic"), chain, features, names).withColumn("toxic", F.col(names[-1]) >= THRESHOLD)


def chain_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories from quality marks and toxicity marks."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's chances and verdict, by a chain that never saw the labels of a fifth of them (``linear.held_out``)."""
    chain = train_toxicity(docs, chain_labels(labels).where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs.select("doc_id", "text"), chain).select("doc_id", *[f"p_{c}" for c in CATEGORIES], "toxic")
