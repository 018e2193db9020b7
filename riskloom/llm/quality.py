"""Quality classifier: naive Bayes support vectors over n-grams of words and word shapes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.linear import Chain, Rows, held_out, indicators, scored, train
from riskloom.llm.runtime import prepare

#: Chance from which a document counts as good.
THRESHOLD = 0.3
#: Shares of repeated word runs whose passing is a feature.
REPEATED = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)

_BYTES = np.arange(256)
#: lower case, upper case, digit, non-ASCII; other bytes are a kind each.
_KINDS = np.select([(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128], [0, 1, 2, 0], _BYTES + 3)


def features(texts: pa.Array) -> Rows:
    """Words; runs of one to three word shapes (kinds of the first, second and last bytes); repetition."""
    w = words.scan(texts, words.SPACED)
    n, owner, h = len(w.starts), w.owner(), w.hashes()
    docs = len(w.counts)
    if not n:
        return indicators(np.zeros(0, np.int64), np.zeros(0, np.uint64), docs)
    kinds = _KINDS[w.data]
    second, before_last = np.minimum(w.starts + 1, w.ends - 1), np.maximum(w.ends - 2, w.starts)
    shape = ((kinds[w.starts] * 260 + kinds[second]) * 260 + kinds[before_last]) * 260 + kinds[w.ends - 1]
    shape = words.mix(shape.astype(np.uint64) + np.uint64(1))
    found, run, runs = [(owner, h)], np.zeros(n, np.uint64), h.copy()
    for k in range(3):
        end = n - k
        run = run[:end] * np.uint64(31) + shape[k:]
        inside = owner[:end] == owner[k:]
        found.append((owner[:end][inside], words.mix(run[inside] + np.uint64(k))))
    # How much of a text has been said before: equal neighbours, and runs of three words.
    for k, salt in ((2, 101), (3, 202)):
        if k == 2:
            again = np.concatenate(([False], (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])))
        else:
            runs = words.mix(h[: n - 2] * np.uint64(3) + h[1 : n - 1] * np.uint64(5) + h[2:] * np.uint64(7)) if n > 2 else h[:0]
            order = np.lexsort((runs, owner[: len(runs)]))
            same = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
            again = np.zeros(n, bool)
            again[order[1:][same]] = True
        share = np.bincount(owner, again, docs) / np.maximum(1, w.counts)
        for i, least in enumerate(REPEATED):
            over = np.flatnonzero(share > least)
            found.append((over, words.mix(np.full(len(over), salt + i, np.uint64))))
    return indicators(np.concatenate([o for o, _ in found]), np.concatenate([x for _, x in found]), docs)


def train_quality(docs: DataFrame, labels: DataFrame) -> Chain:
    """Fit on labels.quality (1 good, 0 poor) of at most ``linear.SAMPLE_ROWS`` documents of either kind."""
    prepare(docs.sparkSession)
    return train(docs, labels, ["quality"], features)


def score_quality(docs: DataFrame, model: Chain) -> DataFrame:
    """``docs`` with ``score``, the chance that a whole text is good. Null texts score as empty ones.

    A column named score is replaced. Without labelled documents, all scores are 0.
    """
    prepare(docs.sparkSession)
    return scored(docs, model, features, ["score"])


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score by a model that never saw the labels of a fifth of them, marked held_out."""
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    found = score_quality(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
