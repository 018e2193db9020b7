"""Linear text classifiers over hashed n-gram indicators, fitted on a bounded sample.

N-gram indicators are scaled by naive Bayes log-count ratios and weighed by a hinge-loss model
that dual coordinate descent fits; a logistic curve turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
#: Most labelled documents of each combination of labels that a model is fitted on.
SAMPLE_ROWS = 5000


@dataclass
class Rows:
    """Feature indicators of documents: those of document i are at[ends[i - 1]:ends[i]]."""

    at: np.ndarray
    counts: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def indicators(owner: np.ndarray, hashes: np.ndarray, n: int) -> Rows:
    """Each document's distinct features, as numbers below ``FEATURES``."""
    key = (owner.astype(np.int64) << FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    key.sort()
    key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
    return Rows((key & (FEATURES - 1)).astype(np.int32), np.bincount(key >> FEATURE_BITS, minlength=n))


@dataclass
class Model:
    """Weight of each feature, of each extra input, a bias, and the curve's slope and offset."""

    weights: np.ndarray
    extra: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, rows: Rows, scale: np.ndarray, extra: np.ndarray) -> np.ndarray:
        n = len(rows.counts)
        length = np.sqrt(np.bincount(rows.owner, scale[rows.at] ** 2, n)) + 1e-9
        return np.bincount(rows.owner, self.weights[rows.at] * scale[rows.at], n) / length + extra @ self.extra + self.bias

    def chances(self, margins: np.ndarray) -> np.ndarray:
        if self.offset == -np.inf:
            return np.zeros(len(margins))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def log_count_ratios(rows: Rows, y: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share among documents of either class."""
    yes = np.bincount(rows.at, y[rows.owner], FEATURES) + 1
    no = np.bincount(rows.at, 1.0 - y[rows.owner], FEATURES) + 1
    return np.log(yes / yes.sum()) - np.log(no / no.sum())


def descend(rows: Rows, scale: np.ndarray, extra: np.ndarray, y: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Hinge-loss weights by dual coordinate descent, one document at a time in random order."""
    n, signs = len(y), np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, n / (2 * max(1, y.sum())), n / (2 * max(1, n - y.sum()))) * cost
    ends = np.cumsum(rows.counts)
    values = scale[rows.at]
    length = np.sqrt(np.bincount(rows.owner, values**2, n)) + 1e-9
    values /= np.repeat(length, rows.counts)
    squares = np.bincount(rows.owner, values**2, n) + (extra**2).sum(1) + 1
    weights, more, bias, alpha = np.zeros(FEATURES), np.zeros(extra.shape[1]), 0.0, np.zeros(n)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(n):
            at, x = rows.at[ends[i] - rows.counts[i] : ends[i]], values[ends[i] - rows.counts[i] : ends[i]]
            gap = 1 - signs[i] * (weights[at] @ x + more @ extra[i] + bias)
            new = min(max(alpha[i] + gap / squares[i], 0.0), share[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[at] += step * x
                more += step * extra[i]
                bias += step
                alpha[i] = new
    return Model(weights, more, bias)


def calibrated(model: Model, margins: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Model:
    """Fit the curve to margins of documents that the model hasn't seen, by Newton's method."""
    x = np.stack([margins, np.ones(len(y))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-3 * weight.mean() * at
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-3 * weight.mean() * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    model.slope, model.offset = max(float(at[0]), 1e-3), float(at[1])
    return model


def fit(rows: Rows, extra: np.ndarray, y: np.ndarray, weight: np.ndarray, folds: int = 5) -> tuple[Model, np.ndarray, np.ndarray]:
    """A calibrated model, its log-count ratios, and each document's chance by models that didn't see it."""
    fold = np.arange(len(y)) % folds
    ends = np.cumsum(rows.counts)

    def part(use: np.ndarray) -> Rows:
        return Rows(np.concatenate([rows.at[ends[i] - rows.counts[i] : ends[i]] for i in use] or [rows.at[:0]]), rows.counts[use])

    unseen = np.zeros(len(y))
    for k in range(folds):
        use, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        own = part(use)
        scale = log_count_ratios(own, y[use])
        unseen[rest] = descend(own, scale, extra[use], y[use]).margins(part(rest), scale, extra[rest])
    scale = log_count_ratios(rows, y)
    model = calibrated(descend(rows, scale, extra, y), unseen, y, weight)
    return model, scale, model.chances(unseen)


@dataclass
class Chain:
    """Models that each see the chances of those before them."""

    scales: list[np.ndarray]
    models: list[Model]

    def chances(self, rows: Rows) -> np.ndarray:
        found = np.zeros((len(rows.counts), 0))
        for scale, model in zip(self.scales, self.models, strict=True):
            p = model.chances(model.margins(rows, scale, found))
            found = np.concatenate((found, p[:, None]), 1)
        return found


def fit_chain(rows: Rows, labels: np.ndarray, weight: np.ndarray) -> Chain:
    """One model for each column of ``labels``, in order; later ones are fitted on out-of-fold chances."""
    seen, chain = np.zeros((len(labels), 0)), Chain([], [])
    for y in labels.T:
        model, scale, unseen = fit(rows, seen, y, weight)
        chain.models.append(model)
        chain.scales.append(scale)
        seen = np.concatenate((seen, unseen[:, None]), 1)
    return chain


def labelled_sample(labels: DataFrame, columns: list[str], most: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``most`` rows of each combination of labels (0 or 1), chosen by a hash of doc_id.

    ``weight`` is the number of labelled rows that a row stands for. Rows without a label or
    doc_id don't count, and of repeated doc_ids one row does.
    """
    usable = labels.dropna(subset=["doc_id", *columns]).groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in columns])
    usable = usable.where(" and ".join(f"{c} in (0, 1)" for c in columns))
    sizes = {tuple(r[c] for c in columns): r["n"] for r in usable.groupBy(*columns).agg(F.count("*").alias("n")).collect()}
    parts = []
    for values, n in sizes.items():
        match = F.lit(True)
        for c, v in zip(columns, values, strict=True):
            match = match & (F.col(c) == v)
        chosen = usable.where(match).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        parts.append(chosen.withColumn("weight", F.lit(n / min(n, most))))
    none = usable.where("false").withColumn("weight", F.lit(1.0))
    return reduce(DataFrame.union, parts, none)


def train(docs: DataFrame, labels: DataFrame, columns: list[str], features: Callable[[pa.Array], Rows], most: int = SAMPLE_ROWS) -> Chain:
    """Fit a chain on a bounded sample of labelled documents, in one task that reads only these.

    Without any labelled document, nothing gives a text a label: all chances are 0.
    """
    chosen = labelled_sample(labels, columns, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, y, weight = [], [], [], []
        for batch in batches:
            for part in words.slices(batch):
                rows.append(features(part.column("text")))
                ids.append(part.column("doc_id").to_numpy())
                y.append(np.stack([part.column(c).to_numpy() for c in columns], 1).astype(float))
                weight.append(part.column("weight").to_numpy())
        if not ids:
            return
        every = Rows(np.concatenate([r.at for r in rows]), np.concatenate([r.counts for r in rows]))
        order = np.argsort(np.concatenate(ids), kind="stable")
        ends = np.cumsum(every.counts)
        every = Rows(np.concatenate([every.at[ends[i] - every.counts[i] : ends[i]] for i in order]), every.counts[order])
        chain = fit_chain(every, np.concatenate(y)[order], np.concatenate(weight)[order])
        for scale, m in zip(chain.scales, chain.models, strict=True):
            numbers = np.concatenate((m.extra, [m.bias, m.slope, m.offset]))
            yield pa.RecordBatch.from_pylist([{"scale": scale.astype("<f4").tobytes(), "weights": m.weights.astype("<f4").tobytes(), "numbers": numbers.tolist()}])

    # The sample is bounded by ``most``, so that it can go to every scan task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = texts.repartition(1).mapInArrow(run, "scale binary, weights binary, numbers array<double>").collect()
    if not found:
        return Chain([np.zeros(FEATURES)] * len(columns), [Model(np.zeros(FEATURES), np.zeros(i), 0.0, 1.0, -np.inf) for i in range(len(columns))])
    scales, models = [], []
    for r in found:
        *extra, bias, slope, offset = r.numbers
        scales.append(np.frombuffer(r.scale, "<f4"))
        models.append(Model(np.frombuffer(r.weights, "<f4"), np.array(extra), bias, slope, offset))
    return Chain(scales, models)


def scored(docs: DataFrame, chain: Chain, features: Callable[[pa.Array], Rows], names: list[str]) -> DataFrame:
    """``docs`` with the chain's chances (double, 0 to 1) in the columns ``names``, which replace such of ``docs``."""
    to = docs.withColumns({c: F.lit(0.0) for c in names})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                p = chain.chances(features(part.column("text")))
                for i, c in enumerate(names):
                    part = part.set_column(part.schema.get_field_index(c), c, pa.array(p[:, i], pa.float64()))
                yield part

    return to.mapInArrow(run, to.schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training, by its id alone; one without an id is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))
