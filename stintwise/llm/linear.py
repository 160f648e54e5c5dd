"""Logistic regression on hashed text features, trained with
follow-the-regularised-leader (FTRL-proximal) updates.

Training keeps one running sum and one squared-gradient sum per feature, so each
feature has its own learning rate, and the L1 term leaves most weights at exactly
zero.  The rest is a small table of (feature, weight), which every task gets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.memory import release_memory

#: Turns an Arrow text column into slices of (first row, rows in the slice, features, row of each feature).
Features = Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Training:
    """How a classifier learns.

    `max_documents` bounds the labelled sample, which one task holds and reads
    `epochs` times.  A feature counts if it is in `min_documents` of the sample.
    `l1` is per square root of the sample's size, as the gradient sum of a feature
    without meaning grows with that root.
    """

    max_documents: int = 12_000
    epochs: int = 6
    min_documents: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.15
    l2: float = 1.0


@dataclass(frozen=True)
class Weights:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def fit(texts: Iterable[pa.Array], labels: np.ndarray, features: Features, how: Training) -> Weights:
    """Fit on texts in the given order; each feature of a text counts once, however often it occurs."""
    rows: list[np.ndarray] = []
    for column in texts:
        for _, count, found, of in features(column):
            bounds = np.searchsorted(of, np.arange(count + 1))
            found = _short(found)
            rows += [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    names = _in_enough_rows(rows, how.min_documents)
    for place, found in enumerate(rows):
        at = np.searchsorted(names, found)
        known = at < len(names)
        known[known] = names[at[known]] == found[known]
        rows[place] = np.append(at[known], len(names)).astype(np.int32)  # the last feature is the intercept
    lead, squares = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    l1 = np.full(len(names) + 1, how.l1 * np.sqrt(len(labels)))
    l1[-1] = 0
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    start = np.log(base / (1 - base))  # the intercept begins at the base rate

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1[at], 0)
        return -shrunk / ((how.beta + np.sqrt(squares[at])) / how.alpha + how.l2)

    for _ in range(how.epochs):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = probability(start + w.sum()) - label
            rate = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / how.alpha
            lead[at] += gradient - rate * w
            squares[at] += gradient**2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    return Weights(names[kept], final[kept], float(start + final[-1]))


def _in_enough_rows(rows: list[np.ndarray], least: int, parts: int = 32) -> np.ndarray:
    """The features, in order, that at least `least` of the rows have; each row is sorted and has none twice.

    One range of features is counted at a time, so the rows are never copied as a whole."""
    starts = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 32) // parts)
    edges = [np.append(np.searchsorted(row, starts.astype(np.uint32)), len(row)) for row in rows]
    names = [np.zeros(0, np.uint32)]
    for part in range(parts):
        found, counts = np.unique(np.concatenate([names[0], *[row[at[part] : at[part + 1]] for row, at in zip(rows, edges, strict=True)]]), return_counts=True)
        names.append(found[counts >= least])
    return np.concatenate(names)


def _short(features: np.ndarray) -> np.ndarray:
    """The upper half of the hashes: enough for the features that keep a weight, in half the memory."""
    return (features >> np.uint64(32)).astype(np.uint32)


def probability(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(column: pa.Array, weights: Weights, features: Features) -> np.ndarray:
    """Probability of label 1 for every text: the sum of the weights of its distinct features."""
    out = np.full(len(column), weights.intercept)
    likely = np.zeros(1 << 16, bool)  # most features have no weight; a look at 16 bits tells
    likely[weights.features >> np.uint32(16)] = True
    for first, count, found, of in features(column):
        found = _short(found)
        some = likely[found >> np.uint32(16)]
        found, of = found[some], of[some]
        at = np.searchsorted(weights.features, found)
        known = at < len(weights.features)
        known[known] = weights.features[at[known]] == found[known]
        pairs = np.unique(of[known] * max(len(weights.features), 1) + at[known])
        rows, at = np.divmod(pairs, max(len(weights.features), 1))
        out[first : first + count] += np.bincount(rows, weights.values[at], minlength=count)
    return probability(out)


def train_on_spark(docs: DataFrame, labels: DataFrame, label: str, features: Features, how: Training) -> Weights:
    """Join `labels` (doc_id, `label`) to `docs` (doc_id, text) and fit on at most about `how.max_documents` rows.

    The sample is drawn by a hash of doc_id, so it is the same in every run.  Rows
    with a NULL label or doc_id are not used.  Without any row, all weights are zero.
    """
    labels = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = how.max_documents / max(labels.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = labels.where(place < int(share * 1_000_000)) if share < 1 else labels
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
    schema = "feature long, weight double"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema({"doc_id": pa.int64(), "text": pa.string(), "label": pa.float64()}))
        order = np.argsort(_order(table["doc_id"].to_numpy()), kind="stable")
        labels, texts = table["label"].to_numpy()[order], _pieces(table["text"], order)
        del table  # the texts go as soon as their features are known
        model = fit(texts, labels, features, how)
        names = np.append(model.features, np.uint32(0)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.append(model.values, model.intercept))], ["feature", "weight"])
        del labels, texts, model, names
        release_memory()

    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "label").repartition(1)
    table = rows.mapInArrow(train, schema).toPandas()
    if table.empty:
        return Weights(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    return Weights(table["feature"].to_numpy()[:-1].astype(np.uint32), table["weight"].to_numpy()[:-1], float(table["weight"].iloc[-1]))


def _pieces(texts: pa.ChunkedArray, order: np.ndarray) -> Iterator[pa.Array]:
    """The texts in this order, some hundred at a time."""
    texts = texts.combine_chunks()
    for part in np.array_split(order, max(len(order) // 500, 1)):
        if len(part):
            yield texts.take(pa.array(part))


def _order(ids: np.ndarray) -> np.ndarray:
    """A fixed shuffle of ids, so that neighbours in the table are not neighbours in training."""
    return pd.util.hash_array(ids.astype(np.int64))


def score_on_spark(docs: DataFrame, weights: Weights, features: Features, text: str = "text") -> DataFrame:
    """Add the column `score` to `docs`, in place of one it may have; all other columns stay."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(column, model.value, features))

    return docs.withColumn("score", scored(docs[text]))
