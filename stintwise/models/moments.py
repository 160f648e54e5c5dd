"""Weighted model moments, aggregated on Spark.

A model row is ``features: array<struct<feature: string, value: double>>``
with a ``label`` and a ``weight``.  A constant and the label join the row's
features, and every unordered pair of these entries is emitted with weight *
product.  One hash aggregate over the pairs then yields, per group, the sums
of w, w*y, w*y*y, w*x, w*x*y and w*x*x'.  Partial aggregation collapses the
pairs map-side, so what is shuffled and collected is bounded by the pairs of
players who share the court, never by the number of rows.

Features enter the pairs as the 64-bit xxhash of their name.  The names come
from a separate distinct over the features (sized by the players), which also
proves that no two share a hash.  A summed pair is then stored under the two
places in that list: two 32-bit numbers and the sum, 16 bytes in all.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse
from stintwise.models.linalg import SymmetricSparse

#: Places of the constant and the label; features count from 0.  Their keys are the same numbers.
CONSTANT, LABEL = -2, -1


def feature_key(name: Column) -> Column:
    """The numeric key of a feature name in the pair table."""
    return F.xxhash64(name)


def _entries(features: Column, label: Column) -> Column:
    def entry(key: Column, value: Column) -> Column:
        return F.struct(key.cast("long").alias("key"), value.cast("double").alias("v"))

    given = F.array(entry(F.lit(CONSTANT), F.lit(1.0)), entry(F.lit(LABEL), label))
    return F.concat(given, F.transform(features, lambda f: entry(feature_key(f["feature"]), f["value"])))


def feature_dictionary(rows: DataFrame) -> pd.DataFrame:
    """(feature, key) of every feature of the rows, sorted by name.

    Raises if two names share a key, so moments indexed by key are exact."""
    names = (
        rows.select(F.explode(F.col("features.feature")).alias("feature"))
        .distinct()
        .select("feature", feature_key(F.col("feature")).alias("key"))
        .toPandas()
    )
    shared = names["key"].duplicated(keep=False) | names["key"].isin([CONSTANT, LABEL])
    if shared.any():
        clash = names[shared].sort_values("key")
        raise ValueError(f"feature names share a 64-bit key: {clash['feature'].tolist()[:4]}")
    return names.sort_values("feature", kind="stable").reset_index(drop=True)


def moment_sums(rows: DataFrame, names: pd.DataFrame, by: list[str] | None = None, parts: tuple[str, int] | None = None) -> DataFrame:
    """Summed pair products: (by..., i int, j int, s double) with i <= j, places in `names`.
    With `parts`, a column and how many values it has from 0 on, `s` is an array with the sum
    for each value, so that a pair is shuffled once for all of them.

    The entries are exploded twice, which Spark runs in generated code; the
    ordered filter keeps each unordered pair once.  Every row yields up to a
    hundred and fifty pairs, so the rows are first spread round-robin over the
    shuffle partitions: a few large input partitions (small model tables are
    coalesced) would otherwise leave the explosion to a few tasks."""
    by = by or []
    spark = rows.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = _entries(F.col("features"), F.col("label")).alias("entries")
    kept = by + ([parts[0]] if parts else [])
    base = rows.repartition(spread).select(*kept, F.col("weight").cast("double").alias("w"), entries)
    firsts = base.select(*kept, "w", "entries", F.explode("entries").alias("a"))
    pairs = firsts.select(*kept, "w", "a", F.explode("entries").alias("b")).where("b.key >= a.key")
    product = F.col("w") * F.col("a.v") * F.col("b.v")
    total = F.array(*[F.sum(F.when(F.col(parts[0]) == part, product).otherwise(0.0)) for part in range(parts[1])]) if parts else F.sum(product)
    sums = pairs.groupBy(*by, F.col("a.key").alias("a"), F.col("b.key").alias("b")).agg(total.alias("s"))

    # One row per player, already held here: small enough for every executor.
    keys = [CONSTANT, LABEL, *names["key"].tolist()]
    places = spark.createDataFrame(list(zip(keys, range(CONSTANT, len(names)))), "key long, place int")
    one, other = (F.broadcast(places.select(F.col("key").alias(key), F.col("place").alias(place))) for key, place in (("a", "i"), ("b", "j")))
    return sums.join(one, "a").join(other, "b").select(*by, F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "s")


def net_features(rows: DataFrame) -> DataFrame:
    """Net model rows in the generic form: feature = player_id."""
    return rows.withColumn(
        "features",
        F.transform("players", lambda p: F.struct(p["player_id"].alias("feature"), p["value"].alias("value"))),
    )


def two_sided_features(rows: DataFrame, separator: str = ":") -> DataFrame:
    """Two-sided rows in the generic form: feature = side + separator + player_id."""
    return rows.withColumn(
        "features",
        F.transform(
            "features",
            lambda f: F.struct(
                F.concat(f["side"], F.lit(separator), f["player_id"]).alias("feature"),
                f["value"].alias("value"),
            ),
        ),
    )


@dataclass
class Moments:
    """Moments of one set of observations over a fixed feature index."""

    names: np.ndarray  # feature names, index order
    rows: int
    sw: float
    sy: float
    syy: float
    sx: np.ndarray
    sxy: np.ndarray
    gram: SymmetricSparse

    @property
    def size(self) -> int:
        return len(self.names)


def without_effects(m: Moments, ratings: np.ndarray) -> Moments:
    """The moments after each row's label has lost the sum of value * rating over its features."""
    known = m.gram.matvec(ratings)
    syy = m.syy - 2 * ratings @ m.sxy + ratings @ known
    return replace(m, sy=m.sy - float(m.sx @ ratings), syy=float(syy), sxy=m.sxy - known)


def merged_features(m: Moments, group: np.ndarray, names: np.ndarray) -> Moments:
    """The moments after each group of features has become one whose value is their sum.

    `group` gives every feature's place in `names`."""
    size = len(names)
    both = m.gram.merged(group, size)
    i, j = np.triu_indices(size)
    sx, sxy = (np.bincount(group, values, size) for values in (m.sx, m.sxy))
    return replace(m, names=names, sx=sx, sxy=sxy, gram=SymmetricSparse(i, j, both[i, j], size))


def moments_over_same_pairs(parts: Iterable[tuple[np.ndarray, ...]], names: np.ndarray) -> list[Moments]:
    """One set of moments for each column of sums; all share the places of their pairs.

    Every part has arrays i, j and the sums, any number of rows of one group's summed
    pairs.  A part is taken apart as it comes, so the group is never held twice.
    """
    size = len(names)
    places: tuple[list, list] = [], []
    values: list[list] = []
    low: list[np.ndarray] = []  # per column of sums: what the constant and the label give with each other and with features
    for i, j, *sums in parts:
        if not values:
            values, low = [[] for _ in sums], [np.zeros((2, 2 + size)) for _ in sums]
        pair = i >= 0
        places[0].append(i[pair].astype(np.int32))
        places[1].append(j[pair].astype(np.int32))
        for column, kept, known in zip(sums, values, low, strict=True):
            kept.append(column[pair])
            np.add.at(known, (i[~pair] - CONSTANT, j[~pair] - CONSTANT), column[~pair])

    def joined(pieces: list) -> np.ndarray:
        out = np.concatenate(pieces)
        pieces.clear()
        return out

    gram = None
    found = []
    for kept, ((sw, sy, *sx), (_, syy, *sxy)) in zip(values, low, strict=True):
        gram = gram.with_values(joined(kept)) if gram else SymmetricSparse(joined(places[0]), joined(places[1]), joined(kept), size)
        found.append(Moments(names, 0, float(sw), float(sy), float(syy), np.array(sx), np.array(sxy), gram))
    return found


def moments_of(i: np.ndarray, j: np.ndarray, s: np.ndarray, names: np.ndarray, rows: int = 0) -> Moments:
    """Moments from the columns of one group's summed pairs."""
    return replace(moments_over_same_pairs([(i, j, s)], names)[0], rows=rows)


@dataclass
class StoredMoments:
    """Moments whose summed pairs stay on the cluster, as pairs of players outgrow the driver."""

    names: np.ndarray
    rows: int
    sums: DataFrame

    @property
    def size(self) -> int:
        return len(self.names)

    def fit(self, model: Callable[[Moments], Any]) -> Any:
        """What `model` makes of the moments.  It runs in a task; only its result, which
        should have the size of the features, comes to the driver."""
        names, rows = self.names, self.rows

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (tuple(batch[name].to_numpy() for name in "ijs") for batch in batches)
            found = moments_over_same_pairs(parts, names)
            if found:
                result = model(replace(found[0], rows=rows))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(result)], pa.binary())], ["result"])

        found = self.sums.coalesce(1).mapInArrow(solve, "result binary").collect()
        return pickle.loads(found[0]["result"]) if found else model(no_moments(names))


def no_moments(names: np.ndarray) -> Moments:
    """The moments of no rows at all."""
    none = np.zeros(0)
    zeros = np.zeros(len(names))
    return Moments(names, 0, 0.0, 0.0, 0.0, zeros, zeros, SymmetricSparse(none, none, none, len(names)))


def fitted(moments: Moments | StoredMoments, model: Callable[[Moments], Any]) -> Any:
    """What `model` makes of the moments, wherever they are."""
    return moments.fit(model) if isinstance(moments, StoredMoments) else model(moments)


def store_moments(rows: DataFrame) -> StoredMoments:
    """Aggregate the moments and keep them on the cluster, indexed by feature name."""
    names = feature_dictionary(rows)
    return StoredMoments(names["feature"].to_numpy().astype(str), rows.count(), reuse(moment_sums(rows, names)))


def collect_moments(rows: DataFrame) -> Moments:
    """Aggregate on Spark and bring the moments to the driver, indexed by feature name.

    For few players, as there can be as many sums as pairs of them; see `store_moments`."""
    names = feature_dictionary(rows)
    sums = moment_sums(rows, names).toPandas()
    return moments_of(*(sums[c].to_numpy() for c in "ijs"), names["feature"].to_numpy(), rows.count())
