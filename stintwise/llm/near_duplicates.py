"""Near-duplicate documents by HyperMinHash.

A document is its set of distinct word shingles.  Each shingle's hash picks one of
128 buckets, and a bucket keeps its least hash in two bytes: the number of leading
zeros and the ten bits after them.  Groups of these registers serve as keys under
which similar documents meet; the share of equal registers, less those equal by
chance, estimates similarity, and what passes is compared on the full sets.

Work follows the number of documents, not of pairs.  Equal sets are one node.  Under a
key with few nodes all pairs are candidates; under one with many, each node is only
paired with the key's hub, the node that shares most keys with others, and all meet
again under longer keys.  Where components still meet under such a crowded key, as texts
built on one template do, their nodes are compared by their rarest shingles: two similar
sets have one of those in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.components import connected_components
from stintwise.llm.storage import stored
from stintwise.llm.text_arrays import BETWEEN_SPACES, LOWER, grams, mix, text_slices, word_hashes

BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
SLOT_BITS = 20  # of a shingle's hash, by which its frequency is counted
_CHANCE = 2.0**-MANTISSA_BITS / 3  # registers of unlike sets that agree anyhow
#: For each empty bucket, the order in which it looks for a filled one to borrow from.
_LENDERS = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `size` words as sorted hashes.

    Words lie between white space, A-Z in lower case.  A text of fewer words is one
    shingle, a text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, begins = word_hashes(LOWER[data], offsets, BETWEEN_SPACES)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
        shingles, of = grams(words, rows, tuple(range(1, size)))
        cuts = np.searchsorted(of, np.arange(len(offsets)))
        for row in range(len(offsets) - 1):
            found = words[begins[row] : begins[row + 1]]
            if 0 < len(found) < size:
                yield grams(found, np.zeros(len(found), np.int64), tuple(range(1, len(found))))[0] + np.uint64(len(found))
            else:
                yield np.unique(shingles[cuts[row] : cuts[row + 1]])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty sorted set."""
    buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    filled, first = np.unique(buckets, return_index=True)
    least = (shingles[first] << np.uint64(BUCKET_BITS)) | np.uint64(1)
    zeros = np.minimum(64 - np.frexp(least.astype(np.float64))[1], 62).clip(0).astype(np.uint64)
    bits = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = (zeros << np.uint64(MANTISSA_BITS)) | bits
    if len(filled) < BUCKETS:
        full = np.zeros(BUCKETS, bool)
        full[filled] = True
        lender = _LENDERS[np.arange(BUCKETS), np.argmax(full[_LENDERS], axis=1)]
        out = np.where(full, out, out[lender])
    return out


def _sign(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, row_id, n_shingles, set_id (equal for equal sets) and registers of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_summaries(batch.column("text"), size))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*sets, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_id"), *columns], ["doc_id", "row_id", "n_shingles", "set_id", "registers"])

    schema = "doc_id long, row_id long, n_shingles long, set_id long, registers binary"
    return docs.select("doc_id", "row_id", "text").mapInArrow(sign, schema)


def _summaries(column: pa.Array, size: int) -> Iterator[tuple[int, int | None, bytes | None]]:
    for found in shingle_sets(column, size):
        if len(found):
            yield len(found), int(mix(found).sum(dtype=np.uint64).view(np.int64)), registers(found).tobytes()
        else:
            yield 0, None, None


def _keys(width: int) -> Callable[[str], Column]:
    """A function of the registers: 32 keys, each from `width` registers in a row."""

    @F.arrow_udf("array<long>")
    def keys(column: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)
        ring = np.concatenate([values, values[:, :width]], axis=1).astype(np.uint64)
        total = np.tile(np.arange(BUCKETS // 4, dtype=np.uint64), (len(values), 1))
        for place in range(width):
            total = mix(total + (ring[:, place : place + BUCKETS : 4] << np.uint64(8)))
        ends = np.arange(len(values) + 1, dtype=np.int32) * (BUCKETS // 4)
        return pa.ListArray.from_arrays(ends, total.ravel().view(np.int64))

    return keys


def _candidates(nodes: DataFrame, few: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of nodes that share a key, a < b, and set_id and key where a short key has too many nodes for all pairs."""
    pairs, crowds = [], []
    for width in (4, 8, 16):
        keyed = nodes.select("set_id", F.explode(_keys(width)("registers")).alias("key"))
        sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stored(keyed.join(sizes, "key"))
        crowded = shared.where(F.col("size") > few)
        crowds.append(crowded.select("set_id", "key"))
        weight = shared.groupBy("set_id").agg(F.sum("size").alias("weight"))
        hubs = crowded.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
        pairs.append(crowded.join(hubs, "key").select(F.col("set_id").alias("one"), F.col("hub.set_id").alias("other")))
        quiet = shared.where(F.col("size") <= few)
        others = quiet.select("key", F.col("set_id").alias("other"))
        pairs.append(quiet.join(others, "key").where("set_id < other").select(F.col("set_id").alias("one"), "other"))
        nodes = nodes.join(crowded.select("set_id").distinct(), "set_id", "left_semi")
    found = reduce(DataFrame.union, pairs).where("one <> other")
    return found.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct(), crowds[0]


def _slot_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts begin with each value of SLOT_BITS bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for found in _joined(shingle_sets(batch.column("text"), size)):
                total += np.bincount(_slots(found), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "times"])

    found = texts.select("text").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["times"].to_numpy()
    return counts


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _joined(sets: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The sets behind one another, about a million shingles at a time."""
    held, total = [], 0
    for found in sets:
        held.append(found)
        total += len(found)
        if total >= 1 << SLOT_BITS:
            yield np.concatenate(held)
            held, total = [], 0
    if held:
        yield np.concatenate(held)


def _rarest_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """set_id, component, n, shingle and reach for the rarest shingles of every text.

    All texts order their shingles alike, rare ones first.  If the first one that two sets
    share has `place` others before it, they share at most n - place, which is enough only
    for a partner of up to `reach` shingles.  Shingles without any such partner are left out.
    The order rests on rough counts; that costs or saves time and changes no result.
    """
    counts = _slot_counts(texts, size)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in enumerate(shingle_sets(batch.column("text"), size)):
                n = len(found)
                reach = (n - np.arange(n)) * (100 + percent) // percent - n
                reach = reach[100 * reach >= percent * n]
                first = found[np.argsort(counts[_slots(found)], kind="stable")[: len(reach)]]
                ids = [pa.array(np.full(len(reach), batch.column(name)[row].as_py(), np.int64)) for name in ("set_id", "component")]
                columns = [*ids, pa.array(np.full(len(reach), n)), pa.array(first.view(np.int64)), pa.array(reach)]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "component", "n", "shingle", "reach"])

    return texts.select("set_id", "component", "text").mapInArrow(rarest, "set_id long, component long, n long, shingle long, reach long")


def _pairs_in_crowds(crowded: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int, few: int) -> DataFrame:
    """Pairs (a, b) of nodes under crowded keys that can be similar enough and are in different components, a < b.

    A shingle of many texts is split by the sizes of both partners, and only a smaller one
    meets a larger one there, so that those meet whose sizes leave room for enough common
    shingles.  Of shingles with the same texts, the rarest alone is used: it allows most.
    """
    member = crowded.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    asked = member.join(mixed, "key").select("set_id", "component").distinct()
    rows = stored(_rarest_shingles(stored(texts.join(asked, "set_id")), size, percent))

    spread = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(spread.where("low <> high").select("shingle", "times"), "shingle")

    def size_class(n: Column) -> Column:
        return F.floor(F.ln(n) * 100)

    is_common = F.col("times") > few
    least = F.ceil(F.col("n") * percent / 100)
    partners = F.when(is_common, F.sequence(size_class(least), size_class(F.col("reach")))).otherwise(F.array(F.lit(-1).cast("long")))
    rows = rows.withColumn("own", F.when(is_common, size_class(F.col("n"))).otherwise(-1)).withColumn("partner", F.explode(partners))
    key = F.xxhash64("shingle", F.least("own", "partner"), F.greatest("own", "partner"))
    sides = (F.col("own") <= F.col("partner")).alias("is_small"), (F.col("own") >= F.col("partner")).alias("is_large")
    rows = stored(rows.select(key.alias("key"), "set_id", "component", "n", "reach", *sides))

    # Nodes of a key's largest component need not meet each other.
    texts_of = F.sum(F.xxhash64("set_id", "is_small", "is_large").cast("decimal(38,0)"))
    sizes = rows.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("size"),
        texts_of.alias("texts"),
        F.sum("reach").alias("reach"),
        F.max("is_small").alias("is_small"),
        F.max("is_large").alias("is_large"),
    )
    keys = sizes.groupBy("key").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.count(F.lit(1)).alias("components"),
        F.sum("texts").alias("texts"),
        F.sum("reach").alias("reach"),
        F.max("is_small").alias("smaller"),
        F.max("is_large").alias("larger"),
    )
    keys = keys.where("components > 1 AND smaller AND larger").groupBy("texts").agg(F.max(F.struct("reach", "key", "largest")).alias("best"))
    rows = stored(rows.join(keys.select("best.key", "best.largest"), "key").withColumn("is_other", F.col("component") != F.col("largest")).drop("largest"))

    small, large = rows.where("is_small"), rows.where("is_large")
    large = large.select("key", *(F.col(name).alias(f"other_{name}") for name in ("set_id", "component", "n", "reach", "is_other")))
    fits = "component <> other_component AND n <= other_reach AND other_n <= reach"
    met = small.where("is_other").join(large, "key").where(fits).union(small.where("NOT is_other").join(large.where("other_is_other"), "key").where(fits))
    return met.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()


def _estimated(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Add `estimate`, the similarity by registers corrected for chance, and keep pairs from `least` on."""

    @F.arrow_udf("double")
    def estimate(one: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in (one, other))
        return pa.array(((a == b).mean(axis=1) - _CHANCE) / (1 - _CHANCE))

    a, b = (nodes.select(F.col("set_id").alias(name), F.col("registers").alias(f"of_{name}")) for name in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", estimate("of_a", "of_b").alias("estimate")).where(F.col("estimate") >= least)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(one, size), shingle_sets(other, size), strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    a, b = (texts.select(F.col("set_id").alias(name), F.col("text").alias(f"of_{name}")) for name in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").where(similar("of_a", "of_b")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75, few: int = 16) -> DataFrame:
    """One row per row of `docs`: doc_id, row_id, n_shingles, component_id and kept.

    Documents are linked if their common shingles are at least `percent` in a hundred of
    all shingles of both.  component_id is the smallest doc_id that links lead to, itself
    included, and `kept` marks that document.  Texts that are NULL or have no words are
    linked with nothing.  Rows that share a doc_id are judged by their own texts; row_id
    is the hash of both.  Other columns are not read.

    The search finds a pair at the threshold with a probability above 0.99999, however many
    texts share most of their words with it.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    signed = stored(_sign(docs.withColumn("doc_id", F.col("doc_id").cast("long")), shingle_words))
    nodes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row_id").alias("row_id"), F.min("registers").alias("registers"))
    nodes = stored(nodes)

    margin = 4.5 * np.sqrt(percent / 100 * (1 - percent / 100) / BUCKETS)
    pairs, crowded = _candidates(nodes.select("set_id", "registers"), few)
    pairs = stored(_estimated(pairs, nodes, percent / 100 - margin))
    met = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).union(crowded.select("set_id")).distinct()
    asked = nodes.select("set_id", "row_id").join(met, "set_id", "left_semi")
    texts = stored(docs.select("row_id", "text").join(asked, "row_id").select("set_id", "text").dropDuplicates(["set_id"]))

    # Each node's likeliest partner settles most components; the other pairs matter only between components.
    both = pairs.union(pairs.select("b", "a", "estimate"))
    best = both.groupBy("a").agg(F.max(F.struct("estimate", "b")).alias("best"))
    likely = best.select(F.least("a", "best.b").alias("a"), F.greatest("a", "best.b").alias("b")).distinct()
    links = stored(_confirmed(likely, texts, shingle_words, percent))
    groups = connected_components(links)
    rest = pairs.select("a", "b").join(likely, ["a", "b"], "left_anti")
    for name in ("a", "b"):
        rest = rest.join(groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}")), name, "left")
    rest = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    groups = connected_components(links.union(_confirmed(rest, texts, shingle_words, percent)))
    late = _pairs_in_crowds(crowded, groups, texts, shingle_words, percent, few).join(pairs, ["a", "b"], "left_anti")
    late = stored(_confirmed(_estimated(late, nodes, percent / 100 - margin).select("a", "b"), texts, shingle_words, percent))
    if not late.isEmpty():
        groups = connected_components(groups.union(late))

    member = signed.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    member = stored(member.select("doc_id", "row_id", "n_shingles", "component"))
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    component_id = F.coalesce("first", "doc_id")
    return member.join(first, "component", "left").select(
        "doc_id", "row_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    )
