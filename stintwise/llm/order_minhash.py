"""Document fingerprints that see the order of the text: order MinHash.

Every eight-byte piece of a text is numbered by its occurrence and hashed.  The
hash deals the pieces into slots; each slot keeps its two least hashes, puts them in
text order and hashes the pair.  Two texts agree in a slot if they share both pieces
in the same order, so the share of equal slots falls with edit distance, also when
the same pieces only change places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.text_arrays import mix

_SLOT_BITS = 7
SLOTS = 1 << _SLOT_BITS
_PIECE = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BELOW = 64 - _SLOT_BITS  # bits of a hash that remain below its slot number
_LOW = np.uint64((1 << _BELOW) - 1)


def fingerprint(text: str) -> np.ndarray:
    """The slots of one text, 16 bits each.  An empty text has its own fingerprint."""
    data = np.frombuffer(text.encode().ljust(_PIECE, b"\0"), np.uint8)
    count = len(data) - _PIECE + 1
    pieces = data.astype(np.uint64)
    for width in (1, 2, 4):
        pieces = pieces[: len(pieces) - width] | (pieces[width:] << np.uint64(8 * width))
    # Equal pieces lie together after sorting, in text order, as the place fills the low bits.
    places = np.uint64(max(count - 1, 1).bit_length())
    keys = np.sort((mix(pieces) >> places << places) | np.arange(count, dtype=np.uint64))
    names, at = keys >> places, keys & ((np.uint64(1) << places) - np.uint64(1))
    index = np.arange(count)
    first = np.ones(count, bool)
    first[1:] = names[1:] != names[:-1]
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    hashes = mix((names << places) + occurrence.astype(np.uint64) * _STEP)
    # Long texts fill every slot from their least hashes alone; others use all.
    least = (hashes & _LOW) < np.uint64(min((16 * SLOTS << _BELOW) // count, (1 << _BELOW) - 1))
    for chosen in (np.flatnonzero(least), index):
        order = chosen[np.argsort(hashes[chosen], kind="stable")]
        slots = (hashes[order] >> np.uint64(_BELOW)).astype(np.int64)
        begins = np.searchsorted(slots, np.arange(SLOTS + 1))
        sizes = np.diff(begins)
        if sizes.min() >= 2:
            break
    full = np.flatnonzero(sizes)
    one = order[begins[full]]
    two = order[begins[full] + np.minimum(sizes[full], 2) - 1]
    swap = at[one] > at[two]
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    pairs = mix(hashes[one] * _STEP + hashes[two])
    # An empty slot borrows from the next filled one.
    source = np.searchsorted(full, np.arange(SLOTS)) % len(full)
    return (mix(pairs[source] + np.arange(SLOTS, dtype=np.uint64)) >> np.uint64(48)).astype("<u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal slots, 0 to 1."""
    return float(np.mean(one == other))


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column `text` as 512 hexadecimal digits; NULL counts as empty."""

    @F.arrow_udf("string")
    def printed(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x or "").tobytes().hex() for x in column.to_pylist()], pa.string())

    return docs.withColumn(name, printed(docs[text]))


def _in_sequence(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal `docs` out in falling order of doc_id, each partition ending with the row after its last.

    The result has doc_id, text and `ahead` (true for the borrowed row).  The order is a
    ring: after the last document comes the first.  Equal ids follow their texts' order,
    NULL ids come last.
    """
    marks = [x / partitions for x in range(1, partitions)] or [0.5]
    found = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", marks, 10_000)).first()
    bounds = sorted({found[0], *(found[1] or [] if partitions > 1 else [])} - {None}, reverse=True)
    last = max(len(bounds) - 1, 0)
    above = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound >= F.col("doc_id"))) - 1 if bounds else F.lit(0)
    at = F.when(F.col("doc_id").isNull(), last).otherwise(above)
    heads = F.col("doc_id").isin(bounds) if bounds else F.lit(True)
    ahead = F.struct(F.when(at > 0, at - 1).otherwise(last).alias("part"), F.lit(True).alias("ahead"))
    places = F.when(heads, F.array(F.struct(at.alias("part"), F.lit(False).alias("ahead")), ahead)).otherwise(
        F.array(F.struct(at.alias("part"), F.lit(False).alias("ahead")))
    )
    rows = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    rows = rows.repartitionById(last + 1, F.col("part").cast("int"))
    return rows.sortWithinPartitions("ahead", F.desc_nulls_last("doc_id"), "text").select("doc_id", "text", "ahead")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint answers to an edit, with the next document as the source.

    The documents stand in falling order of doc_id, the first following the last.  The
    edited text has the last half of its characters replaced by the first as many of the
    next document, or by all of a shorter one.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: the likeness to the edited
    text's and to the next document's fingerprint.  NULL texts are empty; a lone document
    follows itself.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        held = None
        for batch in batches:
            out = []
            for doc_id, text, ahead in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = text or ""
                slots = fingerprint(text)
                if held:
                    before, own, own_slots = held
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    edited_slots = fingerprint(edited)
                    out.append((
                        before, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_slots.tobytes().hex(),
                        edited_slots.tobytes().hex(), likeness(own_slots, edited_slots), likeness(own_slots, slots),
                    ))
                held = None if ahead else (doc_id, text, slots)
                if ahead:
                    break
            if out:
                types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return _in_sequence(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), partitions).mapInArrow(compare, schema)
