"""Packing of documents into training sequences of fixed length.

Documents are tokenised and cut into pieces; pieces of equal length are alike for
packing, so the plan only needs to know how many there are of each length.  That
histogram, never longer than a sequence, is searched by bin completion: around the
longest piece left, the ways to fill the rest of a sequence are tried in turn, and a
branch ends when it wastes more than the best plan so far allows.  A way that fits
repeatedly is used for all its copies at once, so the work does not grow with the rows.
Spark then numbers the pieces of each length and deals them out to the plan's places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.ranking import with_positions
from stintwise.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from stintwise.llm.storage import stored

Filling = tuple[tuple[int, ...], int]  #: Lengths of one sequence's pieces, and how many sequences are like it.


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("given", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end: int = 2, text: str = "text") -> DataFrame:
    """Tokenise every text and cut it into pieces of at most `capacity` tokens.

    Each text is followed by the id `end`; a NULL or empty text is that id alone.  Texts
    that fit stay whole.  Of a longer one all pieces are full but the first, which may be
    shorter.  Adds piece (from 0), start (its place among the document's ids), length and
    token_ids (four little-endian bytes each) to the rows of `docs`, replacing such
    columns; the text is left out.
    """
    given = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())

    @F.arrow_udf("binary")
    def encoded(column: pa.Array) -> pa.Array:
        encode = _encoding(given.value).encode_ordinary
        return pa.array((np.array([*encode(value.as_py() or ""), end], "<u4").tobytes() for value in column), pa.binary())

    names = ("piece", "start", "length", "token_ids")
    kept = [F.col(name) for name in docs.columns if name not in (*names, text)]
    ids = docs.select(*kept, encoded(docs[text]).alias("token_ids"))
    total = F.octet_length("token_ids") / 4
    count = F.ceil(total / capacity).cast("int")
    first = (total - (count - 1) * capacity).cast("int")

    def cut(piece):
        start = F.when(piece == 0, 0).otherwise(first + (piece - 1) * capacity)
        length = F.when(piece == 0, first).otherwise(capacity)
        part = F.substring("token_ids", start * 4 + 1, length * 4)
        return F.struct(piece.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"), part.alias("token_ids"))

    return ids.select(*kept, F.inline(F.transform(F.sequence(F.lit(0), count - 1), cut)))


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound of the sequences needed for counts[length] pieces of each length.

    Pieces of more than half a sequence never share one.  For every limit, those too long
    to take a piece of that length stand alone, and the others must hold what is left.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    many, much = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    limit = np.arange(half + 1)
    below = np.where(limit > 0, many[limit - 1], 0), np.where(limit > 0, much[limit - 1], 0)
    alone = many[-1] - many[capacity - limit]
    large = many[capacity - limit] - many[half]
    small = much[half] - below[1]
    room = large * capacity - (much[capacity - limit] - much[half])
    return int((alone + large + np.maximum(0, -((room - small) // capacity))).max())


def _fillings(counts: np.ndarray, room: int, slack: int, tries: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Ways to fill `room` with pieces that leave at most `slack` of it, fullest and longest pieces first.

    Left out is a way of which two pieces could be replaced by another one that fits and is
    as long: whatever else is left to pack, it is no better than that.  Every piece tried
    takes one of `tries`; without any left, the ways end.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    # sums[i] has bit s set if some of the pieces of the i shortest lengths add up to s.
    sums = [1]
    inside = (2 << room) - 1
    for length in lengths:
        reach, copies, left = sums[-1], 1, min(int(counts[length]), room // length)
        while left:
            copies = min(copies, left)
            reach |= (reach << (copies * length)) & inside
            left -= copies
            copies *= 2
        sums.append(reach)
    present = sum(1 << length for length in lengths)

    def ways(place: int, target: int, waste: int, way: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not target:
            yield way
            return
        spare = present - sum(1 << length for length in set(way) if way.count(length) == counts[length])
        while place and sums[place] >> target & 1:
            place -= 1
            length = lengths[place]
            for copies in range(min(int(counts[length]), target // length), 0, -1):
                if next(tries, None) is None:
                    return
                if sums[place] >> (target - copies * length) & 1:
                    pairs = {length + other for other in (*way, *[length][: copies - 1])}
                    if not any(spare >> pair & ((2 << waste) - 1) for pair in pairs):
                        yield from ways(place, target - copies * length, waste, way + (length,) * copies)

    for target in range(room, max(room - slack, 0) - 1, -1):
        if sums[-1] >> target & 1:
            yield from ways(len(lengths), target, room - target, ())


def _best_fit(counts: np.ndarray) -> list[Filling]:
    """Take the longest piece left and add the longest that fits, until none does."""
    counts, plan = counts.copy(), []
    capacity = len(counts) - 1
    while counts.any():
        pieces, room = [], capacity
        while len(fitting := np.flatnonzero(counts[: room + 1])):
            length = int(fitting[-1])
            copies = min(int(counts[length]), room // length)
            pieces += [length] * copies
            counts[length] -= copies
            room -= copies * length
        used = np.bincount(pieces, minlength=len(counts))
        more = int((counts[used > 0] // used[used > 0]).min())
        counts -= used * more
        plan.append((tuple(pieces), 1 + more))
    return plan


def plan_sequences(counts: np.ndarray, effort: int = 50_000) -> list[Filling]:
    """Pack counts[length] pieces of each length, 1 to len(counts) - 1, into few sequences of that most.

    Branch and bound from the best-fit plan on.  It ends when the plan meets the lower
    bound or no branch can beat it, so the plan is the best possible, or after trying
    `effort` pieces.
    """
    counts = np.asarray(counts, np.int64).copy()
    capacity = len(counts) - 1
    best = _best_fit(counts)
    fewest, bound = sum(times for _, times in best), fewest_sequences(counts)
    total = int(counts @ np.arange(capacity + 1))
    path: list[Filling] = []
    used = filled = 0
    tries = iter(range(effort))

    def take(step: Filling, sign: int) -> None:
        nonlocal used, filled
        pieces, times = step
        np.subtract.at(counts, list(pieces), sign * times)
        used += sign * times
        filled += sign * times * sum(pieces)

    def branches() -> Iterator[Filling]:
        longest = int(np.flatnonzero(counts)[-1])
        slack = (fewest - 1) * capacity - total - (used * capacity - filled)
        counts[longest] -= 1
        ways = _fillings(counts.copy(), capacity - longest, min(slack, capacity - longest), tries) if slack >= 0 else iter(())
        counts[longest] += 1
        for way in ways:
            pieces = (longest, *way)
            need = np.bincount(pieces)
            times = int((counts[: len(need)][need > 0] // need[need > 0]).min())
            if (capacity - sum(pieces)) * times <= slack:
                yield pieces, times
            if times > 1:
                yield pieces, 1

    trail = [branches()] if fewest > bound else []
    while trail and fewest > bound and next(tries, None) is not None:
        step = next(trail[-1], None)
        if step is None:
            trail.pop()
            if path:
                take(path.pop(), -1)
            continue
        take(step, 1)
        if filled == total and used < fewest:
            best, fewest = [*path, step], used
        if filled == total or used - (filled - total) // capacity >= fewest:
            take(step, -1)
        else:
            path.append(step)
            trail.append(branches())
    return best


def _places(plan: list[Filling]) -> tuple[np.ndarray, ...]:
    """For runs of equal pieces in the plan: length, rank of the first among that length, first sequence, offset."""
    found, dealt, sequence = [], {}, 0
    for pieces, times in plan:
        offset = 0
        for length in pieces:
            found.append((length, dealt.get(length, 0), sequence, offset))
            dealt[length] = dealt.get(length, 0) + times
            offset += length
        sequence += times
    return tuple(np.array(sorted(found), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int = 1024, effort: int = 50_000, order: tuple[str, ...] = ()) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of 1 to `capacity`, replacing such columns.

    The rows of a sequence lie behind one another without gaps, from offset 0.  `order`
    names columns that tell apart rows of equal length; equal rows may change places.  All
    columns move in one sort, so join wide ones back afterwards or leave them out.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    sizes = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per length at most
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes:
        counts[row.length] = row.n
    lengths, ranks, sequences, offsets = _places(plan_sequences(counts, effort))
    before = np.cumsum(counts) - counts
    starts = before[lengths] + ranks  # places lie in the order of all pieces by length

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(position: pa.Array) -> pa.Array:
        at = position.to_numpy() - 1
        run = np.searchsorted(starts, at, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + at - starts[run]), pa.array(offsets[run])], ["sequence_id", "offset"])

    position = next(name for name in ("position", *map("position_{}".format, range(len(pieces.columns) + 1))) if name not in pieces.columns)
    numbered = with_positions(pieces, [F.col(name) for name in ("length", *order)], position)
    placed = numbered.withColumn(position, place(position))
    return placed.select(*pieces.columns, f"{position}.sequence_id", f"{position}.offset")
