"""Word hashes of whole Arrow text columns, computed with NumPy.

A batch's texts lie behind one another in one UTF-8 buffer.  The functions here
find the words of all texts at once and give each a 64-bit hash, so that no
Python code runs per word.  Work goes in slices of about a megabyte; a longer
text is hashed in several passes, so memory stays near eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes after lower-casing A-Z, by byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Kinds of bytes, 0 for those between words.  Words as white space separates them:
BETWEEN_SPACES = np.ones(256, dtype=np.uint8)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = 0

#: Letters, digits and all non-ASCII characters are one kind, ASCII punctuation is another.
WORDS_AND_MARKS = BETWEEN_SPACES.copy()
WORDS_AND_MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 2
WORDS_AND_MARKS[:0x20] = 0

#: Only the first of these two kinds.
WORDS_ONLY = np.where(WORDS_AND_MARKS == 1, 1, 0).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets of rows in them); a NULL text is empty.

    A slice holds whole texts of about `limit` bytes together, or one longer text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2**64, raised to 0 .. size."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size + 1, base)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


def word_edges(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: unbroken runs of bytes of one kind above 0 within one row."""
    kind = kinds[data]
    inside = kind > 0
    heads, tails = inside.copy(), inside.copy()
    change = kind[1:] != kind[:-1]
    heads[1:] &= change
    tails[:-1] &= change
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    heads[edges] = inside[edges]
    tails[edges - 1] = inside[edges - 1]
    return np.flatnonzero(heads), np.flatnonzero(tails) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (see `word_edges`), and where each row's words begin in that list."""
    starts, ends = word_edges(data, offsets, kinds)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")), first + 1)
        at, size = int(starts[first]), int(ends[last - 1] - starts[first])
        power, inverse = _powers(max(SLICE_BYTES, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[at : at + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        begin = starts[first:last] - at
        hashes[first:last] = (sums[ends[first:last] - at] - sums[begin]) * inverse[begin]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences from `starts` up to `ends`, equal for equal sequences."""
    power, inverse = _powers(1 << max(len(words), SLICE_BYTES).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def grams(words: np.ndarray, rows: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word tuples (word i, word i + steps[0], word i + steps[1], ...) and their rows.

    `words` are the word hashes, `rows` the row of each word; no tuple crosses rows.
    """
    reach = steps[-1] if steps else 0
    count = max(len(words) - reach, 0)
    total = words[:count].copy()
    for place, step in enumerate(steps, 1):
        total = (total + np.uint64(place)) * _BASE + words[step : step + count]
    same = rows[:count] == rows[reach : reach + count]
    return mix(total[same]), rows[:count][same]
