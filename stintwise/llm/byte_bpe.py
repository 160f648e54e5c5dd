"""Byte-level BPE encoding and decoding inside Spark tasks.

Each task splits its texts into words and gives the distinct new ones to an
in-memory DuckDB, where a recursive query merges all of them round by round
(`bpe_merges.sql`).  Texts are then put together from the words' token ids.
Decoding joins the ids to the vocabulary and aggregates the pieces in order.

Token ids are kept packed, four little-endian bytes each: a binary column is a
third of the size of an array column in memory and can be written to training
shards as it is.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stintwise.llm.memory import release_memory

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MERGES_SQL = Path(__file__).with_name("bpe_merges.sql").read_text(encoding="utf-8")
_DECODE_SQL = """
SELECT text, string_agg(token, '' ORDER BY place) AS decoded
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""
_SPACE_BEFORE_SPACE = re.compile(r"\s ")


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file's content, one `base64 id` pair per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Codec:
    """Encodes and decodes texts with one vocabulary.

    Words already merged are remembered.  Beyond `remembered` of them, those that came
    back since the last clearing stay and the others are merged again when they return, so
    the bound changes speed and memory only.
    """

    long_word = 128  #: The recursive query takes a round per merge; longer words go through a queue.
    block = 10_000  #: Words merged by one query.

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 200_000):
        self.pattern = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.returned: set[str] = set()
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.merges = {(left, right): merged for left, right, merged in pairs}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        merges = pa.table(dict(zip(("l", "r", "merged"), np.array(pairs, np.int32).reshape(-1, 3).T, strict=True)))
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "token": [token.decode("latin-1") for token in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS FROM given")
            self.db.unregister("given")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.after_space) > self.remembered:
            self.after_space = {x: self.after_space[x] for x in self.returned}
            self.returned = set()
        if len(self.words) > self.remembered:
            self.words = {}
        parts: list[list[str]] = []
        whole, spaced = set(), set()
        for text in texts:
            # A single space always begins a word, so a text is cut there first and
            # only distinct cuts meet the pattern; runs of white space need all of it.
            if _SPACE_BEFORE_SPACE.search(text):
                part = [None, *self.pattern.findall(text)]
                whole.update(part[1:])
            else:
                part = text.split(" ")
                whole.update(self.pattern.findall(part[0]))
                spaced.update(part[1:])
            parts.append(part)
        self.returned |= spaced & self.after_space.keys()
        new = spaced.difference(self.after_space)
        letters = {x for x in new if x.isascii() and x.isalpha()}  # each makes one word with its space
        mixed = {x: self.pattern.findall(" " + x) for x in new - letters}
        self._learn(whole.union(map(" ".__add__, letters), *mixed.values()).difference(self.words))
        words = self.words.__getitem__
        self.after_space.update(zip(letters, map(words, map(" ".__add__, letters)), strict=True))
        self.after_space.update((x, b"".join(map(words, found))) for x, found in mixed.items())
        after = self.after_space.__getitem__
        return [
            b"".join(map(words, rest))
            if head is None
            else b"".join([*map(words, self.pattern.findall(head)), *map(after, rest)])
            for head, *rest in parts
        ]

    def _learn(self, words: Iterable[str]) -> None:
        short = []
        for word in words:
            if len(word) > self.long_word // 4 and len(code := word.encode()) > self.long_word:
                self.words[word] = self._queue_merge(code)
            else:
                short.append(word)
        for at in range(0, len(short), self.block):
            block = short[at : at + self.block]
            codes = [word.encode() for word in block]
            sizes = np.fromiter(map(len, codes), np.int64, len(codes))
            ends = np.cumsum(sizes)
            pieces = pa.table({
                "word": np.repeat(np.arange(len(block), dtype=np.int32), sizes),
                "pos": (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)).astype(np.int32),
                "id": self.bytes[np.frombuffer(b"".join(codes), np.uint8)],
            })
            self.db.register("pieces", pieces)
            ids = self.db.sql(_MERGES_SQL).to_arrow_table()["ids"].combine_chunks()
            self.db.unregister("pieces")
            packed = ids.flatten().to_numpy().astype("<u4").tobytes()
            cuts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]) * 4
            self.words.update(zip(block, map(packed.__getitem__, map(slice, cuts[:-1].tolist(), cuts[1:].tolist())), strict=True))

    def _queue_merge(self, code: bytes) -> bytes:
        """The same merges for one long word, with its pairs in a priority queue."""
        ids = self.bytes[np.frombuffer(code, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                pair = ids[at], ids[after[at]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair], at, *pair))

        for at in range(len(ids)):
            offer(at)
        while queue:
            merged, at, left, right = heapq.heappop(queue)
            gone = after[at]
            if ids[at] != left or gone >= len(ids) or ids[gone] != right:
                continue  # one of the two has been merged since
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
        sizes = np.array([len(x) // 4 for x in packed], np.int64)
        table = pa.table({"text": np.repeat(np.arange(len(packed), dtype=np.int32), sizes), "place": np.arange(len(ids), dtype=np.int32), "id": ids})
        self.db.register("ids", table)
        found = self.db.sql(_DECODE_SQL).to_arrow_table()
        self.db.unregister("ids")
        out = [b""] * len(packed)
        for text, decoded in zip(found["text"].to_pylist(), found["decoded"].to_pylist(), strict=True):
            out[text] = decoded.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, pattern: str) -> Codec:
    """One codec per worker process and vocabulary; its tables are kept from task to task."""
    return Codec(read_ranks(vocabulary), pattern)


def _slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Start and length of runs of values that hold about `limit` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy())
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
        yield start, end - start
        start = end


def encode_texts(docs: DataFrame, vocabulary_path: str, pattern: str = SPLIT_PATTERN, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add `token_ids` (packed ids) and `n_tokens` to `docs`, replacing such columns.

    No special tokens are read or added.  A NULL or empty text has no tokens: an empty
    value and 0.  All rows and other columns stay.  With a name as `decoded`, the ids are
    also turned back into bytes, as by `decode_tokens`, and added as that column.
    """
    given = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())
    added = ["token_ids", *([decoded] if decoded else [])]
    docs = docs.drop("n_tokens", *added)
    place = docs.columns.index(text)
    schema = StructType([*docs.schema.fields, *(StructField(name, BinaryType()) for name in added)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built anew for each task: a worker kept for later stages then holds none of its memory.
        codec = Codec(read_ranks(given.value), pattern)
        for batch in batches:
            # Small batches go out at once, so that a task never holds many texts' ids.
            for start, length in _slices(batch.column(place)):
                part = batch.slice(start, length)
                ids = codec.encode(part.column(place).fill_null("").to_pylist())
                new = [pa.array(column, pa.binary()) for column in ([ids, codec.decode(ids)] if decoded else [ids])]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)
        codec.db.close()
        del codec
        release_memory()

    return docs.mapInArrow(encode, schema).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_tokens(tokens: DataFrame, vocabulary_path: str, token_ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that the packed ids stand for as column `name`.

    Bytes, not text: a cut within a character would otherwise be lost.  NULL or no
    ids give an empty value; ids that the vocabulary lacks add nothing.
    """
    given = tokens.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        decode = _codec(given.value, SPLIT_PATTERN).decode
        parts = (column.slice(start, length).fill_null(b"").to_pylist() for start, length in _slices(column))
        return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(decode(part), pa.binary()) for part in parts)])

    return tokens.withColumn(name, decoded(tokens[token_ids]))
