"""Packing against an exhaustive search and by its own promises.  All texts are made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stintwise.llm import jobs
from stintwise.llm.packing import fewest_sequences, pack, plan_sequences

TEXTS = ["", None, " ", "one", "\n\n  x", "word " * 3_000, "é漢😀" * 500, "<|endoftext|>", " " * 5_000, "a" * 9_000, *["same text here"] * 50]


def fewest_by_trying(pieces, capacity):
    """The least number of sequences, from all ways to place every piece."""
    pieces, best = sorted(pieces, reverse=True), len(pieces)

    def place(at, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if at == len(pieces):
            best = len(filled)
            return
        for much in {x for x in filled if x + pieces[at] <= capacity}:
            rest = list(filled)
            rest.remove(much)
            place(at + 1, [*rest, much + pieces[at]])
        place(at + 1, [*filled, pieces[at]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(60))
def test_plan_is_the_best_possible(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 40))
    pieces = rng.integers(max(1, capacity // 5) if seed % 2 else 1, capacity // (1 + seed % 2) + 1, size=rng.integers(0, 11))
    counts = np.bincount(pieces, minlength=capacity + 1)
    plan = plan_sequences(counts)
    assert all(sum(way) <= capacity for way, _ in plan)
    assert (sum((times * np.bincount(way, minlength=capacity + 1) for way, times in plan), np.zeros(capacity + 1)) == counts).all()
    fewest = fewest_by_trying(pieces.tolist(), capacity)
    assert fewest_sequences(counts) <= fewest == sum(times for _, times in plan)


def test_many_equal_pieces_are_planned_at_once():
    counts = np.zeros(1025, np.int64)
    counts[[700, 324, 300, 24]] = 3_000_000_000, 1_000_000_000, 1_500_000_000, 1_500_000_000
    plan = plan_sequences(counts)
    assert sum(times for _, times in plan) == 3_000_000_000 and len(plan) < 10


def test_rows_fill_sequences_without_gaps(spark):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(1, 65, 500).tolist(), *[40] * 300]
    rows = spark.createDataFrame([(i % 97, length, "old") for i, length in enumerate(lengths)], "position long, length long, offset string")
    packed = pack(rows, 64, order=("position",)).collect()
    assert sorted((row.position, row.length) for row in packed) == sorted((i % 97, length) for i, length in enumerate(lengths))
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == np.cumsum([0, *[length for _, length in sorted(places)]])[:-1].tolist()
        assert sum(length for _, length in places) <= 64
    assert pack(rows.limit(0), 64).count() == 0


def test_job_cuts_and_packs_every_document(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = set()
    for doc_id, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece, end in enumerate(range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)):
            want.add((doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
            start = end
    rows = jobs.pack_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(want) and {(row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows} == want
    assert len({row.sequence_id for row in rows}) == -(-sum(row.length for row in rows) // 1024)
