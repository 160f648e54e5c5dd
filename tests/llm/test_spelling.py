"""Spelling variants against a comparison of all words.  All texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stintwise.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(words):
    counts = {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return {word: tuple(row) for word, row in rows.items()}


def result(rows):
    return {row.word: (row.form, row.n, row.n_near, row.form_n, row.root) for row in rows.collect()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdeéÀ÷", k=rng.randint(4, 9))) for _ in range(60)]
    words = []
    for word in base:
        words += [word] * rng.choice((3, 10, 40, 200))
        for _ in range(8):
            at, new = rng.randrange(len(word)), rng.choice("abcdeéÀ÷")
            words += [word[:at] + rng.choice((new, "", new + word[at])) + word[at + 1 :]] * rng.randint(1, 12)
    words += ["a" * 700] * 9 + ["a" * 699 + "b"] * 3 + ["a" * 701] * 30 + ["", "abc"] * 5
    table = spark.createDataFrame([(word, 1) for word in words] + [(None, 1)] * 4, "word string, n int").repartition(6)
    assert result(spelling_variants(table)) == expected(words)


def test_blocks_of_any_size_find_the_same_pairs(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(5, 9))) for _ in range(300)})
    table = spark.createDataFrame(list(enumerate(words, 1)), "rank long, word string")
    want = {(i, j) for i, a in enumerate(words, 1) for j, b in enumerate(words, 1) if one_edit(a, b)}
    for block in (1, 7, 1000):
        rows = [tuple(row) for row in near_words(table, block).collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_letter_runs_lower_only_plain_capitals(spark):
    texts = ["Éa THE-end ÀÉ×x 9a", None, "", "漢字", "Z"]
    rows = letter_runs(spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, word string")).collect()
    assert [(row.doc_id, row.word) for row in sorted(rows, key=lambda row: row.doc_id)] == [(0, w) for w in ("Éa", "the", "end", "ÀÉ×x", "a")] + [(4, "z")]


def test_without_words_there_are_no_rows(spark):
    table = spark.createDataFrame([(None,), ("few",)], "word string")
    assert spelling_variants(table).count() == 0
    assert spelling_variants(table.where(F.col("word") == re.escape("none"))).count() == 0
