"""The text operators on small rows, against brute force, round trips or known answers.

All texts here are made up for the tests.
"""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from stintwise.llm import byte_bpe, order_minhash
from stintwise.llm.common_keys import join_counted
from stintwise.llm.contamination import find_contamination
from stintwise.llm.licenses import known_licenses, scan_licenses
from stintwise.llm.near_duplicates import near_duplicates
from stintwise.llm.quality import quality_scores
from stintwise.llm.repeated_lines import remove_repeated_lines
from stintwise.llm.repeated_passages import remove_repeated_passages
from stintwise.llm.toxicity import toxicity_scores
from stintwise.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, score string, label string, line int"
ODD = ["", None, " ", "one", "\n\n", "word " * 30_000, "é漢😀" * 50, "\x00 a"]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "mine", None, 7) for i, text in enumerate(texts)], SCHEMA)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize(("scores", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_classifier_learns_a_telling_word(spark, scores, label):
    texts = [prose(i, 40) + (" zzz" if i % 3 == 0 else "") for i in range(300)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5, None)], f"doc_id long, {label} int")
    rows = {row.doc_id: row for row in scores(docs, labels, threshold=0.5).collect()}
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows.values())
    assert all(rows[i].predicted == int(i % 3 == 0) for i in range(200, 300))
    assert rows[0].label is None and rows[0].line == 7
    assert {row.score for row in scores(docs, labels.limit(0)).collect()} == {0.5}


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i).split() for i in range(12)]
    rng = random.Random(1)
    texts = [" ".join(words) for words in base] + ODD
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(999))
        texts.append(" ".join(words).upper())
    sets = []
    for text in texts:
        words = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {row.doc_id: row for row in near_duplicates(documents(spark, texts)).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    ]


def test_near_duplicates_are_found_among_texts_on_one_template(spark):
    template = prose(0, 504)
    # Two texts of a pair have 76 in a hundred shingles in common, all others 73.
    texts = [f"{template} {prose(f'pair {i // 2}', 10)} {prose(f'text {i}', 80)}" for i in range(600)]
    got = {row.doc_id: row.component_id for row in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_contamination_matches_a_scan_of_all_windows(spark):
    items = [prose(1, 25), prose(2, 4), prose(1, 25), "", None]
    texts = [prose(3, 30) + " " + items[0].upper() + " " + prose(4, 9), items[1] + "; " + items[1], " ".join(items[0].split()[:9]), *ODD]
    windows = defaultdict(set)
    for item, text in enumerate(items):
        words = (text or "").split()
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[at : at + 10])].add(item)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {row.doc_id: row for row in find_contamination(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts[:3]):
        words = text.lower().replace(";", "").split()
        hits, found = set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[at : at + size])):
                    hits |= set(range(at, at + size))
                    found |= items_here
        assert (got[doc].n_words, set(got[doc].hits), set(got[doc].item_ids)) == (len(words), hits, found)
    assert got[3].n_words == got[4].n_words == 0 and not got[8].hits


def test_proximity_matches_equal_a_scan_of_all_places(spark):
    """Phrases with words added, missing, repeated and replaced."""
    rng = random.Random(5)
    items = [prose(i, 14).split() for i in range(6)] + [["the", "cat", "the"], ["cat"], ["absent", "cat"]]
    texts = []
    for _ in range(80):
        words = list(rng.choice(items[:7]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], [words[at], "new"], [words[at - 1]], ["cat", "the"]])
            words = words or ["the"]
        texts.append(" ".join([*prose(rng.random(), 3).split(), *words, "the", "cat"]))
    texts += [texts[0], "cat", "the the cat"]
    counts = Counter(word for text in texts for word in text.split())

    def matches(words, phrase, slack):
        anchor = min(range(len(phrase)), key=lambda offset: (counts[phrase[offset]], offset))
        begins = [at - anchor for at, word in enumerate(words) if word == phrase[anchor]]
        return any(all(word in words[max(begin + i - slack, 0) : max(begin + i + slack + 1, 0)] for i, word in enumerate(phrase)) for begin in begins)

    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {row.doc_id: row for row in find_contamination(documents(spark, texts), benchmark, slack=2).collect()}
    only_near = 0
    for doc, text in enumerate(texts):
        for slack, found in ((0, got[doc].item_ids), (2, got[doc].near_item_ids)):
            expected = {i for i, item in enumerate(items) for at in range(max(len(item) - 9, 1)) if matches(text.split(), item[at : at + 10], slack)}
            assert set(found) == expected
        only_near += len(got[doc].near_item_ids) > len(got[doc].item_ids)
    assert only_near > 10


def test_repeated_lines_go_from_the_later_document(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\nd\ny", "only\nhere", *ODD]
    got = {row.doc_id: row for row in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == [texts[0], "x\ny", texts[2]]
    assert [got[i + 3].text for i in range(len(ODD))] == ODD and got[1].removed_lines == 3


def test_every_repeated_line_pair_and_long_line_goes(spark):
    pairs = [f"first {i}\nsecond {i}" for i in range(40)]
    long_line = prose(1, 50)
    texts = ["\n".join(f"{pair}\nbetween {i}" for i, pair in enumerate(pairs)), *(f"before {i}\n{pair}\nafter {i}" for i, pair in enumerate(pairs))]
    texts += [f"here\n{long_line}\nthere", f"this\n {long_line}\nthat\nbetween 1"]
    got = {row.doc_id: row.text for row in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(43)] == [texts[0], *(f"before {i}\nafter {i}" for i in range(40)), texts[41], "this\nthat\nbetween 1"]


def test_lines_go_if_any_earlier_document_has_them(spark):
    texts = ["one\ntwo", "zero\none\ntwo\nthree", "new\nzero\none\ntwo\nthree\nend"]
    got = {row.doc_id: row.text for row in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(3)] == ["one\ntwo", "zero\nthree", "new\nend"]


def test_repeated_passages_go_from_the_later_document(spark):
    passage = ". ".join(prose(i, 14) for i in range(4)) + "."
    texts = ["First here. " + passage, "Second there. " + passage + " Its end.", "Nothing shared. At all.", *ODD]
    got = {row.doc_id: row for row in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == [texts[0], "Second there. Its end.", texts[2]]
    assert [got[i + 3].text for i in range(len(ODD))] == ODD


def test_short_repeated_sentences_go_too(spark):
    cut_off = f"{prose(1, 20)}. Two words. And three more. {prose(2, 20)}"
    texts = [f"Begins {cut_off} here.", f"Starts {cut_off} there.", "All rights reserved. Do not copy. One.", "Two. All rights reserved. Do not copy."]
    got = {row.doc_id: row.text for row in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [texts[0], f"Starts {prose(1, 20)}. {prose(2, 20)} there.", texts[2], "Two. "]


def test_licenses_are_found_whatever_their_layout(spark):
    texts = ["Copyright (c) 2001 Nobody\n\n" + open(os.path.join(os.path.dirname(byte_bpe.__file__), "license_texts", "MIT.txt")).read().replace(", ", ",\n  "), "Text.\nReleased under the MIT Licence.", *ODD]
    got = {row.doc_id: row for row in scan_licenses(documents(spark, texts), known_licenses(spark)).collect()}
    assert (got[0].license, got[1].license, got[1].notices) == ("MIT", None, ["MIT"])
    assert len(got) == len(texts) and not got[3].notices


LICENSES = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]


def license_text(name):
    with open(os.path.join(os.path.dirname(byte_bpe.__file__), "license_texts", f"{name}.txt"), encoding="utf-8") as file:
        return file.read()


def test_every_whole_license_is_known(spark):
    texts = [license_text(name) for name in LICENSES] + [license_text("Apache-2.0").split("APPENDIX")[0]]
    got = {row.doc_id: row.license for row in scan_licenses(documents(spark, texts), known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [*LICENSES, "Apache-2.0"]


def test_licenses_are_known_at_every_line_width(spark):
    holders = ["", "Copyright (c) 2001 Nobody\n\n", "Copyright 2001-2003, Nobody.\nAll rights reserved.\n\n", "Copyright (C) Nobody\n\n", "(c) 2001 Nobody\n", "© Nobody\n", "Copyright The Nobody Authors\n\n"]
    texts = []
    for name in LICENSES:
        paragraphs = re.split(r"\n\s*\n", license_text(name))
        texts += [(name, "\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in paragraphs)) for width in range(48, 120, 3)]
        texts += [(name, holder + license_text(name)) for holder in holders]
    got = {row.doc_id: row.license for row in scan_licenses(documents(spark, [text for _, text in texts]), known_licenses(spark)).collect()}
    assert [(name, text[:200]) for i, (name, text) in enumerate(texts) if got[i] != name] == []


def test_blocks_reach_aliases_but_not_explicit_allows(spark):
    link = '<link rel="canonical" href="%s">'
    pages = [
        (1, "http://a.org/x", link % "http://b.org/y"), (2, "https://B.org/y", '<meta http-equiv=refresh content="0; url=/z">'),
        (3, "http://b.org/z#f", ""), (4, "http://bad.org/q", link % "http://a.org/x"), (5, None, None), (6, "none", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.org", "/"), ("allow", "b.org", "/z")])
    assert {row.page_id: row.verdict for row in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow"}


def test_blocks_reach_relative_aliases(spark):
    pages = []
    for target, path in {"page2.html": "/a/page2.html", "?id=2": "/a/b?id=2", "../x": "/x", "/y": "/y"}.items():
        for html in (f'<link rel="canonical" href="{target}">', f"""<meta http-equiv="refresh" content="0; url='{target}'">"""):
            host = f"http://site{len(pages)}.org"
            pages += [(len(pages), f"{host}/a/b", html), (len(pages) + 1, f"http://bad.org/{len(pages)}", f'<link rel="canonical" href="{host}{path}">')]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.org", "/")]).collect()
    assert [row.host for row in got if row.verdict != "block"] == []


def test_order_fingerprints_follow_edits_and_neighbours(spark):
    text = prose(1, 400)
    half = " ".join(reversed(text.split()))
    one, same, moved, other = map(order_minhash.fingerprint, (text, text, half, prose(2, 400)))
    assert order_minhash.likeness(one, same) == 1 and order_minhash.likeness(one, other) < 0.05
    assert order_minhash.likeness(one, moved) < order_minhash.likeness(one, order_minhash.fingerprint(text[:-300]))
    texts = [prose(i, 50) for i in range(40)] + ODD
    got = {row.doc_id: row for row in order_minhash.compare_with_next(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert got[i].edited_fingerprint == order_minhash.fingerprint(edited).tobytes().hex()


def test_tokens_equal_the_tiktoken_library_and_decode_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(open(path, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "漢", "😀", "'s", "12", "!", "=" * 200]
    texts = ["".join(rng.choices(parts, k=20)) for _ in range(300)] + ["ab" * 4000] + ODD
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents(spark, texts), path), path).collect()
    for row in rows:
        ids = memoryview(bytes(row.token_ids)).cast("I").tolist()
        assert ids == library.encode_ordinary(texts[row.doc_id] or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text")
    results = [quality_scores(docs, labels), near_duplicates(docs), find_contamination(docs, benchmark), remove_repeated_lines(docs), remove_repeated_passages(docs), order_minhash.compare_with_next(docs)]
    assert Counter(result.count() for result in results) == {0: len(results)}


def test_join_with_common_and_missing_keys(spark):
    keys = [1] * 5000 + list(range(2, 3000)) + [None] * 50
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    counts = Counter(key for key in keys if key is not None and key % 3)
    table = spark.createDataFrame([(key, key * 10, times) for key, times in counts.items()], "key long, value long, times long")
    got = {row.id: (row.key, row.value) for row in join_counted(rows, table, "key", "value").collect()}
    assert got == {at: (key, key * 10 if key in counts else None) for at, key in enumerate(keys)}
    assert join_counted(rows, table.limit(0), "key", "value").where("value IS NULL").count() == len(keys)


def test_frequent_features_are_counted_without_a_copy_of_all():
    import tracemalloc

    import numpy as np

    from stintwise.llm.linear import _in_enough_rows

    random = np.random.default_rng(5)
    rows = [np.unique(random.integers(0, 1 << 20, 20_000, dtype=np.uint32) << np.uint32(12)) for _ in range(100)]
    tracemalloc.start()
    names = _in_enough_rows(rows, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found, counts = np.unique(np.concatenate(rows), return_counts=True)
    assert np.array_equal(names, found[counts >= 8])
    assert peak < sum(row.nbytes for row in rows) / 2
    assert not len(_in_enough_rows([], 1))
