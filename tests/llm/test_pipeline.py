"""The stages of the corpus pipeline and the text jobs on small tables.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline as pipeline
from stintwise.llm import jobs
from stintwise.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from stintwise.llm.repeated_lines import remove_repeated_lines
from stintwise.llm.repeated_passages import remove_repeated_passages

# Extra columns with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, gone int, cut_from int, place int"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(words))


def documents(spark, texts):
    rows = [(i, text, "en", "made up", len(text or ""), f"r{i}", i, 5, 6) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_other_columns_pass_through_removal(spark):
    passage = "One sentence stands here. Another one follows it. And a third."
    docs = documents(spark, [(1, f"{passage}\nline a\nline b"), (2, f"own text\n{passage}\nline a\nline b"), (3, None)])
    for remove, count in ((remove_repeated_lines, "removed_lines"), (remove_repeated_passages, "removed_sentences")):
        rows = {row.doc_id: row for row in remove(docs).collect()}
        assert remove(docs).columns == [*docs.columns, count]
        assert [(row.row_id, row.gone, row.cut_from, row.place) for _, row in sorted(rows.items())] == [(f"r{i}", i, 5, 6) for i in (1, 2, 3)]
        assert rows[1][count] == 0 and rows[2][count] > 0 and rows[2].text.startswith("own text") and rows[3].text is None


def test_one_row_of_near_and_exact_copies_stays(spark):
    text = prose(1)
    docs = documents(spark, [(4, text), (4, text), (7, text + " more"), (8, prose(2)), (9, None), (9, None)])
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect() if row.text) == [(4, text), (8, prose(2))]
    assert kept.where("doc_id = 9").count() == 1


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    passage = prose(3, 12)
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{prose(4)} {passage.upper()}, {prose(5)}"), (2, prose(6)), (3, ""), (4, None)])
    kept = pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 4] and kept.columns == docs.columns


def test_quality_and_line_stages_keep_the_columns(spark, tmp_path):
    texts = [(i, prose(i, 30) + " zzz" * (i % 2) + f"\nsame first line {i // 50}\nsame second line") for i in range(200)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, texts)
    good = pipeline.keep_good_texts(spark, docs, str(tmp_path))
    ids = {row.doc_id for row in good.collect()}
    assert good.columns == docs.columns and {i for i, _ in texts if i % 2} <= ids and len(ids) < 150
    cut = pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert len(cut) == 200 and sum("second line" in row.text for row in cut) == 4 and all(row.n_chars == len(row.text) for row in cut)


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return tiktoken.Encoding("given", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})


def test_tokens_of_the_last_stage_and_of_the_job(spark, tmp_path, encoding):
    texts = [(1, "Some text,  with spaces "), (2, None), (3, ""), (4, "é漢😀 \n\n x"), (4, "é漢😀 \n\n x")]
    docs = documents(spark, texts)
    packed = [np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes() for _, text in texts]
    rows = pipeline.tokenize(spark, docs, "").collect()
    assert sorted((row.doc_id, bytes(row.token_ids)) for row in rows) == sorted((i, ids) for (i, _), ids in zip(texts, packed, strict=True))
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) // 4 for row in rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()) for (i, text), ids in zip(texts, packed, strict=True)]
    assert sorted(map(tuple, jobs.tokenize_documents(spark, str(tmp_path)).collect())) == sorted(want)


def test_benchmark_job_names_the_items(spark, tmp_path):
    first, second = prose(7, 12), "few words"
    spark.createDataFrame([("b", first), ("a", second), ("c", prose(8, 11))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, [(1, f"x {first} y. Few-words"), (2, "few other words"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(map(tuple, jobs.find_benchmark_texts(spark, str(tmp_path)).collect()))
    nothing = hashlib.sha256(b"").hexdigest()
    both = hashlib.sha256(b"a,b").hexdigest()
    assert rows == [(1, 16, 14, 2, both, True, ["a", "b"]), (2, 3, 0, 0, nothing, False, ["a"]), (3, 0, 0, 0, nothing, False, [])]
