"""From raw documents to training tokens.

Each stage takes what the one before kept: poor texts go, then repeated lines, then all
but one of near-duplicate documents, then documents with benchmark passages; the rest is
tokenised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.byte_bpe import encode_texts
from stintwise.llm.contamination import find_contamination
from stintwise.llm.near_duplicates import near_duplicates
from stintwise.llm.quality import quality_scores
from stintwise.llm.repeated_lines import remove_repeated_lines
from stintwise.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    scored = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("predicted = 1").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated line runs; those of which nothing remains go."""
    cut = remove_repeated_lines(docs).where("removed_lines = 0 OR trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _rows_in(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of the documents with row_id, the hash of doc_id and text."""
    return docs.join(rows, F.xxhash64(docs["doc_id"], docs["text"]) == rows["row_id"], how)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates, once if it was delivered repeatedly."""
    kept = stored(near_duplicates(docs).where("kept").groupBy("row_id").agg(F.count(F.lit(1)).alias("times")))
    repeated = _rows_in(docs, kept.where("times > 1").select("row_id"), "left_semi")
    return _rows_in(docs, kept.where("times = 1").select("row_id"), "left_semi").union(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.size("hits") > 0)
    # Stored first, so that Spark knows how few they are and need not shuffle the documents.
    return _rows_in(docs, stored(found.select("row_id")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encode_texts(docs, vocabulary, decoded="decoded")
    exact = F.coalesce(F.col("text"), F.lit("")).cast("binary") == F.col("decoded")
    return tokens.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table `documents` through all stages; each result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
