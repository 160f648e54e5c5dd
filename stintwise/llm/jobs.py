"""One ready-to-run job per operation, as functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.byte_bpe import encode_texts
from stintwise.llm.contamination import find_contamination
from stintwise.llm.licenses import known_licenses, scan_licenses
from stintwise.llm.near_duplicates import near_duplicates
from stintwise.llm.order_minhash import compare_with_next
from stintwise.llm.packing import pack, token_pieces
from stintwise.llm.quality import quality_scores
from stintwise.llm.repeated_lines import remove_repeated_lines
from stintwise.llm.repeated_passages import remove_repeated_passages
from stintwise.llm.toxicity import toxicity_scores
from stintwise.llm.url_filter import judge_urls
from stintwise.llm.whitening import apply_whitening, fit_whitening, identity_error

#: Verdict, host and path of the addresses that the crawl has rules for.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out():
    """A fifth of the documents, by id, from which the classifiers never learn."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = quality_scores(docs.select("doc_id", "text"), labels.where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity_scores(docs.select("doc_id", "text"), labels.where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address by rule or by its aliases."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprint of every document, beside that of an edited copy."""
    return compare_with_next(_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    `vocabulary` is a rank file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, decoded="decoded")
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of which benchmark items, and which
    items it has with words moved by up to two places."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), slack=2)
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.sort_array("near_item_ids").alias("near_item_ids"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first of its near-duplicates."""
    return near_duplicates(_table(spark, folder, "documents")).drop("row_id")


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, and those that its lines name."""
    return scan_licenses(_table(spark, folder, "documents"), known_licenses(spark))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several sentences that an earlier one has."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def whiten_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding's place along each of the main components, one row per component."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, "embedding", steps=64, components=components)
    error = identity_error(vectors, model, "embedding")
    rows = apply_whitening(vectors, model, "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1,024 tokens.

    `vocabulary` is a rank file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack(pieces, order=("doc_id", "piece", "ids_crc32"))
