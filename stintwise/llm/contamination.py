"""Benchmark texts inside training documents, found with a positional inverted index.

The index lists where each word of the benchmark stands in the documents.  A phrase is
looked up by its rarest word; the place of that word, less its offset in the phrase, says
where the phrase would begin.  The lists of the other words, moved by their own offsets,
are intersected with these places, the second rarest word first, so that the long lists
of frequent words meet only what the rare ones left.  Every step joins on document, place
and word together: neither a long document nor a frequent word fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for NULL."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def index_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc_id, row_id, place, term) of the given `terms` in `docs` (doc_id, row_id, text).

    A term is the hash of a word.  Behind its last word each row has one of the empty
    word, so that a posting of it, if `terms` has it, tells the row's length.
    """
    words = F.array_append(words_of(F.col("text")), F.lit(""))
    placed = docs.select("doc_id", "row_id", F.posexplode(words).alias("place", "word"))
    return placed.select("doc_id", "row_id", "place", F.xxhash64("word").alias("term")).join(terms, "term", "left_semi")


def item_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of `window` words of an item, or all words of a shorter one: item_id, phrase_id, terms."""
    items = benchmark.select("item_id", F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word)).alias("item"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("item") - window + 1, F.lit(1)))
    phrases = items.where(F.size("item") > 0).select("item_id", F.explode(F.transform(starts, lambda at: F.slice("item", at, window))).alias("terms"))
    return phrases.select("item_id", F.xxhash64("terms").alias("phrase_id"), "terms").distinct()


def _by_rarity(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """phrase_id and `words`, the rarest first, of phrases whose words all have postings."""
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    words = phrases.dropDuplicates(["phrase_id"]).select("phrase_id", F.posexplode("terms").alias("offset", "term"))
    word = F.struct(F.coalesce("found", F.lit(0)).alias("found"), "offset", "term")
    ranked = words.join(counts, "term", "left").groupBy("phrase_id").agg(F.sort_array(F.collect_list(word)).alias("words"))
    return ranked.where(F.col("words")[0]["found"] > 0)


def _around(place: Column, slack: int) -> Column:
    return F.explode(F.sequence(place - slack, place + slack)) if slack else place


def match_phrases(postings: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where `phrases` (phrase_id, terms) stand in the indexed rows: row_id, phrase_id, begin, n_words, exact.

    In an exact match each word has its place.  The others are proximity matches: seen from
    the phrase's rarest word (the first of equally rare ones), no word is more than `slack` places off, so that a few words
    may be missing between, added or swapped.  Equal words may share one place there.
    """
    ranked = stored(_by_rarity(phrases, postings))
    postings = postings.select("row_id", "place", "term")
    rarest, second = F.col("words")[0], F.get("words", F.least(F.size("words"), F.lit(2)) - 1)

    lookup = ranked.select("phrase_id", rarest["term"].alias("term"), rarest["offset"].alias("offset"), second["offset"].alias("next_offset"), second["term"].alias("next_term"))
    # A small table of its own, so that frequent words leave the index before anything is shuffled.
    leads = stored(ranked.select(F.explode(F.array(rarest["term"], second["term"])).alias("term")).distinct())
    leading = postings.join(leads, "term", "left_semi")
    begins = leading.join(lookup, "term").withColumn("begin", F.col("place") - F.col("offset"))
    expected = begins.select("row_id", "phrase_id", "begin", F.col("next_term").alias("term"), _around(F.col("begin") + F.col("next_offset"), slack).alias("place"))
    left = stored(expected.join(leading, ["row_id", "place", "term"], "left_semi").select("row_id", "phrase_id", "begin").distinct())

    words = left.join(ranked, "phrase_id").select("row_id", "phrase_id", "begin", F.size("words").alias("n_words"), F.inline("words"))
    due = F.col("begin") + F.col("offset")
    words = words.select("row_id", "phrase_id", "begin", "n_words", "offset", "term", due.alias("due"), _around(due, slack).alias("place"))
    met = words.join(postings, ["row_id", "place", "term"], "left_semi").groupBy("row_id", "phrase_id", "begin", "n_words")
    met = met.agg(F.count_if(F.col("place") == F.col("due")).alias("in_place"), F.size(F.collect_set("offset")).alias("near"))
    return met.where("near = n_words").select("row_id", "phrase_id", "begin", "n_words", (F.col("in_place") == F.col("n_words")).alias("exact"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """One row per row of `docs`: doc_id, row_id, n_words, hits, item_ids and near_item_ids.

    `docs` has doc_id and text, `benchmark` item_id and text.  An item's phrases are its
    runs of `window` words, or all words of a shorter item.  `hits` are the places (from
    0) of document words inside an exact match of a phrase, `item_ids` the items that have
    one there, and `near_item_ids` those with an exact or a proximity match (see
    `match_phrases`).  row_id is the hash of doc_id and text.  NULL and empty texts have no
    words and match nothing; repeated rows are reported once each; an item without an id
    adds to the hits alone.  Other columns are not read.  Words are compared by 64-bit hash.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    phrases = stored(item_phrases(benchmark, window))
    end = F.xxhash64(F.lit(""))
    terms = phrases.select(F.explode("terms").alias("term")).union(docs.sparkSession.range(1).select(end)).distinct()
    postings = stored(index_words(docs, terms))

    matches = match_phrases(postings, phrases.select("phrase_id", "terms"), slack)
    matches = matches.join(phrases.select("phrase_id", "item_id"), "phrase_id")
    exact = F.col("exact")
    found = matches.groupBy("row_id").agg(
        F.collect_set(F.when(exact, F.struct("begin", "n_words"))).alias("places"),
        F.collect_set(F.when(exact, F.col("item_id"))).alias("item_ids"),
        F.collect_set("item_id").alias("near_item_ids"),
    )
    hits = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["begin"], p["begin"] + p["n_words"] - 1))))

    lengths = postings.where(F.col("term") == end).select("doc_id", "row_id", F.col("place").cast("long").alias("n_words"))
    none = F.array()
    return lengths.join(found.withColumn("hits", hits), "row_id", "left").select(
        "doc_id",
        "row_id",
        "n_words",
        F.coalesce("hits", none.cast("array<int>")).alias("hits"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )
