"""Removal of lines that stand in the corpus before, by winnowing with a window of one.

Every long line and every pair of neighbouring lines is hashed, and each hash is a
fingerprint.  Where one occurs again, its lines go from the later place.  A repeated run
of several lines is made of such pairs, so all of it is found, wherever each part of it
stood first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.common_keys import join_counted
from stintwise.llm.storage import given_back, set_aside, stored


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _fingerprints(docs: DataFrame, long_line: int) -> DataFrame:
    """doc_id, row_id, place of the first line, gram (hash of a long line or a pair) and last, the place of its last line."""

    def described(line: Column) -> Column:
        return F.struct(F.xxhash64(F.trim(line)).alias("hash"), (F.length(F.trim(line)) >= long_line).alias("is_long"))

    lines = docs.select("doc_id", "row_id", F.transform(_lines(F.col("text")), described).alias("lines"))
    following = F.slice("lines", 2, F.size("lines"))
    pairs = F.zip_with("lines", following, lambda line, after: F.struct(line.alias("line"), after.alias("after")))
    pairs = lines.select("doc_id", "row_id", F.posexplode(pairs).alias("place", "pair")).select("doc_id", "row_id", "place", "pair.line", "pair.after")
    blank = F.xxhash64(F.lit(""))
    # Two long lines are found one by one, so their pair is not needed.
    is_pair = F.col("after").isNotNull() & ~(F.col("line.is_long") & F.col("after.is_long")) & ((F.col("line.hash") != blank) | (F.col("after.hash") != blank))
    single = F.when(F.col("line.is_long"), F.struct(F.col("line.hash").alias("gram"), F.col("place").alias("last")))
    double = F.when(is_pair, F.struct(F.xxhash64("line.hash", "after.hash").alias("gram"), (F.col("place") + 1).alias("last")))
    found = pairs.select("doc_id", "row_id", "place", F.explode(F.array(single, double)).alias("found")).where("found IS NOT NULL")
    return found.select("doc_id", "row_id", "place", "found.gram", "found.last")


def remove_repeated_lines(docs: DataFrame, long_line: int = 60) -> DataFrame:
    """`docs` with repeated lines cut from `text`, and `removed_lines`, their count.

    Two or more neighbouring lines that stand at an earlier place, in order of doc_id and
    line, go, and so does a single line of `long_line` or more characters; shorter single
    lines stay.  White space around a line does not matter, and blank lines alone are no run.
    Rows that share a doc_id and text are one document and keep or lose the same lines.
    NULL and empty texts stay as they are; a text may end up empty.  Other columns pass through.
    """
    columns, docs = docs.columns, set_aside(docs)
    found = stored(_fingerprints(docs, long_line))
    spot = F.struct("doc_id", "row_id", "place")
    firsts = found.groupBy("gram").agg(F.min(spot).alias("spot"), F.count(F.lit(1)).alias("times")).where("times > 1")
    later = join_counted(found, firsts, "gram", "spot").where(F.col("spot").isNotNull() & ~spot.eqNullSafe(F.col("spot")))
    gone = later.select("row_id", F.explode(F.sequence("place", "last")).alias("line")).groupBy("row_id").agg(F.collect_set("line").alias("gone"))

    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda at: F.get(all_lines, at)), "\n"))
    shorter = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.get(text, F.lit(0)))
    return docs.join(gone, "row_id", "left").select(given_back(columns, text=shorter, removed_lines=F.coalesce(F.size("gone"), F.lit(0))))
