"""A left join that stays balanced when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.storage import stored

_SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """`rows` with column `value` of `table`, NULL where `table` lacks the key.

    `table` has one row per `key` (a long), with a non-NULL `value` and, as `times`, how
    many of `rows` have it.  Fewer than a thousand keys can hold over a thousandth each:
    those are broadcast, and their rows and those without a key are dealt out by all their columns.
    """
    table = stored(table.select(key, value, "times"))
    total = table.agg(F.sum("times")).first()[0] or 0
    is_common = F.col("times") * _SHARE > total
    common = table.where(is_common).select(key, F.col(value).alias("common_value"))
    rare = table.where(~is_common).select(F.col(key).alias("dealt_by"), F.col(value).alias("rare_value"))
    by_key = F.col("common_value").isNull() & F.col(key).isNotNull()
    dealt = rows.join(F.broadcast(common), key, "left").withColumn("dealt_by", F.when(by_key, F.col(key)).otherwise(F.xxhash64(*rows.columns)))
    # Where such a hash happens to be a key of `rare`, by_key tells them apart.
    found = F.when(by_key, F.col("rare_value")).otherwise(F.col("common_value"))
    return dealt.join(rare, "dealt_by", "left").select(*rows.columns, found.alias(value))
