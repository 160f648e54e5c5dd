"""Global positions without funnelling a table through one task.

The table is range-partitioned on the sort order, each range numbers its own
rows, and a table of per-range counts (one row per partition) gives the
offsets.  The range-partitioned table is materialised first so that counts
and numbering see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1, 2, ... in the given total order (order must break all ties)."""
    ranged = reuse(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    out = numbered.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_n")).cast("long")).drop("_part", "_n", "_offset")
