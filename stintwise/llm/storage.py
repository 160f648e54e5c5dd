"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.lineage import stored

__all__ = ["given_back", "set_aside", "stored"]


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, row_id (the hash of both) and `given`, a struct of all other columns.

    An operator can then add columns of any name on its way; `given_back` restores the rest."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"), (F.struct(*others) if others else F.lit(None)).alias("given"))


def given_back(columns: list[str], **new: Column) -> list[Column]:
    """The columns of the table that was set aside in their order, with those in `new` replaced or added last."""
    kept = {name: F.col(name) if name in ("doc_id", "text") else F.col(f"given.`{name}`") for name in columns if name in ("doc_id", "text") or name not in new}
    return [column.alias(name) for name, column in (kept | new).items()]
