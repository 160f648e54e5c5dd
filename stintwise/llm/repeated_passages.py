"""Removal of passages that stand in several documents, by runs of whole sentences.

From every sentence on, a run of two sentences is hashed, however short they are.  A run
that an earlier document or an earlier place has too marks its sentences, and marked
sentences go.  Since the runs overlap, all whole sentences of a longer repeated passage
are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.common_keys import join_counted
from stintwise.llm.storage import given_back, set_aside
from stintwise.llm.text_arrays import BETWEEN_SPACES, LOWER, run_hashes, text_slices, word_edges, word_hashes

_STOPS = np.zeros(256, bool)
_STOPS[[ord(mark) for mark in ".!?"]] = True


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, row and first byte of every sentence.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, at
    a line's end and at the text's end.
    """
    starts, ends = word_edges(data, offsets, BETWEEN_SPACES)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    row = np.searchsorted(offsets, starts, side="right") - 1
    last = _STOPS[data[ends - 1]]
    before_break = np.searchsorted(starts, np.flatnonzero(data == ord("\n"))) - 1
    last[before_break[before_break >= 0]] = True
    last[:-1] |= row[1:] != row[:-1]
    last[-1] = True
    after = np.flatnonzero(last) + 1
    first = np.concatenate([[0], after[:-1]])
    return first, after, row[first], starts[first]


def _runs(row: np.ndarray, sentences: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of every run of `sentences` within one row."""
    begin = np.arange(max(len(row) - sentences + 1, 0))
    end = begin + sentences - 1
    same = row[begin] == row[end]
    return begin[same], end[same]


def _hashed_runs(docs: DataFrame, sentences: int) -> DataFrame:
    """doc_id, row_id, run (hash), first, last (sentence numbers) and again (a repeat within its row)."""
    names = ["doc_id", "row_id", "run", "first", "last", "again"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = (batch.column(name) for name in ("doc_id", "row_id"))
            for at, data, offsets in text_slices(batch.column("text")):
                first, after, row, _ = _sentences(data, offsets)
                begin, end = _runs(row, sentences)
                if not len(begin):
                    continue
                run = run_hashes(word_hashes(LOWER[data], offsets, BETWEEN_SPACES)[0], first[begin], after[end]).view(np.int64)
                of = row[begin]
                order = np.lexsort((begin, run, of))
                again = np.zeros(len(run), bool)
                again[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
                opening = np.searchsorted(row, of)
                take = pa.array(of + at)
                columns = [ids.take(take), rows.take(take), *map(pa.array, (run, (begin - opening).astype(np.int32), (end - opening).astype(np.int32), again))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "row_id", "text").mapInArrow(hashed, "doc_id long, row_id long, run long, first int, last int, again boolean")


def remove_repeated_passages(docs: DataFrame, sentences: int = 2) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and `removed_sentences`, their count.

    A run has at least `sentences` sentences of any length; case does not matter.  The
    document with the smallest doc_id keeps a run, at its first place there.  Rows that
    share a doc_id are one document, of which each row keeps its text; rows without doc_id
    and NULL or empty texts stay as they are.  Other columns pass through.
    """
    columns, docs = docs.columns, set_aside(docs)
    runs = _hashed_runs(docs.withColumn("doc_id", F.col("doc_id").cast("long")).where("doc_id IS NOT NULL"), sentences)
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("other"), F.count(F.lit(1)).alias("times"))
    marked = join_counted(runs, holders.where("holder < other"), "run", "holder").where("again OR doc_id > holder")
    cuts = marked.groupBy("row_id").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    cuts = cuts.select("row_id", F.col("cuts.first").alias("cut_from"), F.col("cuts.last").alias("cut_to"))

    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        out, removed = [], []
        for text, begin, end in zip(texts.to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
            if not begin:
                out.append(text)
                removed.append(0)
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            at = np.append(_sentences(data, np.array([0, len(data)]))[3], len(data))
            at[0] = 0
            change = np.zeros(len(at), np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, np.array(end) + 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            out.append(data[np.repeat(~gone, np.diff(at))].tobytes().decode())
            removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    found = docs.join(cuts, "row_id", "left").withColumn("done", cut("text", "cut_from", "cut_to"))
    return found.select(given_back(columns, text=F.col("done.text"), removed_sentences=F.col("done.removed")))
