"""Text quality: logistic regression on hashed word n-grams, trained with FTRL updates.

Words keep their case and runs of punctuation count as words, since shouting,
stray symbols and tables read as prose are what poor pages have in common.  A
word that repeats the one before it becomes a repeat mark, so that stuttering
text of any vocabulary gives the same n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.linear import Training, score_on_spark, train_on_spark
from stintwise.llm.text_arrays import WORDS_AND_MARKS, grams, text_slices, word_hashes

_REPEAT = np.uint64(1)


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed one-, two- and three-word sequences of each text, by row."""
    for first, data, offsets in text_slices(column):
        words, begins = word_hashes(data, offsets, WORDS_AND_MARKS)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
        words = np.where(again, _REPEAT, words)
        found = [grams(words, rows, steps) for steps in ((), (1,), (1, 2))]
        rows = np.concatenate([x[1] for x in found])
        order = np.argsort(rows, kind="stable")
        yield first, len(offsets) - 1, np.concatenate([x[0] for x in found])[order], rows[order]


def quality_scores(docs: DataFrame, labels: DataFrame, training: Training = Training(), threshold: float = 0.3) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on) to `docs`.

    `docs` has doc_id and text; `labels` has doc_id and quality (1 good, 0 poor) for
    some of them, and only those rows teach the model.  A NULL or empty text gets the
    model's base rate.  Repeated rows are scored alike; without labels all scores are
    0.5.  Other columns pass through; existing `score` and `predicted` are replaced.
    """
    model = train_on_spark(docs, labels, "quality", features, training)
    return score_on_spark(docs, model, features).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
