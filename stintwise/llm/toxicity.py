"""Toxicity: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Skip-grams (pairs with one or two words between) catch phrases that have a word
put into them.  The L1 term leaves a few thousand weights, small enough to send
to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.linear import Training, score_on_spark, train_on_spark
from stintwise.llm.text_arrays import LOWER, WORDS_ONLY, grams, text_slices, word_hashes


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed words, word pairs and pairs with one or two words skipped, by row."""
    for first, data, offsets in text_slices(column):
        words, begins = word_hashes(LOWER[data], offsets, WORDS_ONLY)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
        found = []
        for gap, steps in enumerate(((), (1,), (2,), (3,))):
            hashes, of = grams(words, rows, steps)
            found.append((hashes ^ np.uint64(gap), of))
        rows = np.concatenate([x[1] for x in found])
        order = np.argsort(rows, kind="stable")
        yield first, len(offsets) - 1, np.concatenate([x[0] for x in found])[order], rows[order]


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Training = Training(), threshold: float = 0.5) -> DataFrame:
    """Add `score` (0 to 1, higher is more toxic) and `predicted` (1 from `threshold` on) to `docs`.

    `docs` has doc_id and text; `labels` has doc_id and toxic (1 or 0) for some of
    them, and only those rows teach the model.  A NULL or empty text gets the model's
    base rate.  Repeated rows are scored alike; without labels all scores are 0.5.
    Other columns pass through; existing `score` and `predicted` are replaced.
    """
    model = train_on_spark(docs, labels, "toxic", features, training)
    return score_on_spark(docs, model, features).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
