"""Groups of words that differ by one letter, each with its most frequent spelling.

Words are counted and numbered by frequency.  Those that can be one edit apart meet in
blocks: of one length, and with equal numbers of letters from each of six parts of the
alphabet, since an edit moves at most one letter from one part to another.  For each two
such blocks, a matrix product of the words' letter counts gives all squared distances; a
pair at most two apart is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse
from stintwise.functions.ranking import with_positions
from stintwise.llm.storage import stored

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of the alphabet that texts use about equally often; the last also has all accented letters.
PARTS = ("eq", "aoz", "tivx", "nsj", "rhdk", "lucmwfgypb")
_COLUMNS = 32
#: Letter counts have one column for each of a to z; accented letters share the other six.
_COLUMN_OF = np.where(np.arange(256) < 128, np.arange(256) - ord("a"), 26 + np.arange(256) % 6).clip(0, _COLUMNS - 1)
_CELL_BYTES = 1 << 24  # compared at once


def letter_runs(docs: DataFrame, text: str = "text", name: str = "word") -> DataFrame:
    """One row per unbroken run of Latin letters in each text, A-Z in lower case, as column `name`.

    The other columns stay, except one of that name.  A text that is NULL or has no letters
    has no rows.
    """
    runs = F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias(name)
    kept = [column for column in docs.columns if column not in (text, name)]
    return docs.select(*kept, runs).withColumn(name, F.translate(name, _CAPITALS, _SMALL))


def count_words(words: DataFrame, word: str = "word", least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """Columns word, n (its rows) and rank: 1 for the most frequent word, ties in code-point order."""
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return with_positions(stored(counted.where(F.col("n") >= least_times)), [F.desc("n"), F.asc("word")], "rank")


def _blocks(words: DataFrame, size: int) -> DataFrame:
    """part counts, chunk, chunks, letters (all words behind one another) and ranks: up to about `size` words each."""
    parts = [F.length("word") - F.length(F.translate("word", part, "")) for part in PARTS[:-1]]
    cell = F.array(*parts, F.length("word") - sum(parts[1:], parts[0]))
    placed = words.select("word", "rank", cell.alias("cell"))
    many = F.ceil(F.count(F.lit(1)) * F.greatest(F.max(F.length("word")), F.lit(32)) / (32 * size)).cast("int")
    placed = placed.join(placed.groupBy("cell").agg(many.alias("chunks")), "cell")
    rows = placed.groupBy("cell", "chunks", F.pmod(F.xxhash64("word"), "chunks").cast("int").alias("chunk"))
    blocks = rows.agg(F.collect_list(F.struct("word", "rank")).alias("words"))
    return blocks.select("cell", "chunk", "chunks", F.array_join("words.word", "").alias("letters"), F.col("words.rank").alias("ranks"))


def _meetings(blocks: DataFrame) -> DataFrame:
    """Every two blocks whose words can be one edit apart, once, and each block with itself."""
    moves = [[0] * len(PARTS)]
    for one in range(len(PARTS)):
        moves.append([int(place == one) for place in range(len(PARTS))])
        moves += [[int(place == one) - int(place == other) for place in range(len(PARTS))] for other in range(one)]
    moved = F.transform(F.array(*[F.array(*map(F.lit, move)) for move in moves]), lambda move: F.zip_with("cell", move, lambda a, b: a + b))
    cells = blocks.select(F.col("cell").alias("other_cell"), F.col("chunks").alias("other_chunks")).distinct()
    asked = blocks.select("cell", "chunk", F.explode(moved).alias("other_cell")).join(cells, "other_cell")
    asked = asked.withColumn("other_chunk", F.explode(F.sequence(F.lit(0), F.col("other_chunks") - 1)))
    asked = asked.where("cell <> other_cell OR chunk <= other_chunk").drop("other_chunks")
    others = blocks.select(*(F.col(name).alias(f"other_{name}") for name in ("cell", "chunk", "letters", "ranks")))
    met = asked.join(blocks.drop("chunks"), ["cell", "chunk"]).join(others, ["other_cell", "other_chunk"])
    return met.select("letters", "ranks", "other_letters", "other_ranks")


def _letters(words: str, count: int) -> np.ndarray:
    return np.frombuffer(words.encode("latin-1"), np.uint8).reshape(count, -1)


def _letter_counts(words: np.ndarray) -> np.ndarray:
    places = np.arange(len(words))[:, None] * _COLUMNS + _COLUMN_OF[words]
    return np.bincount(places.ravel(), minlength=len(words) * _COLUMNS).reshape(-1, _COLUMNS).astype(np.float32)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of `short` becomes that of `long` by one replaced or inserted letter."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def _near_pairs(short: np.ndarray, long: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of two blocks that are one edit apart, each pair once."""
    a, b = _letter_counts(short), _letter_counts(long)
    limit = (2 - (b * b).sum(axis=1)) / 2
    step = max(1, _CELL_BYTES // (4 * len(b)))
    for start in range(0, len(a), step):
        rows = a[start : start + step]
        close = rows @ b.T >= (rows * rows).sum(axis=1)[:, None] / 2 - limit
        one, other = np.nonzero(np.triu(close, start + 1) if same else close)
        one += start
        at_once = max(1, _CELL_BYTES // (8 * long.shape[1]))
        for first in range(0, len(one), at_once):
            x, y = one[first : first + at_once], other[first : first + at_once]
            near = _one_edit(short[x], long[y])
            yield x[near], y[near]


def near_words(words: DataFrame, block: int = 1024) -> DataFrame:
    """Columns rank and near: both directions of every pair of `words` (see `count_words`) one edit apart."""
    meetings = _meetings(stored(_blocks(words, block)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(len(batch)):
                letters, ranks, other_letters, other_ranks = (column[row] for column in batch.columns)
                ranks, other_ranks = ranks.values.to_numpy(), other_ranks.values.to_numpy()
                short, long = _letters(letters.as_py(), len(ranks)), _letters(other_letters.as_py(), len(other_ranks))
                same = ranks[0] == other_ranks[0]
                found += [(ranks[x], other_ranks[y]) for x, y in _near_pairs(short, long, same) if len(x)]
            if found:
                one, other = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ((one, other), (other, one))], ["rank", "near"])

    return meetings.mapInArrow(compare, "rank long, near long")


def _roots(forms: DataFrame) -> DataFrame:
    """Columns rank and root: where the links from rank to form end.  Links lead to smaller ranks only."""
    roots = stored(forms.select("rank", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of a table with one row per occurrence by spelling.

    Words with `least_letters` and `least_times` count.  Two are near if one inserted,
    deleted or replaced letter turns one into the other.  One row per word: word, form (the
    most frequent near word, the first in code-point order on a tie, if it is `ratio` times
    as frequent as the word, else NULL), root (where forms lead in the end, or the word
    itself), n, n_near (how many words are near) and form_n.  NULL is no word, other columns
    are not read; letters must be Latin-1 characters, as `letter_runs` gives them.
    """
    counted = reuse(count_words(words, word, least_letters, least_times))
    near = near_words(counted).groupBy("rank").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("form"))
    named = counted.select(F.col("rank").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    found = stored(counted.join(near, "rank", "left").join(named, "form", "left").withColumn("is_form", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))))
    ends = counted.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    roots = _roots(found.where("is_form").select("rank", "form")).join(ends, "root").select("rank", "root_word")
    return found.join(roots, "rank", "left").select(
        "word",
        F.when(F.col("is_form"), F.col("form_word")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), F.col("form_n")).alias("form_n"),
    )
