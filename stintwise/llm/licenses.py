"""Licences in documents, by digests of canonical text.

A text is brought to a canonical form: lower case, one spelling of `license`, neither
lines that name a copyright holder nor punctuation, single spaces.  Its digest is looked up among those of
known licences.  The whole document is one text, which finds licence files, and so is each
of its lines, which finds notices such as "Released under the MIT License."
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXTS = Path(__file__).with_name("license_texts")

#: Usual names by licence identifier, and the notices that give a name.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}"]

_END = "END OF TERMS AND CONDITIONS"

#: Lines that name a copyright holder: a copyright sign or word with a year or, after both or at
#: the start of a paragraph, a name.  Other lines may begin with the word because a licence's own
#: sentence is wrapped there.  The GNU licences' own copyright and examples are part of their text.
_HOLDER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?i:"
    r"(?!(?:copyright)?\W*(?:c\W)?[\W\d]*(?:free\s+software\s+foundation|year\W+name\s+of\s+author))"
    r"(?:(?:copyright|c\)|©)[^\p{L}\p{N}\n]*(?:c\)[^\p{L}\p{N}\n]*)?(?:\d{4}|yyyy)|copyright[ \t]*(?:\(c\)|©)|(?<=©)[ \t]*\p{L}|all rights reserved)"
    r"|(?<=(?:\A|\n[ \t]{0,20}\n)[^\p{L}\p{N}\n]{0,20})copyright[ \t]+(?-i:(?:by |the )?\p{Lu}\p{Ll}))[^\n]*$"
)


def canonical(text: Column) -> Column:
    """The form in which texts that differ only in layout, case or copyright holder are equal."""
    text = F.lower(F.regexp_replace(text, _HOLDER_LINE, ""))
    text = F.replace(text, F.lit("licence"), F.lit("license"))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests and identifiers of the licence texts and notices that come with this package."""
    rows = [(path.read_text(encoding="utf-8"), path.stem) for path in sorted(_TEXTS.glob("*.txt"))]
    # Many copies leave out the appendix on how to apply the licence.
    rows += [(text[: text.index(_END) + len(_END)], license) for text, license in rows if _END in text]
    rows += [(f"{name} {text}", license) for text, license in rows for name in _NAMES.get(license, [])]
    rows += [(notice.format(name), license) for license, names in _NAMES.items() for name in names for notice in _NOTICES]
    texts = spark.createDataFrame(rows, "text string, license string")
    return texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, digest, license and notices.

    `digest` is that of the whole canonical text, `license` the known licence it equals or
    NULL, and `notices` the sorted licences that whole lines name.  `known` has digest and
    license; of two licences for one digest the first by name counts.  NULL texts have a NULL
    digest.  Rows with the same doc_id and text get the same result; other columns are not read.
    """
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    lines = docs.select("row_id", F.explode(F.split("text", "\n")).alias("line"))
    named = lines.select("row_id", F.sha2(canonical(F.col("line")), 256).alias("digest")).join(known, "digest")
    notices = named.groupBy("row_id").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    whole = docs.select("doc_id", "row_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(known, "digest", "left")
    return whole.join(notices, "row_id", "left").select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
