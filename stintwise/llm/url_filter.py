"""URL filtering that follows pages to their aliases.

A page can be reached under several addresses: one redirects to another, or names
another as its canonical address.  Rules are written for some of them.  Addresses
joined by such links form a component, and a page without a rule of its own is
blocked if any address of its component is.  A page's own rule always wins, so an
explicit allow holds whatever its aliases do.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Where a page names another address: a canonical link or an immediate redirect.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """Host, path and query: what addresses the page whatever the scheme and fragment."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def _resolved(page: Column, target: Column) -> Column:
    """The address that a relative target means on its page; NULL if one of them is malformed."""

    @F.arrow_udf("string")
    def resolve(pages: pa.Array, targets: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(pages.to_pylist(), targets.to_pylist(), strict=True):
            try:
                out.append(urljoin(one, other))
            except ValueError:
                out.append(None)
        return pa.array(out, pa.string())

    return resolve(page, target)


def _matching(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of rule and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Columns page_id, host, path, rule and verdict ('allow' or 'block'), one row per row of `pages`.

    `pages` has page_id, url and html; `rules` are (verdict, host, path) and also hold
    for subdomains and longer paths, the longest first.  rule is NULL if the verdict
    comes from the page's aliases or, without a blocked one, is the default 'allow'.
    A NULL url has an empty host and path and no aliases; a NULL html names none.
    """
    url = F.col("url")
    known = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    known = known.withColumn("own", _matching(rules, F.col("host"), F.col("path"))).withColumn("node", F.xxhash64(_address(url)))

    target = F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REDIRECT, 1)))
    links = pages.where(F.col("url").contains("://")).select("url", target.alias("target")).where("target <> ''")
    whole = F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target")).otherwise(_resolved(url, F.col("target")))
    links = links.withColumn("target", whole).where(F.col("target").contains("://"))
    # A named address need not be among the pages, but its rule still speaks for it.
    named = links.select(F.xxhash64(_address(F.col("target"))).alias("node"), _matching(rules, host_of(F.col("target")), path_of(F.col("target"))).alias("own"))
    groups = connected_components(links.select(F.xxhash64(_address(url)), F.xxhash64(_address(F.col("target")))))
    blocked = known.select("node", "own").union(named).where("own.verdict = 'block'").select("node").distinct()
    blocked = blocked.join(groups, "node").select("component").distinct()
    reached = groups.join(blocked, "component").select("node", F.lit("block").alias("reached"))
    return known.join(reached, "node", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "reached", F.lit("allow")).alias("verdict")
    )
