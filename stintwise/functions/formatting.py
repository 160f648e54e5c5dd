"""Display strings for exported leaderboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(x: Column, decimals: int, signed: bool = False) -> Column:
    """Round half away from zero, then format with thousands separators.

    A value that rounds to zero prints without a minus sign; with signed a
    positive value gets a leading '+'.  NULL stays NULL.
    """
    r = F.round(x.cast("double"), decimals)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    text = F.format_number(r, decimals)
    if signed:
        text = F.when(r > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return text


def percent_text(x: Column) -> Column:
    """A share as a whole percent with '%'.

    The share is rounded to hundredths first: times 100 it may fall just short of a half."""
    return F.concat(number_text(F.round(x.cast("double"), 2) * F.lit(100.0), 0), F.lit("%"))
