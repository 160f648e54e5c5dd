"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.sources.schemas import AWAY_SLOTS, HOME_SLOTS

# Event codes that end a possession of the acting side.  A trailing A is a
# missed attempt, M a made one; _PE marks the last free throw of a trip.
POSSESSION_TYPES = ["2FGA", "2FGM", "3FGA", "3FGM", "TOV", "FTA_PE", "FTM_PE"]
# An offensive rebound gives the same side a new possession: it is subtracted.
OFFENSIVE_REBOUND = "OREB"
# Free-throw details that mark the last throw of a two- or three-shot trip.
LAST_FREE_THROW_MARKS = ["2/2", "3/3"]
FREE_THROW_TYPES = ["FTA", "FTM"]
# Points a made event is worth; every other event scores nothing.
POINT_VALUES = {"2FGM": 2, "3FGM": 3, "FTM": 1, "FTM_PE": 1}


def side_of(team_id: Column, home_team_id: Column, away_team_id: Column) -> Column:
    """'home' or 'away' by exact text match of the acting team, else NULL."""
    return F.when(team_id == home_team_id, F.lit("home")).when(
        team_id == away_team_id, F.lit("away")
    )


def is_last_free_throw(details: Column) -> Column:
    """True when the details hold 2/2 or 3/3 anywhere; NULL details give False."""
    hit = None
    for mark in LAST_FREE_THROW_MARKS:
        cond = details.contains(mark)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def possession_type(type_col: Column, is_last: Column) -> Column:
    """FTA/FTM that end a trip become FTA_PE/FTM_PE; other types are kept."""
    return F.when(
        type_col.isin(*FREE_THROW_TYPES) & is_last, F.concat(type_col, F.lit("_PE"))
    ).otherwise(type_col)


def game_type_weight(game_type_code: Column, playoff_weight: float = 2.0) -> Column:
    """playoff_weight for 'PO', 1.0 for any other code, NULL for NULL."""
    return F.when(game_type_code == "PO", F.lit(float(playoff_weight))).when(
        game_type_code.isNotNull(), F.lit(1.0)
    )


def game_phase_weight(
    period: Column,
    remaining: Column,
    margin: Column,
    garbage_margin: int = 20,
    clutch_margin: int = 5,
    clutch_seconds: float = 180.0,
) -> Column:
    """0.5 in garbage time, 1.5 in clutch time and overtime, else 1.0.

    The first matching rule wins.  A NULL margin makes only the margin tests
    false, so overtime still counts as clutch.
    """
    garbage = (period == 4) & (margin >= garbage_margin)
    clutch = ((period == 4) & (remaining <= clutch_seconds) & (margin <= clutch_margin)) | (
        period >= 5
    )
    return F.when(garbage, F.lit(0.5)).when(clutch, F.lit(1.5)).otherwise(F.lit(1.0))


def possession_poison(side: Column, new_type: Column) -> Column:
    """True when a row cannot be attributed: a counted type with no side, or no type."""
    counted = new_type.isin(*POSSESSION_TYPES, OFFENSIVE_REBOUND)
    return new_type.isNull() | (side.isNull() & counted)


def possession_count(side: Column, new_type: Column, which: str) -> Column:
    """Per-row possession contribution of one side: +1, -1 for OREB, else 0.

    NULL when the row is poisoned (see possession_poison), so that a strict
    sum turns NULL and a plain sum skips the row.
    """
    return (
        F.when(possession_poison(side, new_type), F.lit(None).cast("int"))
        .when((side == which) & new_type.isin(*POSSESSION_TYPES), F.lit(1))
        .when((side == which) & (new_type == OFFENSIVE_REBOUND), F.lit(-1))
        .otherwise(F.lit(0))
    )


def strict_sum(col: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL (no NA removal)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def per_100(points: Column, possessions: Column) -> Column:
    """100 * points / possessions; NULL for zero or NULL possessions."""
    return F.lit(100.0) * F.try_divide(points.cast("double"), possessions.cast("double"))


def net_per_100(
    points_for: Column, own_possessions: Column, points_against: Column, other_possessions: Column
) -> Column:
    """100 * (points_for / own - points_against / other); NULL on a zero count."""
    return F.lit(100.0) * (
        F.try_divide(points_for.cast("double"), own_possessions.cast("double"))
        - F.try_divide(points_against.cast("double"), other_possessions.cast("double"))
    )


def side_players(slots: list[str]) -> Column:
    """The distinct non-NULL player ids among the given slot columns."""
    return F.array_distinct(F.filter(F.array(*[F.col(s) for s in slots]), lambda x: x.isNotNull()))


def home_players() -> Column:
    return side_players(HOME_SLOTS)


def away_players() -> Column:
    return side_players(AWAY_SLOTS)


def sorted_unit(slots: list[str]) -> Column:
    """A side's players as a sorted set, so slot order does not matter."""
    return F.array_sort(side_players(slots))


def strip_spaces(text: Column) -> Column:
    """Text without leading or trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def player_label(name: Column, surname: Column) -> Column:
    """First letter of the stripped first name, '. ', stripped surname; NULL
    when either is NULL.  Letters are counted as characters, not bytes."""
    return F.concat(F.substring(strip_spaces(name), 1, 1), F.lit(". "), strip_spaces(surname))


def point_value(new_type: Column) -> Column:
    """Points an event type is worth."""
    expr = None
    for code, value in POINT_VALUES.items():
        expr = (F.when if expr is None else expr.when)(new_type == code, F.lit(value))
    return expr.otherwise(F.lit(0))
