"""Stints: possessions, points and ratings per ten-player matchup.

A stint is every action with the same ordered ten slot values, merged across
games and seasons (slot order is part of the key; NULL is a value).  All
groupings here are hash aggregates with map-side partial aggregation, so a hot
lineup is combined before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.columns import (
    away_players,
    home_players,
    net_per_100,
    per_100,
    strict_sum,
)
from stintwise.operators.lineups import roll_up, strict
from stintwise.sources.schemas import SLOTS

CONTEXT = ["game_type", "game_phase"]


def _strict_side_totals() -> list:
    return [
        strict_sum("home_count").alias("home_possessions"),
        strict_sum("away_count").alias("away_possessions"),
        strict_sum("home_delta").alias("home_points"),
        strict_sum("away_delta").alias("away_points"),
    ]


def _net_columns(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "possessions", (F.col("home_possessions") + F.col("away_possessions")) / F.lit(2.0)
    ).withColumn(
        "net_rating",
        net_per_100(
            F.col("home_points"),
            F.col("home_possessions"),
            F.col("away_points"),
            F.col("away_possessions"),
        ),
    )


NET_STINT_COLUMNS = SLOTS + [
    "home_possessions",
    "away_possessions",
    "possessions",
    "home_points",
    "away_points",
    "net_rating",
]


def net_stints(enriched: DataFrame) -> DataFrame:
    """One row per ordered ten-player matchup with both sides' possessions,
    points and the net rating per 100 possessions.

    Any unattributable row (a counted event with no side) or NULL score delta
    in a stint makes the affected totals NULL, as a sum without NA removal.
    """
    agg = enriched.groupBy(*SLOTS).agg(*_strict_side_totals())
    return _net_columns(agg).select(*NET_STINT_COLUMNS)


def _strict_from_facts(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.select(
        *keys,
        strict("home_count").alias("home_possessions"),
        strict("away_count").alias("away_possessions"),
        strict("home_delta").alias("home_points"),
        strict("away_delta").alias("away_points"),
    )


def net_stints_from_facts(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Net stints rolled up from lineup facts of any finer grain, apart for each value of `by`."""
    by = by or []
    return _net_columns(_strict_from_facts(roll_up(facts, by), by + SLOTS)).select(*by, *NET_STINT_COLUMNS)


def context_stints_from_facts(facts: DataFrame) -> DataFrame:
    """Context stints rolled up from lineup facts that carry the context."""
    agg = _strict_from_facts(roll_up(facts, CONTEXT), CONTEXT + SLOTS)
    return _context_columns(agg)


def context_stints(enriched: DataFrame) -> DataFrame:
    """Stints split by game type and game phase with each side's offensive rating."""
    agg = enriched.groupBy(*CONTEXT, *SLOTS).agg(*_strict_side_totals())
    return _context_columns(agg)


def _context_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        *CONTEXT,
        *SLOTS,
        "home_possessions",
        "away_possessions",
        "home_points",
        "away_points",
        per_100(F.col("home_points"), F.col("home_possessions")).alias("home_offrtg"),
        per_100(F.col("away_points"), F.col("away_possessions")).alias("away_offrtg"),
    )


def with_known_types(contexts: DataFrame) -> DataFrame:
    """Give play of games without a type the weight of ordinary games, so that it stays in the fit."""
    return contexts.withColumn("game_type", F.coalesce("game_type", F.lit(1.0)))


def side_observations(contexts: DataFrame) -> DataFrame:
    """Each context stint becomes one row per attacking side with its
    possessions, points, offensive rating and weight.  No shuffle."""
    sides = F.array(
        F.struct(
            F.lit("home").alias("team"),
            F.col("home_possessions").alias("possessions"),
            F.col("home_points").alias("points"),
            F.col("home_offrtg").alias("offrtg"),
        ),
        F.struct(
            F.lit("away").alias("team"),
            F.col("away_possessions").alias("possessions"),
            F.col("away_points").alias("points"),
            F.col("away_offrtg").alias("offrtg"),
        ),
    )
    long = contexts.select(*CONTEXT, *SLOTS, F.inline(sides))
    kept = long.where((F.col("possessions") >= 1) & F.col("offrtg").isNotNull())
    return kept.withColumn(
        "weight", F.col("possessions") * F.col("game_type") * F.col("game_phase")
    )


def qualified_net_stints(stints: DataFrame, min_possessions: float = 2.0) -> DataFrame:
    """Stints the net model uses: mean possessions at least 2 and a rating."""
    return stints.where(
        (F.col("possessions") >= min_possessions) & F.col("net_rating").isNotNull()
    )


def net_stints_unordered(enriched: DataFrame) -> DataFrame:
    """Net stints keyed by each side's players as a sorted set."""
    keyed = enriched.select(
        F.array_sort(home_players()).alias("home"),
        F.array_sort(away_players()).alias("away"),
        "home_count",
        "away_count",
        "home_delta",
        "away_delta",
    )
    agg = keyed.groupBy("home", "away").agg(*_strict_side_totals())
    return _net_columns(agg).select(
        "home",
        "away",
        "home_possessions",
        "away_possessions",
        "possessions",
        "home_points",
        "away_points",
        "net_rating",
    )


def net_stint_qualification(stints: DataFrame, min_possessions: float = 2.0) -> DataFrame:
    """How many stints the model filters keep and drop, by reason."""
    status = (
        F.when(
            F.col("possessions").isNull() | (F.col("possessions") < min_possessions),
            F.lit("low_possessions"),
        )
        .when(F.col("net_rating").isNull(), F.lit("no_rating"))
        .when(
            (F.col("home_possessions") < 0) | (F.col("away_possessions") < 0),
            F.lit("negative_count"),
        )
        .otherwise(F.lit("kept"))
    )
    return (
        stints.select(status.alias("status"), "possessions")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("stints"), F.sum("possessions").alias("possessions"))
    )
