"""Per-action enrichment: game, acting side, possession type, score deltas,
pre-action margin and the two context weights.

Plan shape: actions are shuffled once, by game, and sorted within each game.
Copies are then neighbours and drop out where they stand, and the windows and a
sort-merge join to games use the same order.  A game's actions also stay together
on their way, where their repeated lineups compress well.  A digest of each row tells
copies apart from other rows, so only the columns that a job reads are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.columns import (
    game_phase_weight,
    game_type_weight,
    is_last_free_throw,
    possession_count,
    possession_type,
    side_of,
)
from stintwise.sources.schemas import ACTION_KEY, GAME_KEY, SLOTS

# Columns of an action that any downstream job reads; x, y, opponent and the
# linked action are never used, so they are pruned before the de-duplication.
ACTION_COLUMNS = ACTION_KEY + [
    "period",
    "remaining_period_time",
    "home_score",
    "away_score",
    "type",
    "player_id",
    "team_id",
    "details",
] + SLOTS


def game_window() -> Window:
    return Window.partitionBy(*GAME_KEY).orderBy("action_number")


def distinct_actions(actions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeated rows once.  Rows equal in the action key are copies, so
    the distinct over the used columns equals the distinct over all of them."""
    return actions.select(*(columns or ACTION_COLUMNS)).distinct()


def actions_in_order(actions: DataFrame, columns: list[str] | None = None, **derived: Column) -> DataFrame:
    """Exact repeated rows once, as `distinct_actions` gives them, but partitioned by
    game and sorted by action number, as windows over a game need them.

    Neighbours are copies if their 64-bit digests agree.  Columns in `derived` are
    made from single rows before these are moved, so that what they come from can stay behind."""
    columns = columns or ACTION_COLUMNS
    values = [F.col(c) for c in columns if c not in GAME_KEY]
    digest = F.xxhash64(*values, F.array(*[value.isNull() for value in values]))  # the hash alone passes over NULLs
    scores = [c for c in ("home_score", "away_score") if c in columns]
    in_order = Window.partitionBy(*GAME_KEY).orderBy("action_number", *scores, "_digest")
    marked = actions.select(*columns, *[made.alias(name) for name, made in derived.items()], digest.alias("_digest"))
    marked = marked.withColumn("_copy", F.col("_digest").eqNullSafe(F.lag("_digest").over(in_order)))
    return marked.where(~F.col("_copy")).drop("_copy", "_digest")


def game_sides(games: DataFrame) -> DataFrame:
    """One row per game with its two teams and its type code."""
    return games.select(
        *GAME_KEY, "home_team_id", "away_team_id", F.col("type").alias("type_game")
    ).distinct()


def with_score_deltas(df: DataFrame) -> DataFrame:
    """home_delta, away_delta: score minus the previous action's (0 before the
    first); margin: |home - away| of the previous action (NULL on the first)."""
    w = game_window()
    return (
        df.withColumn("home_delta", F.col("home_score") - F.lag("home_score", 1, 0).over(w))
        .withColumn("away_delta", F.col("away_score") - F.lag("away_score", 1, 0).over(w))
        .withColumn("margin", F.abs(F.lag(F.col("home_score") - F.col("away_score")).over(w)))
    )


def enrich(
    actions: DataFrame,
    games: DataFrame,
    playoff_weight: float = 2.0,
    garbage_margin: int = 20,
    clutch_margin: int = 5,
    clutch_seconds: float = 180.0,
) -> DataFrame:
    """Every distinct action of a known game with all derived columns.

    Adds: home_team_id, away_team_id, type_game, side, is_last, new_type,
    home_delta, away_delta, margin, game_type, game_phase, and the per-row
    possession counts home_count, away_count (NULL when unattributable).
    """
    is_last = is_last_free_throw(F.col("details"))
    ordered = actions_in_order(actions, is_last=is_last, new_type=possession_type(F.col("type"), is_last))
    df = with_score_deltas(ordered).join(game_sides(games), GAME_KEY, "inner")
    df = (
        df.withColumn("side", side_of(F.col("team_id"), F.col("home_team_id"), F.col("away_team_id")))
        .withColumn("game_type", game_type_weight(F.col("type_game"), playoff_weight))
        .withColumn(
            "game_phase",
            game_phase_weight(
                F.col("period"),
                F.col("remaining_period_time"),
                F.col("margin"),
                garbage_margin,
                clutch_margin,
                clutch_seconds,
            ),
        )
    )
    return df.withColumn("home_count", possession_count(F.col("side"), F.col("new_type"), "home")).withColumn(
        "away_count", possession_count(F.col("side"), F.col("new_type"), "away")
    )


def with_clock_drop(enriched: DataFrame) -> DataFrame:
    """seconds: the clock drop since the previous action of the same game and
    period, from 600 (300 in overtime) for a period's first action."""
    w = Window.partitionBy(*GAME_KEY, "period").orderBy("action_number")
    start = F.when(F.col("period") >= 5, F.lit(300.0)).otherwise(F.lit(600.0))
    previous = F.coalesce(F.lag("remaining_period_time").over(w), start)
    return enriched.withColumn("seconds", previous - F.col("remaining_period_time"))


# ----------------------------------------------------------------------------
# Queries over single steps of the enrichment.


def enrich_actions(actions: DataFrame, games: DataFrame, **weights) -> DataFrame:
    """The enrichment as a table: one row per distinct action of a known game."""
    return enrich(actions, games, **weights).select(
        *ACTION_KEY,
        "side",
        "new_type",
        "home_delta",
        "away_delta",
        "margin",
        "game_type",
        "game_phase",
    )


def action_sides(actions: DataFrame, games: DataFrame) -> DataFrame:
    """Which side acted on each action: home, away or NULL."""
    df = distinct_actions(actions, ACTION_KEY + ["team_id"]).join(game_sides(games), GAME_KEY, "inner")
    return df.select(
        *ACTION_KEY,
        "team_id",
        side_of(F.col("team_id"), F.col("home_team_id"), F.col("away_team_id")).alias("side"),
    )


def last_free_throw_tags(actions: DataFrame) -> DataFrame:
    """Free throws that end a possession get the FTA_PE / FTM_PE codes."""
    df = distinct_actions(actions, ACTION_KEY + ["type", "details"])
    is_last = is_last_free_throw(F.col("details"))
    return df.select(
        *ACTION_KEY,
        "type",
        "details",
        is_last.alias("is_last"),
        possession_type(F.col("type"), is_last).alias("new_type"),
    )


def score_deltas(actions: DataFrame) -> DataFrame:
    """Points of each side on each action from consecutive cumulative scores."""
    df = distinct_actions(actions, ACTION_KEY + ["home_score", "away_score"])
    w = game_window()
    return df.select(
        *ACTION_KEY,
        (F.col("home_score") - F.lag("home_score", 1, 0).over(w)).alias("home_delta"),
        (F.col("away_score") - F.lag("away_score", 1, 0).over(w)).alias("away_delta"),
    )


def pre_action_margins(actions: DataFrame) -> DataFrame:
    """Absolute score margin before each action."""
    df = distinct_actions(actions, ACTION_KEY + ["home_score", "away_score"])
    w = game_window()
    return df.select(
        *ACTION_KEY, F.abs(F.lag(F.col("home_score") - F.col("away_score")).over(w)).alias("margin")
    )


def game_type_weights(games: DataFrame, playoff_weight: float = 2.0) -> DataFrame:
    """Two for playoff games, one otherwise, NULL for an unknown type."""
    return games.select(*GAME_KEY, "type").distinct().select(
        *GAME_KEY, "type", game_type_weight(F.col("type"), playoff_weight).alias("game_type")
    )


def game_phase_weights(
    actions: DataFrame,
    games: DataFrame,
    garbage_margin: int = 20,
    clutch_margin: int = 5,
    clutch_seconds: float = 180.0,
) -> DataFrame:
    """Garbage time 0.5, clutch time and overtime 1.5, otherwise 1.0."""
    cols = ACTION_KEY + ["period", "remaining_period_time", "home_score", "away_score"]
    keys = games.select(*GAME_KEY).distinct()
    df = distinct_actions(actions, cols).join(keys, GAME_KEY, "inner")
    w = game_window()
    df = df.withColumn("margin", F.abs(F.lag(F.col("home_score") - F.col("away_score")).over(w)))
    return df.select(
        *ACTION_KEY,
        "period",
        "remaining_period_time",
        "margin",
        game_phase_weight(
            F.col("period"),
            F.col("remaining_period_time"),
            F.col("margin"),
            garbage_margin,
            clutch_margin,
            clutch_seconds,
        ).alias("game_phase"),
    )
