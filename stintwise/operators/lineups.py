"""Lineup totals: the compact fact table most player and team jobs start from.

One aggregation over the enriched actions groups them by a few dimensions and
the ten slots, keeping sums and non-NULL counts of every additive quantity.
Roll-ups of this table give net stints, context stints and on-court totals
without touching the actions again, and the NULL rules survive the roll-up:
a strict total is the sum when every input was non-NULL.  Exploding lineups
to players after this pre-aggregation multiplies stints, not actions, by ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.columns import away_players, home_players, net_per_100
from stintwise.sources.schemas import GAME_KEY, SLOTS

ADDITIVE = ["home_count", "away_count", "home_delta", "away_delta"]


def lineup_facts(enriched: DataFrame, by: list[str]) -> DataFrame:
    """Per dimension values and ordered slots: rows, seconds (when present),
    and for each additive column its NULL-skipping sum and non-NULL count."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if "seconds" in enriched.columns:
        aggs.append(F.sum("seconds").alias("seconds"))
    for c in ADDITIVE:
        aggs += [F.sum(c).alias(c), F.count(c).alias("n_" + c)]
    return enriched.groupBy(*by, *SLOTS).agg(*aggs)


def roll_up(facts: DataFrame, by: list[str], slots: bool = True) -> DataFrame:
    """Aggregate facts further, to fewer dimensions (keeping the slots)."""
    aggs = [F.sum("rows").alias("rows")]
    if "seconds" in facts.columns:
        aggs.append(F.sum("seconds").alias("seconds"))
    for c in ADDITIVE:
        aggs += [F.sum(c).alias(c), F.sum("n_" + c).alias("n_" + c)]
    keys = by + (SLOTS if slots else [])
    return facts.groupBy(*keys).agg(*aggs)


def strict(c: str) -> Column:
    """The total of c if no input was NULL, else NULL."""
    return F.when(F.col("n_" + c) == F.col("rows"), F.col(c))


def player_sides(facts: DataFrame, by: list[str], team_columns: bool = False) -> DataFrame:
    """One row per lineup-facts row and on-court player, from that player's side.

    Columns: by..., player_id, side, rows, seconds, own_count, other_count,
    points_for, points_against (NULL-skipping totals).  With team_columns the
    side's team is added as team_id (needs home_team_id / away_team_id in by).
    A player listed twice on one side counts once.
    """
    def side(name, players, own, other, team):
        fields = [
            F.lit(name).alias("side"),
            players.alias("players"),
            F.col(own + "_count").alias("own_count"),
            F.col(other + "_count").alias("other_count"),
            F.col(own + "_delta").alias("points_for"),
            F.col(other + "_delta").alias("points_against"),
        ]
        if team_columns:
            fields.append(F.col(team).alias("team_id"))
        return F.struct(*fields)

    extra = ["seconds"] if "seconds" in facts.columns else []
    both = F.array(
        side("home", home_players(), "home", "away", "home_team_id"),
        side("away", away_players(), "away", "home", "away_team_id"),
    )
    sides = facts.select(*by, "rows", *extra, F.inline(both))
    cols = [c for c in sides.columns if c != "players"]
    return sides.select(*cols, F.explode("players").alias("player_id"))


def on_court_sums(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the per-player side rows over keys and add MIN, POSS, PM, NETRTG_tm_on."""
    aggs = [
        F.sum("rows").alias("actions"),
        F.sum("own_count").alias("own_possessions"),
        F.sum("other_count").alias("other_possessions"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    ]
    if "seconds" in sides.columns:
        aggs.append(F.sum("seconds").alias("seconds"))
    out = sides.groupBy(*keys).agg(*aggs)
    out = out.withColumn(
        "POSS", (F.col("own_possessions") + F.col("other_possessions")) / F.lit(2.0)
    ).withColumn("PM", F.col("points_for") - F.col("points_against")).withColumn(
        "NETRTG_tm_on",
        net_per_100(
            F.col("points_for"), F.col("own_possessions"), F.col("points_against"), F.col("other_possessions")
        ),
    )
    if "seconds" in sides.columns:
        out = out.withColumn("MIN", F.col("seconds") / F.lit(60.0))
    return out


GAME_DIMENSIONS = GAME_KEY + ["home_team_id", "away_team_id", "game_type", "game_phase"]
