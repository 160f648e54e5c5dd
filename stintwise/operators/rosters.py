"""Roster lookups: each player's latest season rows and display label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.columns import player_label

ROSTER_COLUMNS = ["player_id", "season_id", "team_id", "name", "surname", "picture_url"]


def latest_rosters(rosters: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Per player the distinct roster rows of the highest season_id.

    With keep_ties a player traded in that season keeps one row per team;
    otherwise only the row with the smallest team_id.  The per-player window is
    bounded by one player's roster history; Spark plans the rank filter as a
    group limit before the window."""
    rows = rosters.select(*ROSTER_COLUMNS).distinct()
    by_player = Window.partitionBy("player_id")
    if keep_ties:
        ranked = rows.withColumn("_r", F.rank().over(by_player.orderBy(F.col("season_id").desc())))
    else:
        ranked = rows.withColumn(
            "_r", F.row_number().over(by_player.orderBy(F.col("season_id").desc(), F.col("team_id").asc()))
        )
    return ranked.where(F.col("_r") == 1).drop("_r")


def player_directory(rosters: DataFrame) -> DataFrame:
    """Display label 'N. Surname' and picture per player from the latest season."""
    latest = latest_rosters(rosters, keep_ties=False)
    return latest.select(
        "player_id",
        "season_id",
        "team_id",
        player_label(F.col("name"), F.col("surname")).alias("player"),
        "picture_url",
    )
