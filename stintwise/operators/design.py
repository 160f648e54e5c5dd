"""Model designs: observations as sparse rows, in long form and as a wide table.

Players are kept in rows, never as columns, except in the wide export.  A row
of the net design holds at most ten non-zero indicators, so the sparse form is
what the models aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.columns import away_players, home_players
from stintwise.operators.stints import CONTEXT, qualified_net_stints
from stintwise.sources.schemas import SLOTS

def _signed(players, value: float, side: str | None = None):
    if side is None:
        return F.transform(
            players, lambda p: F.struct(p.alias("player_id"), F.lit(value).alias("value"))
        )
    return F.transform(
        players,
        lambda p: F.struct(
            F.lit(side).alias("side"), p.alias("player_id"), F.lit(value).alias("value")
        ),
    )


def _with_sides(df: DataFrame) -> DataFrame:
    return df.withColumn("_home", home_players()).withColumn("_away", away_players())


def net_model_split(stints: DataFrame, min_possessions: float = 2.0, by: list[str] | None = None):
    """(rows, conflicts): the net model's sparse rows, and the qualified stints
    left out because one player is listed on both sides.  Columns in `by` are kept."""
    by = by or []
    q = _with_sides(qualified_net_stints(stints, min_possessions))
    both = F.arrays_overlap(F.col("_home"), F.col("_away"))
    players = F.array_sort(F.concat(_signed(F.col("_home"), 1.0), _signed(F.col("_away"), -1.0)))
    rows = q.where(~both).select(
        *by,
        *SLOTS,
        players.alias("players"),
        F.col("net_rating").alias("label"),
        F.col("possessions").cast("double").alias("weight"),
    )
    conflicts = q.where(both).select(
        *by,
        *SLOTS,
        F.array_intersect(F.col("_home"), F.col("_away")).alias("both_sides"),
        "possessions",
        "net_rating",
    )
    return rows, conflicts


def net_model_rows(stints: DataFrame, min_possessions: float = 2.0, by: list[str] | None = None) -> DataFrame:
    """Signed players, label and weight per qualified stint."""
    return net_model_split(stints, min_possessions, by)[0]


def add_player_effects(rows: DataFrame, ratings: DataFrame, names: list[str]) -> DataFrame:
    """The slots, label and weight of net model rows, with the signed sum of each
    rating column over the row's players; players without a rating add 0."""
    effects = [F.coalesce(F.sum(F.col("value") * F.col(name)), F.lit(0.0)).alias(name) for name in names]
    players = rows.select(*SLOTS, "label", "weight", F.inline_outer("players"))
    return players.join(ratings, "player_id", "left").groupBy(*SLOTS, "label", "weight").agg(*effects)


def two_sided_model_rows(observations: DataFrame) -> DataFrame:
    """Attacking players as offense features (+1), defenders as defense (-1)."""
    df = _with_sides(observations)
    is_home = F.col("team") == "home"
    attack = F.when(is_home, F.col("_home")).otherwise(F.col("_away"))
    defend = F.when(is_home, F.col("_away")).otherwise(F.col("_home"))
    ordered = F.array_sort(F.concat(_signed(attack, 1.0, "offense"), _signed(defend, -1.0, "defense")))
    features = F.transform(
        ordered,
        lambda f: F.struct(
            f["player_id"].alias("player_id"), f["side"].alias("side"), f["value"].alias("value")
        ),
    )
    return df.select(
        *CONTEXT,
        *SLOTS,
        "team",
        features.alias("features"),
        F.col("offrtg").alias("label"),
        F.col("weight").cast("double").alias("weight"),
    )


def net_design_long(rows: DataFrame) -> DataFrame:
    """One signed indicator per qualified stint and on-court player."""
    return rows.select(*SLOTS, F.inline("players"), "label", "weight")


def two_sided_design_long(rows: DataFrame) -> DataFrame:
    """One offense or defense indicator per observation and player."""
    return rows.select(*CONTEXT, *SLOTS, "team", F.inline("features"), "label", "weight").select(
        *CONTEXT, *SLOTS, "team", "player_id", "side", "value", "label", "weight"
    )


def design_matrix_wide(rows: DataFrame, players: list[str] | None = None) -> DataFrame:
    """The net design as one column per player, 0 when off court.

    Each model row already holds its signed players, so every player column is
    a map lookup on the row: no aggregation and no shuffle.  The player list
    (sized by the number of players, not by rows) is taken from the data unless
    given.  Column names are player ids.
    """
    if players is None:
        players = [
            r[0]
            for r in rows.select(F.explode("players.player_id").alias("p")).distinct().orderBy("p").collect()
        ]
    lookup = F.map_from_entries(F.col("players"))
    return rows.select(
        *SLOTS,
        "label",
        "weight",
        *[F.coalesce(F.element_at(lookup, F.lit(p)), F.lit(0.0)).alias(p) for p in players],
    )
