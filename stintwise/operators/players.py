"""Per-player statistics: records from boxscores, on-court totals from the
actions, on-off impact and the combined profile.

On-court totals use all distinct actions of known games, not only the model's
qualified stints, and their sums skip NULLs.  A player is on court in a row
when listed in one of its ten slots (twice on one side counts once), on the
side of that slot.  MIN credits each row's clock drop to its lineup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.columns import net_per_100
from stintwise.operators.actions import with_clock_drop
from stintwise.operators.lineups import (
    ADDITIVE,
    lineup_facts,
    on_court_sums,
    player_sides,
)
from stintwise.sources.schemas import GAME_KEY


def player_records(boxscores: DataFrame) -> DataFrame:
    """GAMES, W and L per player from distinct boxscore rows.

    A tie counts in GAMES only.  De-duplication and counting are both hash
    aggregates with map-side combining, so a hot player never meets one task
    with raw rows."""
    games = boxscores.select(*GAME_KEY, "player_id", "team_score", "opponent_score").distinct()
    return games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("GAMES"),
        F.count_if(F.col("team_score") > F.col("opponent_score")).alias("W"),
        F.count_if(F.col("team_score") < F.col("opponent_score")).alias("L"),
    )


def player_season_records(boxscores: DataFrame) -> DataFrame:
    """Games, wins, losses, starts, points and seconds per player, team and season."""
    rows = boxscores.distinct()
    out = rows.groupBy("season_id", "team_id", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("team_score") > F.col("opponent_score")).alias("W"),
        F.count_if(F.col("team_score") < F.col("opponent_score")).alias("L"),
        F.count_if(F.col("starter")).alias("starts"),
        F.sum("points").alias("points"),
        F.sum("seconds_played").alias("seconds"),
    )
    return out.withColumn("RECORD", F.try_divide(F.col("W").cast("double"), F.col("games").cast("double")))


def _player_sums(enriched: DataFrame, by: list[str], keys: list[str], team_columns: bool = False) -> DataFrame:
    facts = lineup_facts(with_clock_drop(enriched), by)
    return on_court_sums(player_sides(facts, by, team_columns), keys)


def on_court_totals(enriched: DataFrame) -> DataFrame:
    """MIN, POSS and PM per player over every row the player was on court."""
    return _player_sums(enriched, [], ["player_id"]).select("player_id", "MIN", "POSS", "PM")


def on_court_net_ratings(enriched: DataFrame) -> DataFrame:
    """The team's net points per 100 possessions with the player on court."""
    return _player_sums(enriched, [], ["player_id"]).select(
        "player_id", "points_for", "points_against", "own_possessions", "other_possessions", "NETRTG_tm_on"
    )


def player_game_minutes(enriched: DataFrame) -> DataFrame:
    """Seconds on court and points for and against per player and game."""
    sides = player_sides(lineup_facts(with_clock_drop(enriched), GAME_KEY), GAME_KEY)
    return sides.groupBy(*GAME_KEY, "player_id").agg(
        F.min("side").alias("side"),
        F.sum("seconds").alias("seconds"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    )


def player_season_on_court(enriched: DataFrame) -> DataFrame:
    """MIN, POSS, PM and on-court net rating per player, team and season."""
    by = ["season_id", "home_team_id", "away_team_id"]
    sums = _player_sums(enriched, by, ["season_id", "team_id", "player_id"], team_columns=True)
    return sums.select("season_id", "team_id", "player_id", "MIN", "POSS", "PM", "NETRTG_tm_on")


def clutch_player_totals(enriched: DataFrame) -> DataFrame:
    """MIN, POSS and PM per player in clutch time and overtime only.  The clock
    drop of a row is measured over the unrestricted sequence of the game."""
    timed = with_clock_drop(enriched).where(F.col("game_phase") == 1.5)
    sums = on_court_sums(player_sides(lineup_facts(timed, []), []), ["player_id"])
    return sums.select("player_id", "MIN", "POSS", "PM")


def team_game_sides(game_facts: DataFrame) -> DataFrame:
    """Per game and side: own and other possessions and points, NULLs skipped.
    Takes lineup facts that include the game key."""
    per_game = game_facts.groupBy(*GAME_KEY).agg(*[F.sum(c).alias(c) for c in ADDITIVE])
    both = F.array(
        F.struct(
            F.lit("home").alias("side"),
            F.col("home_count").alias("team_own"),
            F.col("away_count").alias("team_other"),
            F.col("home_delta").alias("team_for"),
            F.col("away_delta").alias("team_against"),
        ),
        F.struct(
            F.lit("away").alias("side"),
            F.col("away_count").alias("team_own"),
            F.col("home_count").alias("team_other"),
            F.col("away_delta").alias("team_for"),
            F.col("home_delta").alias("team_against"),
        ),
    )
    return per_game.select(*GAME_KEY, F.inline(both))


def impact_from_facts(game_facts: DataFrame) -> DataFrame:
    """On-off impact from lineup facts keyed by game (see on_off_impact)."""
    on = on_court_sums(player_sides(game_facts, GAME_KEY), GAME_KEY + ["side", "player_id"])
    joined = on.join(team_game_sides(game_facts), GAME_KEY + ["side"], "inner")
    off = joined.select(
        "player_id",
        "own_possessions",
        "other_possessions",
        "points_for",
        "points_against",
        (F.col("team_own") - F.col("own_possessions")).alias("off_own"),
        (F.col("team_other") - F.col("other_possessions")).alias("off_other"),
        (F.col("team_for") - F.col("points_for")).alias("off_for"),
        (F.col("team_against") - F.col("points_against")).alias("off_against"),
    )
    per_player = off.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("own_possessions").alias("on_own"),
        F.sum("other_possessions").alias("on_other"),
        F.sum("points_for").alias("on_for"),
        F.sum("points_against").alias("on_against"),
        F.sum("off_own").alias("off_own"),
        F.sum("off_other").alias("off_other"),
        F.sum("off_for").alias("off_for"),
        F.sum("off_against").alias("off_against"),
    )
    on_rating = net_per_100(F.col("on_for"), F.col("on_own"), F.col("on_against"), F.col("on_other"))
    off_rating = net_per_100(F.col("off_for"), F.col("off_own"), F.col("off_against"), F.col("off_other"))
    return per_player.select(
        "player_id",
        "games",
        ((F.col("on_own") + F.col("on_other")) / F.lit(2.0)).alias("on_possessions"),
        ((F.col("off_own") + F.col("off_other")) / F.lit(2.0)).alias("off_possessions"),
        on_rating.alias("NETRTG_on"),
        off_rating.alias("NETRTG_off"),
        (on_rating - off_rating).alias("IMPACT"),
    )


def on_off_impact(enriched: DataFrame) -> DataFrame:
    """On-court net rating minus the team's net rating with the player off.

    Off-court totals are the team's totals minus the player's on-court totals,
    per game, over the games the player appeared in; IMPACT is NULL when the
    player was never off court (or a rating has a zero count).
    """
    return impact_from_facts(lineup_facts(enriched, GAME_KEY))


def profile_from_facts(facts: DataFrame, boxscores: DataFrame) -> DataFrame:
    """player_profile from lineup facts that carry seconds (any dimensions)."""
    on = on_court_sums(player_sides(facts, []), ["player_id"])
    prof = on.join(player_records(boxscores), "player_id", "inner")
    games = F.col("GAMES").cast("double")
    return prof.select(
        "player_id",
        "GAMES",
        "W",
        "L",
        F.try_divide(F.col("W").cast("double"), games).alias("RECORD"),
        "MIN",
        F.try_divide(F.col("MIN"), games).alias("MPG"),
        "POSS",
        "PM",
        "NETRTG_tm_on",
    )


def player_profile(enriched: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Games, wins, losses, record, minutes, possessions, plus-minus and
    on-court net rating for players present in both actions and boxscores."""
    return profile_from_facts(lineup_facts(with_clock_drop(enriched), []), boxscores)


def qualified_player_rates(profile: DataFrame, min_minutes: float = 1000.0) -> DataFrame:
    """Record, minutes per game and plus-minus per game above a minutes threshold."""
    games = F.col("GAMES").cast("double")
    return profile.where(F.col("MIN") >= min_minutes).select(
        "player_id",
        "GAMES",
        "MIN",
        F.try_divide(F.col("W").cast("double"), games).alias("RECORD"),
        F.try_divide(F.col("MIN"), games).alias("MPG"),
        F.try_divide(F.col("PM").cast("double"), games).alias("PM_PER_GAME"),
    )
