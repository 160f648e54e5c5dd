"""The five available players of each team who should play best together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse
from stintwise.models.ratings import DEFAULT_PENALTY
from stintwise.operators.lineups import on_court_sums, player_sides, roll_up
from stintwise.plans.reports import LeagueRun, unit_sides

SAME = 1e-11  #: Values closer than this are a tie.


def available_players(run: LeagueRun, lam: float = DEFAULT_PENALTY, min_minutes: float = 100.0) -> DataFrame:
    """team_id, season_id, player_id and RAPM of each team's latest roster, without players
    who have no rating or few minutes.  A traded player is available to every team listed."""
    latest = run.rosters.groupBy("team_id").agg(F.max("season_id").alias("season_id"))
    current = run.rosters.select("team_id", "season_id", "player_id").distinct().join(latest, ["team_id", "season_id"])
    minutes = on_court_sums(player_sides(roll_up(run.facts, []), []), ["player_id"]).where(F.col("MIN") >= min_minutes)
    return current.join(run.rapm(lam).where("RAPM IS NOT NULL"), "player_id").join(minutes, "player_id", "left_semi")


def pair_fits(sides: DataFrame, prior: float = 1000.0) -> DataFrame:
    """one, other (one < other) and fit: how much better than expected two players' sides did
    while both were on court, shrunk as if `prior` possessions had gone as expected."""
    spread = sides.select("unit", "weight", (F.col("weight") * (F.col("label") - F.col("expected"))).alias("gain"))
    firsts = spread.select("unit", "weight", "gain", F.explode("unit").alias("one"))
    pairs = firsts.select("weight", "gain", "one", F.explode("unit").alias("other")).where("one < other")
    return pairs.groupBy("one", "other").agg((F.sum("gain") / (F.sum("weight") + prior)).alias("fit"))


def best_unit(ratings: np.ndarray, fits: np.ndarray, size: int = 5) -> tuple[tuple[int, ...], float]:
    """The `size` places whose ratings plus mean pair fit are highest, and that value.

    `fits` is symmetric.  Branch and bound: a partial unit is given up when the best ratings
    left and the best fit of any pair could not lift it over the best unit so far.  On a
    tie the unit that comes first in order of places wins."""
    count, pairs = len(ratings), size * (size - 1) // 2
    top_fit = fits[np.triu_indices(count, 1)].max()
    left = [np.concatenate([[0.0], np.cumsum(np.sort(ratings[place:])[::-1][:size])]) for place in range(count + 1)]

    def value(unit) -> float:
        return float(ratings[list(unit)].sum() + fits[np.ix_(unit, unit)].sum() / 2 / pairs)

    # A good unit to start from; a little less than its value, so that it or an equal one is still found.
    best: tuple[int, ...] = ()
    highest = value(np.argsort(-ratings, kind="stable")[:size]) - 2 * SAME

    def extend(unit: tuple[int, ...], rating: float, fit: float) -> None:
        nonlocal best, highest
        missing = size - len(unit)
        if not missing:
            if (found := value(unit)) > highest + SAME:
                best, highest = unit, found
            return
        unknown = pairs - len(unit) * (len(unit) - 1) // 2
        for place in range(unit[-1] + 1 if unit else 0, count - missing + 1):
            if rating + left[place][missing] + (fit + unknown * top_fit) / pairs <= highest:
                return  # later places leave no better ratings
            extend((*unit, place), rating + ratings[place], fit + fits[place, list(unit)].sum())

    extend((), 0.0, 0.0)
    return best, highest


def best_roster_units(run: LeagueRun, lam: float = DEFAULT_PENALTY, min_minutes: float = 100.0, prior: float = 1000.0) -> DataFrame:
    """One row per team with five available players or more: the five who should play best
    together, how well, and how much they have played together.

    What to expect of a unit is the sum of its players' ratings and the mean of its ten
    pair fits.  Every team is searched in a task of its own, which holds one roster."""
    players = reuse(available_players(run, lam, min_minutes))
    sides = reuse(unit_sides(run, lam))
    known = players.select("team_id", "player_id")
    ones, others = (known.withColumnRenamed("player_id", name) for name in ("one", "other"))
    fits = pair_fits(sides, prior).join(ones, "one").join(others, ["team_id", "other"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for teams in batches:
            for team in teams.itertuples():
                roster = sorted(team.players, key=lambda player: player["player_id"])
                place = {player["player_id"]: at for at, player in enumerate(roster)}
                table = np.zeros((len(roster), len(roster)))
                for pair in team.fits if team.fits is not None else ():
                    one, other = place[pair["one"]], place[pair["other"]]
                    table[one, other] = table[other, one] = pair["fit"]
                unit, expected = best_unit(np.array([player["RAPM"] for player in roster]), table)
                names = [roster[at]["player_id"] for at in unit]
                yield pd.DataFrame({"team_id": [team.team_id], "season_id": [team.season_id], "available": [len(roster)], "unit": [names], "expected": [expected]})

    rosters = players.groupBy("team_id", "season_id").agg(F.collect_list(F.struct("player_id", "RAPM")).alias("players")).where(F.size("players") >= 5)
    together = fits.groupBy("team_id").agg(F.collect_list(F.struct("one", "other", "fit")).alias("fits"))
    teams = rosters.join(together, "team_id", "left").repartition("team_id")
    found = teams.mapInPandas(search, "team_id string, season_id int, available long, unit array<string>, expected double")
    played = sides.groupBy("unit").agg(F.sum("weight").alias("possessions"))
    possessions = F.coalesce("possessions", F.lit(0.0)).alias("possessions")
    return found.join(played, "unit", "left").select("team_id", "season_id", "available", "unit", "expected", possessions)
