"""Edge cases of the action rules on one made-up playoff game, three a side."""

import math
import re

import pytest
from pyspark.sql import functions as F

from stintwise.models import ratings as R
from stintwise.operators.actions import enrich, enrich_actions
from stintwise.operators.design import net_model_split, two_sided_model_rows
from stintwise.operators.stints import context_stints, net_stints, side_observations
from stintwise.sources.league import read_league
from tests.conftest import data_dir
from tests.league_builder import GameLog, frames

# n, period, clock, side, type, details, home_score, away_score, home, away
GAME = [
    (1, 1, 600, None, "STOP", None, 0, 0, "ABC", "DEF"),
    (2, 1, 580, "home", "2FGM", None, 2, 0, "ABC", "DEF"),
    (3, 1, 560, "away", "3FGA", None, 2, 0, "ABC", "DEF"),
    (4, 1, 558, "away", "OREB", None, 2, 0, "ABC", "DEF"),
    (5, 1, 550, "away", "2FGM", None, 2, 2, "ABC", "DEF"),
    (6, 1, 550, "away", "FTM", "1/1", 2, 3, "ABC", "DEF"),
    (7, 1, 530, "home", "FTM", "1/2", 3, 3, "ABC", "DEF"),
    (8, 1, 530, "home", "FTA", "bonus:2/2", 3, 3, "ABC", "DEF"),
    (9, 1, 510, "away", "TOV", None, 3, 3, "ABC", "DEF"),
    (10, 1, 490, "home", "3FGM", None, 6, 3, "AGC", "DEJ"),
    (11, 4, 180, "home", "2FGM", None, 8, 3, "ABC", "DEF"),
    (12, 4, 160, "away", "FTM", "3/3", 8, 4, "ABC", "DEF"),
    (13, 4, 140, "home", "2FGM", None, 10, 4, "BAC", "DEF"),
    (14, 4, 120, "away", "TOV", None, 10, 4, "BAC", "DEF"),
]
# new_type, home_delta, away_delta, margin, game_phase
EXPECTED = [
    ("STOP", 0, 0, None, 1.0), ("2FGM", 2, 0, 0, 1.0), ("3FGA", 0, 0, 2, 1.0), ("OREB", 0, 0, 2, 1.0),
    ("2FGM", 0, 2, 2, 1.0), ("FTM", 0, 1, 0, 1.0), ("FTM", 1, 0, 1, 1.0), ("FTA_PE", 0, 0, 0, 1.0),
    ("TOV", 0, 0, 0, 1.0), ("3FGM", 3, 0, 0, 1.0), ("2FGM", 2, 0, 3, 1.5), ("FTM_PE", 0, 1, 5, 1.5),
    ("2FGM", 2, 0, 4, 1.5), ("TOV", 0, 0, 6, 1.0),
]


def game_log(season=2017, changes=None):
    g = GameLog(season=season)
    for n, period, clock, side, type_, details, hs, as_, home, away in GAME:
        team = None
        if changes and n in changes:
            team = changes[n]
        row = g.add(home, away, type_, side, details=details, clock=clock, period=period,
                    home_score=hs, away_score=as_)
        if changes and n in changes:
            row["team_id"] = team
    return g


def tables(spark, logs, game_type="PO"):
    actions = [r for g in logs for r in g.rows]
    return frames(spark, actions, [g.game_row(game_type) for g in logs])


def test_enriched_rows(spark):
    t = tables(spark, [game_log()])
    got = {r["action_number"]: r for r in enrich_actions(t["actions"], t["games"]).collect()}
    for (n, *_), (new_type, dh, da, margin, phase) in zip(GAME, EXPECTED):
        r = got[n]
        assert (r["new_type"], r["home_delta"], r["away_delta"], r["margin"], r["game_phase"]) == (
            new_type, dh, da, margin, phase), n
        assert r["game_type"] == 2.0


def _stints(df):
    return {("".join(x or "" for x in [r["h1"], r["h2"], r["h3"]]), "".join(x or "" for x in [r["a1"], r["a2"], r["a3"]])): r
            for r in df.collect()}


def test_net_stints(spark):
    t = tables(spark, [game_log()])
    s = _stints(net_stints(enrich(t["actions"], t["games"])))
    abc = s[("ABC", "DEF")]
    assert (abc["home_possessions"], abc["away_possessions"], abc["home_points"], abc["away_points"]) == (3, 3, 5, 4)
    assert math.isclose(abc["net_rating"], 33.333333, rel_tol=1e-6)
    agc = s[("AGC", "DEJ")]
    assert (agc["home_possessions"], agc["away_possessions"], agc["net_rating"]) == (1, 0, None)
    bac = s[("BAC", "DEF")]
    assert (bac["home_possessions"], bac["away_possessions"], bac["net_rating"]) == (1, 1, 200.0)
    rows, conflicts = net_model_split(net_stints(enrich(t["actions"], t["games"])))
    assert rows.count() == 1 and conflicts.count() == 0


def test_a_player_on_both_sides_keeps_a_stint_out_of_the_model(spark):
    log = GameLog()  # made up: A is listed for both teams in the first lineup
    for away in ("AEF", "DEF"):
        for side in ("home", "away") * 3:
            log.add("ABC", away, "2FGM", side, points=2)
    t = tables(spark, [log])
    rows, conflicts = net_model_split(net_stints(enrich(t["actions"], t["games"])))
    assert [(r["a1"], r["weight"]) for r in rows.collect()] == [("D", 3.0)]
    assert [(r["a1"], r["both_sides"], r["possessions"]) for r in conflicts.collect()] == [("A", ["A"], 3.0)]


def test_context_and_side_observations(spark):
    t = tables(spark, [game_log()])
    obs = side_observations(context_stints(enrich(t["actions"], t["games"])))
    got = sorted(
        ("".join(x or "" for x in [r["h1"], r["h2"], r["h3"]]), r["game_phase"], r["team"], r["possessions"],
         r["offrtg"], r["weight"])
        for r in obs.collect()
    )
    assert got == sorted([
        ("ABC", 1.0, "home", 2, 150.0, 4.0), ("ABC", 1.0, "away", 2, 150.0, 4.0),
        ("ABC", 1.5, "home", 1, 200.0, 3.0), ("ABC", 1.5, "away", 1, 100.0, 3.0),
        ("AGC", 1.0, "home", 1, 300.0, 2.0), ("BAC", 1.5, "home", 1, 200.0, 3.0),
        ("BAC", 1.0, "away", 1, 0.0, 2.0),
    ])


def test_unattributed_event_voids_the_stint(spark):
    t = tables(spark, [game_log(changes={9: None})])
    abc = _stints(net_stints(enrich(t["actions"], t["games"])))[("ABC", "DEF")]
    assert abc["home_possessions"] is None and abc["away_possessions"] is None
    assert abc["net_rating"] is None


def test_order_and_reused_game_ids(spark):
    a, b = game_log(2017), game_log(2018)
    rows = list(reversed(a.rows)) + b.rows + a.rows[:3]  # shuffled, repeated rows, same game id twice
    t = frames(spark, rows, [a.game_row("PO"), b.game_row("PO")])
    got = enrich_actions(t["actions"], t["games"]).collect()
    assert len(got) == 28
    for r in got:
        new_type, dh, da, margin, phase = EXPECTED[r["action_number"] - 1]
        assert (r["home_delta"], r["away_delta"], r["margin"]) == (dh, da, margin)


def test_actions_without_a_game_are_dropped(spark):
    g = game_log()
    t = frames(spark, g.rows, [])
    assert enrich_actions(t["actions"], t["games"]).count() == 0


def test_unknown_game_type_makes_weights_null_and_fit_fail(spark):
    t = tables(spark, [game_log()], game_type=None)
    obs = side_observations(context_stints(enrich(t["actions"], t["games"])))
    assert all(r["weight"] is None for r in obs.collect())
    with pytest.raises(ValueError):
        R.two_sided_rapm_ratings(spark, two_sided_model_rows(obs), 10.0)


@pytest.mark.parametrize(
    "period, clock, margin, phase",
    [(4, 300, 19, 1.0), (4, 300, 20, 0.5), (4, 181, 5, 1.0), (4, 180, 5, 1.5), (5, 100, 25, 1.5)],
)
def test_game_phase_thresholds(spark, period, clock, margin, phase):
    g = GameLog()
    g.add("ABC", "DEF", "STOP", None, clock=400, period=period, home_score=margin, away_score=0)
    g.add("ABC", "DEF", "TOV", "home", clock=clock, period=period, home_score=margin, away_score=0)
    t = frames(spark, g.rows, [g.game_row()])
    got = {r["action_number"]: r["game_phase"] for r in enrich_actions(t["actions"], t["games"]).collect()}
    assert got[2] == phase


def test_actions_are_shuffled_by_game_only(spark):
    from stintwise.operators.actions import ACTION_COLUMNS, actions_in_order, distinct_actions

    t = read_league(spark, data_dir("sf0.001"), ("actions", "games"))
    plan = net_stints(enrich(t["actions"], t["games"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*action_number", plan)
    # Rows repeated and changed for this test.
    some = t["actions"].where("action_number < 40")
    repeated = some.unionByName(some.withColumn("h1", F.lit(None).cast("string"))).unionByName(some)
    once = actions_in_order(repeated).select(ACTION_COLUMNS)
    assert once.count() == distinct_actions(repeated).count() == once.distinct().count()


def test_only_columns_in_use_are_shuffled(spark):
    from stintwise.operators.actions import actions_in_order

    t = read_league(spark, data_dir("sf0.001"), ("actions", "games"))
    plan = net_stints(enrich(t["actions"], t["games"]))._jdf.queryExecution().optimizedPlan().toString()
    moved = next(line for line in reversed(plan.splitlines()) if "AS _digest" in line).split("xxhash64(")[0]
    assert "h1#" in moved and not re.search("player_id#|remaining_period_time#|, details#", moved)
    # A row made up for this test whose player and team have changed places is no copy.
    one = t["actions"].where("player_id IS NOT NULL").limit(1).withColumn("team_id", F.lit(None).cast("string"))
    other = one.withColumn("team_id", F.col("player_id")).withColumn("player_id", F.lit(None).cast("string"))
    assert actions_in_order(one.unionByName(other).unionByName(one)).count() == 2
