"""The three-a-side worked example: stints, player totals and ridge values."""

import math

import pytest

from stintwise.models import ratings as R
from stintwise.operators.actions import enrich
from stintwise.operators.design import net_model_rows
from stintwise.operators.players import on_court_net_ratings, on_court_totals, on_off_impact
from stintwise.operators.stints import net_stints
from tests.league_builder import frames, worked_example_log


@pytest.fixture(scope="module")
def example(spark):
    g = worked_example_log()
    t = frames(spark, g.rows, [g.game_row()])
    return t, enrich(t["actions"], t["games"])


def test_stints(example):
    _, e = example
    got = {
        (r["h1"], r["h2"], r["h3"], r["a1"], r["a2"], r["a3"]): (r["possessions"], r["net_rating"])
        for r in net_stints(e).collect()
    }
    assert got == {
        ("A", "B", "C", "D", "E", "F"): (5.0, 40.0),
        ("A", "G", "C", "D", "E", "J"): (10.0, -30.0),
        ("A", "B", "C", "D", "E", "J"): (10.0, 60.0),
    }


def test_player_totals(example):
    _, e = example
    totals = {r["player_id"]: r for r in on_court_totals(e).collect()}
    ratings = {r["player_id"]: r["NETRTG_tm_on"] for r in on_court_net_ratings(e).collect()}
    expected = {
        "A": (5, 25, 20.0), "B": (8, 15, 53.333333), "C": (5, 25, 20.0), "G": (-3, 10, -30.0),
        "D": (-5, 25, -20.0), "E": (-5, 25, -20.0), "F": (-2, 5, -40.0), "J": (-3, 20, -15.0),
    }
    for player, (pm, poss, net) in expected.items():
        assert totals[player]["PM"] == pm
        assert totals[player]["POSS"] == poss
        assert math.isclose(ratings[player], net, rel_tol=1e-6)
    # each stint lasts 50, 100 and 100 seconds of the clock
    assert math.isclose(totals["A"]["MIN"], 250 / 60)


def test_impact_compares_with_the_team_without_the_player(example):
    _, e = example
    got = {r["player_id"]: (r["on_possessions"], r["off_possessions"], r["IMPACT"]) for r in on_off_impact(e).collect()}
    # B misses the stint that H loses 0-3 and plays the two it wins 2-0 and 6-0.
    expected = {"B": (15, 10, 160 / 3 + 30), "G": (10, 15, -30 - 160 / 3), "F": (5, 20, -25.0), "J": (20, 5, 25.0)}
    for player, values in expected.items():
        assert got[player] == pytest.approx(values)
    assert all(got[player] == (25, 0, None) for player in "ACDE")


@pytest.mark.parametrize(
    "lam, intercept, b, f",
    [(10.0, 8.429213, 39.048455, 6.268494), (100.0, 17.125464, 18.674534, -1.433951)],
)
def test_ridge_values(spark, example, lam, intercept, b, f):
    _, e = example
    rows = net_model_rows(net_stints(e))
    from stintwise.models.moments import collect_moments, net_features
    from stintwise.models.ridge import ridge_path

    path = ridge_path(collect_moments(net_features(rows)), [lam])
    assert math.isclose(path.intercepts[0], intercept, rel_tol=1e-6)
    coef = dict(zip(path.names, path.coefficients[0]))
    assert math.isclose(coef["B"], b, rel_tol=1e-6)
    assert math.isclose(coef["G"], -b, rel_tol=1e-6)
    assert math.isclose(coef["F"], f, rel_tol=1e-6)
    assert math.isclose(coef["J"], -f, rel_tol=1e-6)
    for constant in "ACDE":
        assert coef[constant] == 0.0
    table = {r["player_id"]: r["RAPM"] for r in R.net_rapm_ratings(spark, rows, lam).collect()}
    assert math.isclose(table["B"], b, rel_tol=1e-6)
