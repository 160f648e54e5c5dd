"""Ratings by month, roster units, box ratings and the validation curve against fits built anew."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.models import ratings
from stintwise.models.linalg import SymmetricSparse
from stintwise.models.ridge import lambda_grid
from stintwise.operators.actions import enrich
from stintwise.operators.players import on_court_totals, player_season_on_court
from stintwise.plans import reports
from stintwise.plans.rating_history import rating_history
from stintwise.plans.roster_units import best_roster_units, best_unit
from stintwise.sources.league import read_league
from tests.conftest import data_dir
from tests.test_models import closed_form_ridge, dense
from tests.test_reliability import LAMBDA, model_rows, ridge


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(spark, request):
    tables = read_league(spark, data_dir(request.param))
    return tables, reports.prepare(spark, tables)


def test_compact_matrix_multiplies_like_the_dense_one():
    rng = np.random.default_rng(1)
    full = rng.normal(size=(7, 7))
    full = full + full.T
    i, j = np.triu_indices(7)
    some = rng.random(len(i)) < 0.6
    full[i[~some], j[~some]] = full[j[~some], i[~some]] = 0
    matrix = SymmetricSparse(i[some], j[some], full[i[some], j[some]], 7)
    matrix.block = 4
    assert matrix.rows.dtype == np.int32 and np.allclose(matrix.dense(), full)
    x = rng.normal(size=(3, 7))
    assert np.allclose(matrix.matvec(x), x @ full)
    group = np.array([0, 1, 1, 2, 0, 2, 2])
    member = np.eye(3)[group]
    assert np.allclose(matrix.merged(group, 3), member.T @ full @ member)
    twice = matrix.with_values(2 * matrix.values)
    assert np.shares_memory(twice.rows, matrix.rows) and np.allclose(twice.dense(), 2 * full)


def test_validation_curve_equals_a_dense_computation(spark, league):
    _, run = league
    curve = ratings.generalised_validation_curve(spark, run.net_rows(), count=6, moments=run.net_moments()).toPandas()
    _, X, y, w, _ = dense(run.net_rows())
    share = w / w.sum()
    C = (X - share @ X).T * share @ (X - share @ X)
    varies = np.diag(C) > 1e-12
    C = C[np.ix_(varies, varies)]
    deviation = np.sqrt(share @ (y - share @ y) ** 2)
    assert np.allclose(curve["lambda"], lambda_grid(run.net_moments(), 6))
    for row in curve.itertuples():
        penalty = curve["lambda"][row.Index]
        edf = np.trace(C @ np.linalg.inv(C + penalty / deviation * np.diag(np.diag(C))))
        coefficients, intercept = closed_form_ridge(X, y, w, penalty)[:2]
        mse = share @ (y - intercept - X @ coefficients) ** 2
        assert np.allclose([row.edf, row.mse, row.gcv], [edf, mse, mse / (1 - edf / len(y)) ** 2], rtol=1e-6)
    assert curve["chosen"].tolist() == (curve["gcv"] == curve["gcv"].min()).tolist()


def test_history_equals_fits_to_the_games_so_far(league):
    tables, run = league
    history = defaultdict(dict)
    for row in rating_history(run, tables["games"]).collect():
        history[row.month][row.player_id] = (row.RAPM, row.possessions)
    months = sorted(history)
    for month in {months[0], months[len(months) // 2], months[-1]}:
        so_far = tables["games"].where(F.col("tipoff") < F.add_months(F.lit(month), 1))
        rows = model_rows(tables, so_far)
        want = ridge(rows)
        listed = rows.select(F.explode("players.player_id").alias("p"), "weight").groupBy("p").agg(F.sum("weight")).collect()
        assert history[month].keys() == want.keys()
        assert np.allclose([history[month][p][0] for p in want], list(want.values()), atol=1e-6)
        assert np.allclose([history[month][p][1] for p, _ in listed], [weight for _, weight in listed])


def test_months_are_fitted_without_a_shuffle_of_their_own(league):
    tables, run = league
    plan = rating_history(run, tables["games"])._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


@pytest.mark.parametrize("seed", range(12))
def test_search_finds_the_best_of_all_units(seed):
    rng = np.random.default_rng(seed)
    count = int(rng.integers(5, 12))
    values = rng.normal(size=count) if seed % 3 else rng.integers(0, 2, count).astype(float)  # also many ties
    fits = np.triu(rng.normal(size=(count, count)) * (seed % 3 > 0) * 5, 1)
    fits = fits + fits.T
    units = {unit: values[list(unit)].sum() + np.mean([fits[pair] for pair in itertools.combinations(unit, 2)]) for unit in itertools.combinations(range(count), 5)}
    highest = max(units.values())
    unit, value = best_unit(values, fits)
    assert np.isclose(value, highest) and unit == min(u for u, v in units.items() if v > highest - 1e-9)


def test_roster_units_follow_from_ratings_and_pair_fits(league):
    tables, run = league
    rows = run.net_rows().collect()
    players, X, y, w, _ = dense(run.net_rows())
    coefficients, intercept = closed_form_ridge(X, y, w, LAMBDA)[:2]
    rapm = dict(zip(players, coefficients))
    gain, weight = defaultdict(float), defaultdict(float)
    for row in rows:
        predicted = intercept + sum(p.value * rapm[p.player_id] for p in row.players)
        for side in (1, -1):
            for pair in itertools.combinations(sorted(p.player_id for p in row.players if p.value == side), 2):
                gain[pair] += side * row.weight * (row.label - predicted)
                weight[pair] += row.weight
    minutes = {r.player_id: r.MIN for r in on_court_totals(enrich(tables["actions"], tables["games"])).collect()}
    least = 2.0  # low enough for the small test tables
    rosters = defaultdict(lambda: defaultdict(set))
    for row in tables["rosters"].collect():
        rosters[row.team_id][row.season_id].add(row.player_id)
    want = {}
    for team, seasons in rosters.items():
        known = sorted(p for p in seasons[max(seasons)] if p in rapm and (minutes.get(p) or 0) >= least)
        if len(known) >= 5:
            units = {
                unit: sum(rapm[p] for p in unit) + np.mean([gain[pair] / (weight[pair] + 1000) for pair in itertools.combinations(unit, 2)])
                for unit in itertools.combinations(known, 5)
            }
            want[team] = (max(seasons), len(known), max(units.values()), units)
    got = best_roster_units(run, LAMBDA, least).collect()
    assert {row.team_id for row in got} == want.keys() and want
    for row in got:
        season, available, highest, units = want[row.team_id]
        assert (row.season_id, row.available) == (season, available)
        assert np.isclose(row.expected, highest, atol=1e-6) and np.isclose(units[tuple(row.unit)], highest, atol=1e-6)
