"""Forecasts, uncertainty, priors and roles against fits built anew from scratch."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.models.moments import collect_moments, net_features
from stintwise.models.least_squares import smallest_least_squares
from stintwise.operators.actions import enrich
from stintwise.operators.design import net_model_rows
from stintwise.operators.players import on_court_totals
from stintwise.operators.stints import net_stints
from stintwise.plans import reliability, reports
from stintwise.sources.league import read_league
from tests.conftest import data_dir
from tests.test_models import closed_form_ridge, dense

LAMBDA = 243.7


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(spark, request):
    tables = read_league(spark, data_dir(request.param))
    return tables, reports.prepare(spark, tables)


def model_rows(tables, games):
    return net_model_rows(net_stints(enrich(tables["actions"], games)))


def ridge(rows):
    players, X, y, w, _ = dense(rows)
    return dict(zip(players, closed_form_ridge(X, y, w, LAMBDA)[0]))


def test_uncertainty_equals_refits_without_each_group(league):
    tables, run = league
    groups = 3
    got = {r["player_id"]: r for r in reliability.rapm_uncertainty(run, tables["games"], LAMBDA, groups).collect()}
    whole = ridge(model_rows(tables, tables["games"]))
    keys = [tuple(r) for r in tables["games"].select("season_id", "edition_id", "game_id").distinct().collect()]
    number = {key: int(hashlib.md5("|".join(map(str, key)).encode()).hexdigest()[:8], 16) % groups for key in keys}
    key_text = F.concat_ws("|", "season_id", "edition_id", "game_id")
    refits = []
    for group in sorted(set(number.values())):
        left = ["|".join(map(str, key)) for key in keys if number[key] == group]
        refits.append(ridge(model_rows(tables, tables["games"].where(~key_text.isin(left)))))
    assert set(got) == set(whole) and len(refits) > 1
    for player, rating in whole.items():
        values = np.array([refit.get(player, 0.0) for refit in refits])
        error = np.sqrt((len(refits) - 1) / len(refits) * ((values - values.mean()) ** 2).sum())
        row = got[player]
        assert row["RAPM"] == pytest.approx(rating, abs=1e-6)
        assert row["std_error"] == pytest.approx(error, abs=1e-6)
        assert row["upper"] - row["lower"] == pytest.approx(2 * 1.96 * error, abs=1e-5)


def test_uncertainty_needs_two_groups(league):
    tables, run = league
    rows = reliability.rapm_uncertainty(run, tables["games"], LAMBDA, groups=1).collect()
    assert rows and all(r["std_error"] is None and r["lower"] is None for r in rows)


def test_forecasts_use_earlier_seasons_only(league):
    tables, run = league
    got = {(r["season_id"], r["model"]): r for r in reliability.rating_forecast_check(run, LAMBDA).collect()}
    seasons = sorted(r[0] for r in tables["games"].select("season_id").distinct().collect())
    expected = 0
    for season in seasons[1:]:
        players, X, y, w, _ = dense(model_rows(tables, tables["games"].where(F.col("season_id") < season)))
        seen, Z, label, weight, _ = dense(model_rows(tables, tables["games"].where(F.col("season_id") == season)))
        if not len(y) or not len(label):
            continue
        expected += 3
        share = w / w.sum()
        mean_x, mean_y = share @ X, share @ y
        root = np.sqrt(share)[:, None]
        plain = np.linalg.lstsq((X - mean_x) * root, (y - mean_y) * root[:, 0], rcond=1e-9)[0]
        shrunk, intercept = closed_form_ridge(X, y, w, LAMBDA)
        fits = {"none": (0 * plain, mean_y), "apm": (plain, mean_y - mean_x @ plain), "rapm": (shrunk, intercept)}
        for model, (ratings, start) in fits.items():
            known = dict(zip(players, ratings))
            predicted = start + Z @ np.array([known.get(p, 0.0) for p in seen])
            row = got[season, model]
            assert row["stints"] == len(label) and row["possessions"] == pytest.approx(weight.sum())
            assert row["rmse"] == pytest.approx(np.sqrt(weight @ (predicted - label) ** 2 / weight.sum()), rel=1e-5)
            if np.ptp(predicted) < 1e-9 or np.ptp(label) < 1e-9:
                assert row["r"] is None
            else:
                both = np.cov(predicted, label, aweights=weight)
                assert row["r"] == pytest.approx(both[0, 1] / np.sqrt(both[0, 0] * both[1, 1]), abs=1e-5)
    assert len(got) == expected


def test_smallest_least_squares_has_the_least_norm(league):
    tables, _ = league
    rows = model_rows(tables, tables["games"])
    players, X, y, w, _ = dense(rows)
    ratings, _ = smallest_least_squares(collect_moments(net_features(rows)))
    share = w / w.sum()
    root = np.sqrt(share)
    want = np.linalg.lstsq((X - share @ X) * root[:, None], (y - share @ y) * root, rcond=1e-9)[0]
    assert np.allclose(ratings, want, atol=1e-5 * max(1.0, np.abs(want).max()))
