"""Models against brute-force dense solutions in NumPy on real model rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.models import ratings as R
from stintwise.models.linalg import multishift_cg, student_t_two_sided_p
from stintwise.operators.actions import enrich
from stintwise.operators.design import net_model_rows, two_sided_model_rows
from stintwise.operators.stints import context_stints, net_stints, side_observations
from stintwise.sources.league import read_league
from stintwise.sources.schemas import SLOTS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    t = read_league(spark, data_dir("sf0.001"), ["actions", "games"])
    return net_model_rows(net_stints(enrich(t["actions"], t["games"]))).cache()


def dense(rows_df):
    pdf = rows_df.toPandas()
    players = sorted({p["player_id"] for ps in pdf["players"] for p in ps})
    index = {p: i for i, p in enumerate(players)}
    X = np.zeros((len(pdf), len(players)))
    for r, ps in enumerate(pdf["players"]):
        for p in ps:
            X[r, index[p["player_id"]]] = p["value"]
    return players, X, pdf["label"].to_numpy(float), pdf["weight"].to_numpy(float), pdf


def closed_form_ridge(X, y, w, lam):
    w = w / w.sum()
    mx, my = w @ X, w @ y
    Xc, yc = X - mx, y - my
    C = Xc.T @ (w[:, None] * Xc)
    c = Xc.T @ (w * yc)
    s_y = np.sqrt(w @ yc**2)
    d = np.diag(C)
    active = d > 1e-12
    b = np.zeros(X.shape[1])
    A = C[np.ix_(active, active)] + (lam / s_y) * np.diag(d[active])
    b[active] = np.linalg.solve(A, c[active])
    return b, my - mx @ b


@pytest.mark.parametrize("lam", [5.0, 243.7, 5000.0])
def test_ridge_matches_closed_form(spark, rows, lam):
    players, X, y, w, _ = dense(rows)
    b, _ = closed_form_ridge(X, y, w, lam)
    got = {r["player_id"]: r["RAPM"] for r in R.net_rapm_ratings(spark, rows, lam).collect()}
    assert set(got) == set(players)
    err = max(abs(got[p] - b[i]) for i, p in enumerate(players))
    assert err < 1e-6 * max(1.0, np.abs(b).max())


def test_ridge_ignores_weight_scale_and_row_order(spark, rows):
    base = {r["player_id"]: r["RAPM"] for r in R.net_rapm_ratings(spark, rows, 100.0).collect()}
    scaled = rows.withColumn("weight", F.col("weight") * 7.5).orderBy(F.rand(3))
    other = {r["player_id"]: r["RAPM"] for r in R.net_rapm_ratings(spark, scaled, 100.0).collect()}
    assert max(abs(base[p] - other[p]) for p in base) < 1e-7


def test_least_squares_matches_dense_fit(spark):
    t = read_league(spark, data_dir("sf0.01"), ["actions", "games"])
    rows = net_model_rows(net_stints(enrich(t["actions"], t["games"]))).cache()
    players, X, y, w, _ = dense(rows)
    anchor = players[0]
    table = R.least_squares_table(rows, anchor).set_index("player_id")
    keep = [i for i, p in enumerate(players) if p != anchor]
    Z = np.hstack([np.ones((len(y), 1)), X[:, keep]])
    G = (Z * w[:, None]).T @ Z
    vals, vecs = np.linalg.eigh(G)
    null = vecs[:, vals < vals.max() * 1e-11].T
    rank = G.shape[0] - null.shape[0]
    pinv = np.linalg.pinv(G, rcond=1e-11, hermitian=True)
    beta = pinv @ (Z.T @ (w * y))
    resid = (y - Z @ beta) * np.sqrt(w)
    df = len(y) - rank
    sigma2 = resid @ resid / df
    assert int(table["df"].iloc[0]) == df
    assert table.loc[anchor, "estimate"] == 0.0
    identified = 0
    for j, i in enumerate(keep, start=1):
        p = players[i]
        estimable = np.all(np.abs(null[:, j]) < 1e-6) if len(null) else True
        got = table.loc[p, "estimate"]
        if estimable:
            identified += 1
            assert abs(got - beta[j]) < 1e-5 * max(1.0, abs(beta[j])), p
            se = np.sqrt(sigma2 * pinv[j, j])
            assert abs(table.loc[p, "std_error"] - se) < 1e-5 * max(1.0, se), p
        else:
            assert np.isnan(got), p
    assert identified > 100


def test_cross_validation_matches_fold_refits(spark, rows):
    players, X, y, w, pdf = dense(rows)
    folds = 4
    lambdas = [30.0, 300.0, 3000.0]
    fold_of = {
        tuple(r[s] for s in SLOTS): r["fold"]
        for r in rows.select(*SLOTS, F.pmod(F.xxhash64(*SLOTS), F.lit(folds)).alias("fold")).collect()
    }
    fold = np.array([fold_of[tuple(r[s] for s in SLOTS)] for _, r in pdf.iterrows()])
    errors = {lam: [] for lam in lambdas}
    weights = []
    for f in range(folds):
        tr, te = fold != f, fold == f
        weights.append(w[te].sum())
        for lam in lambdas:
            b, a = closed_form_ridge(X[tr], y[tr], w[tr], lam)
            resid = y[te] - a - X[te] @ b
            errors[lam].append((w[te] * resid**2).sum() / w[te].sum())
    weights = np.array(weights)
    curve = R.net_penalty_search(spark, rows, folds=folds, lambdas=lambdas).toPandas().set_index("lambda")
    for lam in lambdas:
        e = np.array(errors[lam])
        want = (weights * e).sum() / weights.sum()
        assert abs(curve.loc[lam, "cv_error"] - want) < 1e-6 * want
    best = min(lambdas, key=lambda lam: (curve.loc[lam, "cv_error"], -lam))
    assert bool(curve.loc[best, "chosen"]) and int(curve["chosen"].sum()) == 1


@pytest.fixture(scope="module")
def two_sided(spark):
    """Two-sided model rows, and the same as a dense design."""
    t = read_league(spark, data_dir("sf0.001"), ["actions", "games"])
    obs = side_observations(context_stints(enrich(t["actions"], t["games"])))
    rows = two_sided_model_rows(obs).where(F.col("weight").isNotNull()).cache()
    keys = ["game_type", "game_phase", *SLOTS, "team"]
    pdf = rows.withColumn("fold", F.pmod(F.xxhash64(*keys), F.lit(3))).toPandas()
    names = sorted({(f["side"], f["player_id"]) for row in pdf["features"] for f in row})
    place = {name: at for at, name in enumerate(names)}
    X = np.zeros((len(pdf), len(names)))
    for at, row in enumerate(pdf["features"]):
        for f in row:
            X[at, place[f["side"], f["player_id"]]] = f["value"]
    return rows, names, X, pdf["label"].to_numpy(float), pdf["weight"].to_numpy(float), pdf["fold"].to_numpy()


def test_two_sided_ratings_match_closed_form(spark, two_sided):
    rows, names, X, y, w, _ = two_sided
    b, _ = closed_form_ridge(X, y, w, 243.7)
    out = R.two_sided_rapm_ratings(spark, rows, 243.7).toPandas().set_index("player_id")
    column = {"offense": "ORAPM", "defense": "DRAPM"}
    assert out.index.is_unique and {player for _, player in names} == set(out.index)
    got = np.array([out.loc[player, column[side]] for side, player in names])
    assert np.abs(got - b).max() < 1e-6 * max(1.0, np.abs(b).max())
    both = out.dropna(subset=["ORAPM", "DRAPM"])
    assert np.allclose(both["RAPM"], both["ORAPM"] + both["DRAPM"])


def test_two_sided_search_matches_fold_refits(spark, two_sided):
    rows, _, X, y, w, fold = two_sided
    curve = R.two_sided_penalty_search(spark, rows, folds=3, lambdas=[50.0, 500.0]).toPandas().set_index("lambda")
    for lam in curve.index:
        total = 0.0
        for held in range(3):
            out, inside = fold != held, fold == held
            b, a = closed_form_ridge(X[out], y[out], w[out], lam)
            total += (w[inside] * (y[inside] - a - X[inside] @ b) ** 2).sum()
        assert abs(curve.loc[lam, "cv_error"] - total / w.sum()) < 1e-6 * total / w.sum()


def test_penalty_path_matches_closed_form(spark, rows):
    players, X, y, w, _ = dense(rows)
    path = R.rapm_penalty_path(spark, rows, count=3).toPandas()
    assert path["lambda"].nunique() == 3
    for lam, part in path.groupby("lambda"):
        b, _ = closed_form_ridge(X, y, w, lam)
        got = part.set_index("player_id")["RAPM"].reindex(players).to_numpy()
        assert np.abs(got - b).max() < 1e-5 * max(1.0, np.abs(b).max())


def test_multishift_cg_matches_direct_solves():
    rng = np.random.default_rng(1)
    M = rng.normal(size=(60, 40))
    A = M.T @ M / 60
    rhs = rng.normal(size=40)
    shifts = [1e-3, 0.1, 10.0]
    x = multishift_cg(lambda v: A @ v, rhs, shifts, tol=1e-13)
    for s, xs in zip(shifts, x):
        assert np.allclose(xs, np.linalg.solve(A + s * np.eye(40), rhs), rtol=1e-8, atol=1e-10)


def test_student_t_p_values():
    p = student_t_two_sided_p(np.array([0.0, 2.0, -2.0, 2.228139]), 10.0)
    assert np.allclose(p, [1.0, 0.0733880, 0.0733880, 0.05], atol=1e-6)


def test_student_t_p_values_at_extreme_degrees_of_freedom():
    assert np.allclose(student_t_two_sided_p(np.array([1.0, 12.7062]), 1.0), [0.5, 0.05], atol=1e-6)
    assert np.allclose(student_t_two_sided_p(np.array([1.959964, 5.0]), 4e8), [0.05, 5.7330e-7], rtol=1e-4)


def test_solver_refuses_an_unfinished_solution():
    rng = np.random.default_rng(3)
    half = rng.normal(size=(30, 30))
    with pytest.raises(ArithmeticError):
        multishift_cg(lambda v: half @ (half.T @ v), rng.normal(size=30), [1e-3], max_iter=2)


def test_unidentified_ratings_are_null_not_nan(spark):
    t = read_league(spark, data_dir("sf0.01"), ["actions", "games"])
    rows = net_model_rows(net_stints(enrich(t["actions"], t["games"])))
    apm = R.apm_standard_errors(spark, rows)
    assert apm.where(F.isnan("estimate") | F.isnan("std_error")).count() == 0
    assert apm.where(F.col("estimate").isNull()).count() > 0
    nulls = apm.where(F.col("estimate").isNull())
    assert nulls.where(F.col("std_error").isNotNull() | F.col("p_value").isNotNull()).count() == 0


def test_correlation_report_matches_numpy(spark):
    from stintwise.plans import reports

    t = read_league(spark, data_dir("sf0.01"), ["actions", "games", "boxscores", "rosters"])
    run = reports.prepare(spark, t)
    players = reports.impact_results(run).where(F.col("MIN") >= 100).toPandas()
    players = players.rename(columns={"NETRTG_tm_on": "NETRTG_ON"})
    got = {(r["metric_a"], r["metric_b"]): r for r in reports.metric_correlation_report(run).collect()}
    assert len(got) == 10
    for (a, b), r in got.items():
        both = players[[a, b]].astype(float).dropna()
        assert r["n"] == len(both)
        if len(both) >= 2 and both[a].std() > 0 and both[b].std() > 0:
            assert abs(r["r"] - np.corrcoef(both[a], both[b])[0, 1]) < 1e-9


def brute_force_anchor(slot_rows):
    """Latest first appearance, rows in slot order with NULLs last."""
    order = sorted(slot_rows, key=lambda r: tuple((v is None, v or "") for v in r))
    first = {}
    for i, r in enumerate(order):
        for pos, p in enumerate(r):
            if p is not None and p not in first:
                first[p] = (i, pos)
    return max(first, key=lambda p: (first[p], p))


def test_default_anchor_matches_brute_force(spark, rows):
    # Real rows plus made-up ones with NULL slots and ids of unequal length.
    extra = [
        ("9", None, "5", "77", "1", "2", "3", "4", "6", None),
        ("9", "10", "5", "77", "1", "2", "3", "4", "6", "8"),
        (None, None, None, None, None, None, None, None, None, "999999"),
        ("9", None, "5", "77", "1", "2", "3", "4", "6", "zz"),
    ]
    real = [tuple(r) for r in rows.select(*SLOTS).collect()]
    for slot_rows in [real, extra, real + extra]:
        df = spark.createDataFrame(slot_rows, ", ".join(f"{s} string" for s in SLOTS))
        assert R.default_anchor(df) == brute_force_anchor(slot_rows)


def test_feature_dictionary_refuses_shared_keys(spark, rows, monkeypatch):
    from stintwise.models import moments as M

    generic = M.net_features(rows)
    names = M.feature_dictionary(generic)
    assert names["feature"].tolist() == sorted(names["feature"])
    assert names["key"].is_unique
    # A key that collides on purpose: every six-digit id gets the same key.
    monkeypatch.setattr(M, "feature_key", lambda name: F.length(name).cast("long"))
    with pytest.raises(ValueError, match="share a 64-bit key"):
        M.feature_dictionary(generic)


def test_fits_leave_the_pairs_of_players_on_the_cluster(spark):
    from stintwise.plans.reports import prepare

    run = prepare(spark, read_league(spark, data_dir("sf0.001"), ("actions", "games", "boxscores", "rosters")))
    fitted = {row.player_id: row.RAPM for row in run.rapm(50.0).collect()}
    run.apm(None)
    assert "net_moments" not in run.cache
    here = R.ridge_coefficients(run.net_moments(), 50.0).set_index("feature")["coefficient"]
    assert set(fitted) == set(here.index)
    assert all(np.isclose(fitted[player], value, atol=1e-8) for player, value in here.items())


def test_sums_of_parts_equal_the_sums_of_separate_groups(spark):
    from stintwise.models.moments import feature_dictionary, moment_sums

    features = "array(named_struct('feature', a, 'value', 1D), named_struct('feature', b, 'value', -1D)) features"
    # Stints made up for this test.
    data = [("p", "q", 3.0, 2.0, 0), ("p", "r", 1.0, 4.0, 1), ("q", "p", 5.0, 1.0, 1), ("p", "q", 2.0, 2.0, 2)]
    rows = spark.createDataFrame(data, "a string, b string, label double, weight double, fold int").selectExpr(features, "label", "weight", "fold")
    names = feature_dictionary(rows)
    apart = {(r.fold, r.i, r.j): r.s for r in moment_sums(rows, names, by=["fold"]).collect()}
    together = moment_sums(rows, names, parts=("fold", 3)).collect()
    assert {(fold, r.i, r.j): s for r in together for fold, s in enumerate(r.s) if s} == {key: s for key, s in apart.items() if s}
