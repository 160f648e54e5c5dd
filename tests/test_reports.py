"""Reports built on the impact table, each against a brute-force pandas version."""

import dataclasses
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintwise.functions.formatting import number_text, percent_text
from stintwise.operators.design import design_matrix_wide
from stintwise.operators.players import qualified_player_rates
from stintwise.plans import reports
from stintwise.sources.league import read_league
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(spark, request):
    t = read_league(spark, data_dir(request.param), ["actions", "games", "boxscores", "rosters"])
    return reports.prepare(spark, t)


@pytest.fixture(scope="module")
def results(run):
    return reports.impact_results(run).toPandas()


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_player_rapm_ranking(run, results):
    got = reports.player_rapm_ranking(run).toPandas().sort_values("position")
    rated = results[results["RAPM"].notna()].sort_values(["RAPM", "player_id"], ascending=[False, True])
    unrated = results[results["RAPM"].isna()].sort_values("player_id")
    want = pd.concat([rated, unrated])
    assert got["position"].tolist() == list(range(1, len(want) + 1))
    assert got["player_id"].tolist() == want["player_id"].tolist()


def test_minutes_funnel(run, results):
    got = reports.minutes_funnel(run, bucket_minutes=250.0).toPandas().set_index("band_start")
    df = results[results["MIN"].notna()].copy()
    df["band_start"] = np.floor(df["MIN"] / 250.0) * 250.0
    assert sorted(got.index) == sorted(df["band_start"].unique())
    for band, g in df.groupby("band_start"):
        row = got.loc[band]
        assert row["players"] == len(g)
        for metric, prefix in [("APM", "apm"), ("RAPM", "rapm")]:
            values = g[metric].dropna()
            assert close(row[f"{prefix}_mean"], values.mean() if len(values) else None)
            assert close(row[f"{prefix}_sd"], values.std(ddof=1) if len(values) > 1 else None)


def test_metric_distributions(run, results):
    bins = 20
    got = reports.metric_distributions(run, bins=bins).toPandas()
    players = results[results["MIN"] >= 100].rename(columns={"NETRTG_tm_on": "NETRTG_ON"})
    expected = []
    for metric in reports.CORRELATION_METRICS:
        values = players[metric].dropna().astype(float).to_numpy()
        if not len(values):
            continue
        lo, hi = values.min(), values.max()
        width = (hi - lo) / bins
        counts = {}
        for v in values:
            b = 1 if hi == lo else min(int(math.floor((v - lo) / width)) + 1, bins)
            counts[b] = counts.get(b, 0) + 1
        for b, n in counts.items():
            expected.append((metric, b, lo + (b - 1) * width, lo + b * width, n))
    got_rows = sorted(got[["metric", "bin", "lower", "upper", "players"]].itertuples(index=False, name=None))
    assert len(got_rows) == len(expected)
    for g, w in zip(got_rows, sorted(expected)):
        assert g[:2] == w[:2] and g[4] == w[4]
        assert close(g[2], w[2]) and close(g[3], w[3])


def test_best_offense_defense_players(run):
    got = reports.best_offense_defense_players(run).toPandas()
    ratings = run.two_sided(reports.R.DEFAULT_PENALTY).toPandas()
    profile = run.profile().select("player_id", "MIN", "GAMES").toPandas()
    base = ratings.merge(profile, on="player_id")
    for board, metric in [("offense", "ORAPM"), ("defense", "DRAPM")]:
        want = base[base[metric].notna()].sort_values([metric, "player_id"], ascending=[False, True]).head(6)
        mine = got[got["board"] == board].sort_values("position")
        assert mine["position"].tolist() == list(range(1, len(want) + 1))
        assert mine["player_id"].tolist() == want["player_id"].tolist()


def test_design_matrix_wide_matches_sparse_rows(run):
    rows = run.net_rows()
    sparse = rows.toPandas()
    wide = design_matrix_wide(rows).toPandas()
    players = sorted({p["player_id"] for ps in sparse["players"] for p in ps})
    assert [c for c in wide.columns if c not in ("h1", "h2", "h3", "h4", "h5", "a1", "a2", "a3", "a4", "a5", "label", "weight")] == players
    key = ["h1", "h2", "h3", "h4", "h5", "a1", "a2", "a3", "a4", "a5"]
    merged = sparse.merge(wide, on=key, suffixes=("", "_wide"))
    assert len(merged) == len(sparse) == len(wide)
    for _, r in merged.iterrows():
        signs = {p["player_id"]: p["value"] for p in r["players"]}
        assert all(r[p] == signs.get(p, 0.0) for p in players)


def test_display_strings(spark):
    values = [(1234.5678,), (-0.004,), (0.005,), (-2.675,), (2.0,), (None,), (-1234.5,)]
    df = spark.createDataFrame(values, "x double")
    got = df.select(
        number_text(F.col("x"), 2).alias("plain"),
        number_text(F.col("x"), 2, True).alias("signed"),
        number_text(F.col("x"), 0).alias("whole"),
        percent_text(F.col("x") / F.lit(100.0)).alias("percent"),
    ).collect()
    assert [r["plain"] for r in got] == ["1,234.57", "0.00", "0.01", "-2.68", "2.00", None, "-1,234.50"]
    assert [r["signed"] for r in got] == ["+1,234.57", "0.00", "+0.01", "-2.68", "+2.00", None, "-1,234.50"]
    assert [r["whole"] for r in got] == ["1,235", "0", "0", "-3", "2", None, "-1,235"]
    assert [r["percent"] for r in got] == ["1,235%", "0%", "0%", "-3%", "2%", None, "-1,235%"]


def test_export_strings_follow_the_leaderboards(run):
    got = reports.leaderboard_export_strings(run, min_minutes=20.0).toPandas()
    net = reports.impact_leaderboard(run, min_minutes=20.0).toPandas()
    assert len(net) == 10 and len(got) == 20
    mine = got[got["board"] == "net"].set_index("rank")
    assert sorted(mine.index) == sorted(net["rank"])
    for _, r in net.iterrows():
        row = mine.loc[r["rank"]]
        assert row["player"] == r["player"]
        assert row["ORAPM"] is None and row["DRAPM"] is None
        if r["RAPM"] is not None and not math.isnan(r["RAPM"]):
            assert float(row["RAPM"].replace(",", "")) == pytest.approx(r["RAPM"], abs=0.005 + 1e-12)


def test_a_share_is_rounded_before_it_becomes_a_percentage(spark):
    got = spark.range(1).select(percent_text(F.lit(23) / F.lit(40))).first()[0]
    assert got == "58%"


def test_tuned_boards_hold_ranked_players(run):
    got = reports.tuned_leaderboards(run, 100.0, 200.0, min_minutes=20.0, k=5).toPandas()
    results = reports.impact_results(run, 100.0).where("MIN >= 20").toPandas()
    net = got[got["board"] == "net"]
    assert net["rank"].tolist() == ["1.", "2.", "3.", "4.", "5."]
    assert net["RAPM"].is_monotonic_decreasing and net["RAPM"].iloc[0] == pytest.approx(results["RAPM"].max())
    assert net["ORAPM"].isna().all() and set(net["lambda"]) == {100.0}
    per_game = results.set_index("player_id").loc[net["player_id"]]
    assert net["PM"].tolist() == pytest.approx((per_game["PM"] / per_game["GAMES"]).tolist())
    two = got[got["board"] == "two_sided"]
    assert len(two) == 5 and (two["ORAPM"] + two["DRAPM"]).tolist() == pytest.approx(two["RAPM"].tolist())


def test_pair_counts_sum_to_the_correlations_players(run):
    cells = reports.metric_pair_counts(run, min_minutes=20.0).groupBy("metric_a", "metric_b").agg(F.sum("players").alias("n"))
    pairs = {(r.metric_a, r.metric_b): r.n for r in reports.metric_correlation_report(run, min_minutes=20.0).collect() if r.n}
    assert {(r.metric_a, r.metric_b): r.n for r in cells.collect()} == pairs


def test_lineup_fit_shares_out_every_stint_twice(run):
    got = reports.lineup_fit(run).toPandas()
    rows = run.net_rows().agg(F.sum("weight"), F.count("weight")).first()
    assert got["possessions"].sum() == pytest.approx(2 * rows[0]) and got["stints"].sum() == 2 * rows[1]
    assert (got["net_rating"] - got["expected"]).tolist() == pytest.approx(got["fit"].tolist())
    assert (got["net_rating"] * got["possessions"]).sum() == pytest.approx(0, abs=1e-4 * rows[0])


def test_a_traded_player_fills_two_places(run):
    best, second = reports.impact_leaderboard(run, min_minutes=20.0, k=2).collect()
    ids = reports.impact_results(run).where("MIN >= 20").limit(1).first()
    latest = run.rosters.where(F.col("player_id") == ids["player_id"]).orderBy(F.desc("season_id")).limit(1)
    traded = dataclasses.replace(run, rosters=run.rosters.unionByName(latest.withColumn("team_id", F.lit("zzz"))))
    board = reports.impact_leaderboard(traded, min_minutes=20.0, k=3).collect()
    assert [row["RAPM"] for row in board] == [best["RAPM"], best["RAPM"], second["RAPM"]]


def test_rates_of_players_above_the_threshold(spark):
    rows = [("a", 4, 3, 1, 100.0, 10), ("b", 4, 2, 2, 99.9, 10), ("c", 0, 0, 0, 200.0, 5), ("d", 2, 0, 2, None, 1)]
    profile = spark.createDataFrame(rows, "player_id string, GAMES long, W long, L long, MIN double, PM long")
    got = qualified_player_rates(profile, min_minutes=100.0).sort("player_id").collect()
    assert [tuple(row) for row in got] == [("a", 4, 100.0, 0.75, 25.0, 2.5), ("c", 0, 200.0, None, None, None)]
