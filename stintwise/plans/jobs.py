"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
league tables (``<path>/<table>.parquet``) and returns a DataFrame.

Model parameters use the library defaults: a ridge penalty of 243.7, the
anchor chosen by ``ratings.default_anchor``, weights 2 for playoffs and
0.5 / 1.5 for garbage and clutch time.  Jobs that must store a table (reports,
quarantines, ingestion, the stream's stint table) write it under a new folder
inside the cluster's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.lineage import checkpoint_dir, reuse
from stintwise.models import ratings as R
from stintwise.operators import actions as A
from stintwise.operators import design as D
from stintwise.operators import players as P
from stintwise.operators import quality as Q
from stintwise.operators import rosters as RO
from stintwise.operators import stints as S
from stintwise.operators import teams as T
from stintwise.plans import playing_styles as ST
from stintwise.plans import reliability as REL
from stintwise.plans import reports as REP
from stintwise.plans.rating_history import rating_history as ratings_by_month
from stintwise.plans.roster_units import best_roster_units as best_units
from stintwise.sources.league import TABLES, ingest_league_files, read_league, store_by_game, write_report, write_split
from stintwise.sources.schemas import ACTION_KEY


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's output inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex}")


def _tables(spark, path, names=("actions", "games", "boxscores", "rosters")) -> dict:
    return read_league(spark, path, names)


def _enriched(spark, path) -> DataFrame:
    t = _tables(spark, path, ("actions", "games"))
    return A.enrich(t["actions"], t["games"])


def _run(spark, path) -> REP.LeagueRun:
    return REP.prepare(spark, _tables(spark, path))


# --- sources -----------------------------------------------------------------


def ingest_league(spark: SparkSession, path: str) -> DataFrame:
    """Validate and store the five tables; returns the valid actions."""
    sources = {t: [os.path.join(path, f"{t}.parquet")] for t in TABLES}
    return ingest_league_files(spark, sources, output_dir(spark, "league"))


# --- per-action steps ------------------------------------------------------------


def enrich_actions(spark, path):
    t = _tables(spark, path, ("actions", "games"))
    return A.enrich_actions(t["actions"], t["games"])


def action_sides(spark, path):
    t = _tables(spark, path, ("actions", "games"))
    return A.action_sides(t["actions"], t["games"])


def last_free_throw_tags(spark, path):
    return A.last_free_throw_tags(_tables(spark, path, ("actions",))["actions"])


def game_type_weights(spark, path):
    return A.game_type_weights(_tables(spark, path, ("games",))["games"])


def game_phase_weights(spark, path):
    t = _tables(spark, path, ("actions", "games"))
    return A.game_phase_weights(t["actions"], t["games"])


def score_deltas(spark, path):
    return A.score_deltas(_tables(spark, path, ("actions",))["actions"])


def pre_action_margins(spark, path):
    return A.pre_action_margins(_tables(spark, path, ("actions",))["actions"])


# --- stints and designs ---------------------------------------------------------------


def net_stints(spark, path):
    return S.net_stints(_enriched(spark, path))


def context_stints(spark, path):
    return S.context_stints(_enriched(spark, path))


def side_observations(spark, path):
    return S.side_observations(S.context_stints(_enriched(spark, path)))


def net_stints_unordered(spark, path):
    return S.net_stints_unordered(_enriched(spark, path))


def net_stint_qualification(spark, path):
    return S.net_stint_qualification(S.net_stints(_enriched(spark, path)))


def net_model_rows(spark, path):
    """The net model's rows; stints with a player on both sides go to a report table."""
    rows, conflicts = D.net_model_split(reuse(S.net_stints(_enriched(spark, path))))
    write_report(conflicts, output_dir(spark, "players_on_both_sides"))
    return rows


def two_sided_model_rows(spark, path):
    return D.two_sided_model_rows(S.side_observations(S.context_stints(_enriched(spark, path))))


def net_design_long(spark, path):
    return D.net_design_long(net_model_rows(spark, path))


def two_sided_design_long(spark, path):
    return D.two_sided_design_long(two_sided_model_rows(spark, path))


def design_matrix_wide(spark, path):
    return D.design_matrix_wide(net_model_rows(spark, path))


# --- models ---------------------------------------------------------------------------


def apm_ratings(spark, path):
    return _run(spark, path).apm(None)


def apm_standard_errors(spark, path):
    return R.apm_standard_errors(spark, _run(spark, path).net_rows())


def net_rapm_ratings(spark, path):
    return _run(spark, path).rapm(R.DEFAULT_PENALTY)


def two_sided_rapm_ratings(spark, path):
    return _run(spark, path).two_sided(R.DEFAULT_PENALTY)


def net_penalty_search(spark, path):
    return R.net_penalty_search(spark, _run(spark, path).net_rows(), folds=10)


def two_sided_penalty_search(spark, path):
    return R.two_sided_penalty_search(spark, _run(spark, path).two_sided_rows(), folds=5)


# --- players -------------------------------------------------------------------------


def player_records(spark, path):
    return P.player_records(_tables(spark, path, ("boxscores",))["boxscores"])


def player_season_records(spark, path):
    return P.player_season_records(_tables(spark, path, ("boxscores",))["boxscores"])


def on_court_totals(spark, path):
    return P.on_court_totals(_enriched(spark, path))


def on_court_net_ratings(spark, path):
    return P.on_court_net_ratings(_enriched(spark, path))


def on_off_impact(spark, path):
    return P.on_off_impact(_enriched(spark, path))


def player_profile(spark, path):
    t = _tables(spark, path, ("actions", "games", "boxscores"))
    return P.player_profile(A.enrich(t["actions"], t["games"]), t["boxscores"])


def qualified_player_rates(spark, path):
    return P.qualified_player_rates(player_profile(spark, path))


def player_game_minutes(spark, path):
    return P.player_game_minutes(_enriched(spark, path))


def player_season_on_court(spark, path):
    return P.player_season_on_court(_enriched(spark, path))


def clutch_player_totals(spark, path):
    return P.clutch_player_totals(_enriched(spark, path))


def latest_rosters(spark, path):
    return RO.latest_rosters(_tables(spark, path, ("rosters",))["rosters"])


def player_directory(spark, path):
    return RO.player_directory(_tables(spark, path, ("rosters",))["rosters"])


# --- teams ---------------------------------------------------------------------------


def team_game_possessions(spark, path):
    return T.team_game_possessions(_enriched(spark, path))


def team_season_ratings(spark, path):
    return T.team_season_ratings(_enriched(spark, path))


def five_man_unit_ratings(spark, path):
    return T.five_man_unit_ratings(_enriched(spark, path))


def player_pair_ratings(spark, path):
    return T.player_pair_ratings(_enriched(spark, path))


def game_phase_summary(spark, path):
    return T.game_phase_summary(_enriched(spark, path))


# --- data checks ---------------------------------------------------------------------


def action_quarantine(spark, path):
    """Every distinct action with its reason.  The quarantined ones are written whole to
    their own table, so that they can be inspected and repaired; of clean ones, which the
    source still has, only the key is kept."""
    t = _tables(spark, path, ("actions", "games"))
    checked = Q.checked_actions(t["actions"], t["games"])
    clean, kept = F.col("reason").isNull(), {*ACTION_KEY, "reason", "repeats"}
    checked = checked.select(*[name if name in kept else F.when(~clean, F.col(name)).alias(name) for name in checked.columns])
    written = write_split(checked, output_dir(spark, "action_checks"), F.when(clean, "clean").otherwise("quarantine"))
    return written.select(*ACTION_KEY, "reason", "repeats")


def lineup_slot_anomalies(spark, path):
    return Q.lineup_slot_anomalies(_tables(spark, path, ("actions",))["actions"])


def score_sequence_check(spark, path):
    return Q.score_sequence_check(_enriched(spark, path))


def final_score_check(spark, path):
    t = _tables(spark, path, ("actions", "games", "boxscores"))
    return Q.final_score_check(t["actions"], t["games"], t["boxscores"])


def boxscore_minutes_check(spark, path):
    t = _tables(spark, path, ("actions", "games", "boxscores"))
    return Q.boxscore_minutes_check(A.enrich(t["actions"], t["games"]), t["boxscores"])


# --- reports -------------------------------------------------------------------------


def impact_results(spark, path):
    return REP.impact_results(_run(spark, path))


def impact_leaderboard(spark, path):
    return REP.impact_leaderboard(_run(spark, path), report_path=output_dir(spark, "impact_leaderboard"))


def two_sided_leaderboard(spark, path):
    return REP.two_sided_leaderboard(_run(spark, path), report_path=output_dir(spark, "two_sided_leaderboard"))


def best_offense_defense_players(spark, path):
    return REP.best_offense_defense_players(_run(spark, path))


def metric_correlation_report(spark, path):
    return REP.metric_correlation_report(_run(spark, path), report_path=output_dir(spark, "metric_correlations"))


def player_rapm_ranking(spark, path):
    return REP.player_rapm_ranking(_run(spark, path))


def metric_distributions(spark, path):
    return REP.metric_distributions(_run(spark, path))


def minutes_funnel(spark, path):
    return REP.minutes_funnel(_run(spark, path))


def leaderboard_export_strings(spark, path):
    return REP.leaderboard_export_strings(_run(spark, path))


def top_rapm_players(spark, path, k: int = 10):
    """The k players with the best RAPM, no minutes filter."""
    return REP.impact_results(_run(spark, path)).limit(k)


# --- streaming ------------------------------------------------------------------------


def incremental_stint_totals(spark, path):
    """Stream the action files in file order and keep net stint totals current."""
    from stintwise.streaming.stints import incremental_stint_totals as run_stream

    actions, games = (os.path.join(path, f"{table}.parquet*") for table in ("actions", "games"))
    return run_stream(spark, actions, games, output_dir(spark, "incremental_stints"))


# --- tuned fits ------------------------------------------------------------------------


def net_rapm_at_chosen_penalty(spark, path):
    """RAPM refit at the penalty the ten-fold search picks."""
    run = _run(spark, path)
    curve = R.net_penalty_search(spark, run.net_rows(), folds=10)
    return run.rapm(R.chosen_penalty(curve))


def two_sided_rapm_at_chosen_penalty(spark, path):
    """Two-sided RAPM refit at the penalty the five-fold search picks."""
    run = _run(spark, path)
    curve = R.two_sided_penalty_search(spark, run.two_sided_rows(), folds=5)
    return run.two_sided(R.chosen_penalty(curve))


def rapm_penalty_path(spark, path):
    """Net-model RAPM of every player along a grid of twenty penalties."""
    run = _run(spark, path)
    return R.rapm_penalty_path(spark, run.net_rows(), moments=run.net_sums())


def five_man_unit_minutes(spark, path):
    return T.five_man_unit_minutes(_enriched(spark, path))


def tuned_leaderboards(spark, path):
    """Both top-ten leaderboards at the penalties that cross-validation picks; the
    error curves and the boards are written as reports."""
    run = _run(spark, path)
    curves = {
        "net": R.net_penalty_search(spark, run.net_rows(), folds=10),
        "two_sided": R.two_sided_penalty_search(spark, run.two_sided_rows(), folds=5),
    }
    for name, curve in curves.items():
        write_report(curve, output_dir(spark, f"{name}_penalties"))
    boards = REP.tuned_leaderboards(run, *[R.chosen_penalty(curve) for curve in curves.values()])
    return write_report(boards, output_dir(spark, "tuned_leaderboards"), partition_by=["board"])


def metric_pair_counts(spark, path):
    return REP.metric_pair_counts(_run(spark, path))


def lineup_fit(spark, path):
    return REP.lineup_fit(_run(spark, path))


# --- how far ratings can be trusted, and playing styles -----------------------------------


def rating_forecast_check(spark, path):
    return REL.rating_forecast_check(_run(spark, path))


def rapm_uncertainty(spark, path):
    return REL.rapm_uncertainty(_run(spark, path), _tables(spark, path, ("games",))["games"])


def _events(spark, path) -> DataFrame:
    t = _tables(spark, path, ("actions", "games"))
    return ST.player_events(t["actions"], t["games"])


def prior_informed_rapm(spark, path):
    """RAPM with a prior from recorded events; what each event is worth goes to a report table."""
    ratings, worth = ST.prior_informed_rapm(_run(spark, path), _events(spark, path))
    write_report(worth, output_dir(spark, "event_worth"))
    return ratings


def role_rapm_ratings(spark, path):
    """Every player's role and its rating; the roles' mean shares go to a report table."""
    ratings, roles = ST.role_rapm_ratings(_run(spark, path), _events(spark, path))
    write_report(roles, output_dir(spark, "roles"))
    return ratings


def season_box_ratings(spark, path):
    """A rating of every player's season from recorded events; what each event is worth
    goes to a report table."""
    t = _tables(spark, path, ("actions", "games"))
    by_season = ST.player_events(t["actions"], t["games"], ["season_id", "team_id"])
    teams = T.team_season_ratings(_enriched(spark, path))
    ratings, worth = ST.season_box_ratings(_run(spark, path), _events(spark, path), by_season, teams)
    write_report(worth, output_dir(spark, "event_worth"))
    return ratings


def net_stints_from_game_store(spark, path, buckets: int = 16):
    """Net stints from actions and games that are stored bucketed by game first."""
    stored = store_by_game(_tables(spark, path, ("actions", "games")), f"league_{uuid.uuid4().hex}", buckets)
    return S.net_stints(A.enrich(stored["actions"], stored["games"]))


# --- rosters, months and penalties --------------------------------------------------------


def best_roster_units(spark, path):
    return best_units(_run(spark, path))


def rating_history(spark, path):
    return ratings_by_month(_run(spark, path), _tables(spark, path, ("games",))["games"])


def generalised_validation_curve(spark, path):
    run = _run(spark, path)
    return R.generalised_validation_curve(spark, run.net_rows(), moments=run.net_sums())
