"""How far the ratings can be trusted: how well they predict the next season, and
how much they move when some of the games are left out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse
from stintwise.models.least_squares import smallest_least_squares
from stintwise.models.moments import feature_dictionary, moment_sums, moments_of, net_features, store_moments
from stintwise.models.ratings import DEFAULT_PENALTY, player_frame
from stintwise.models.ridge import ridge_path
from stintwise.operators.design import add_player_effects, net_model_rows
from stintwise.operators.lineups import roll_up
from stintwise.operators.stints import net_stints_from_facts
from stintwise.plans.reports import LeagueRun
from stintwise.sources.schemas import GAME_KEY, SLOTS

FORECAST_SCHEMA = "season_id int, model string, stints bigint, possessions double, rmse double, r double"
#: Predictions that differ by less than this are one value; they have no correlation.
SAME = 1e-9


def _forecast_errors(predictions: DataFrame, season: int) -> DataFrame:
    """Weighted error and correlation of each model's predictions (model, prediction, label, weight)."""
    w, p, y = F.col("weight"), F.col("prediction"), F.col("label")

    def spread(a, b):
        return F.sum(w) * F.sum(w * a * b) - F.sum(w * a) * F.sum(w * b)

    varies = (F.max(p) - F.min(p) > SAME) & (F.max(y) - F.min(y) > SAME)
    return predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum(w).alias("possessions"),
        F.sqrt(F.sum(w * (p - y) * (p - y)) / F.sum(w)).alias("rmse"),
        F.when(varies, F.try_divide(spread(p, y), F.sqrt(spread(p, p) * spread(y, y)))).alias("r"),
    ).select(F.lit(season).cast("int").alias("season_id"), "model", "stints", "possessions", "rmse", "r")


def rating_forecast_check(run: LeagueRun, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """How well ratings learnt from all earlier seasons predict each season's stints.

    Compares no ratings at all, plain least squares and the ridge fit.  A player
    without earlier rows is rated 0.  The loop is over seasons; each of them is a
    model of its own, fitted in one task from its sums over pairs of players."""
    facts = reuse(roll_up(run.facts, ["season_id"]))
    seasons = sorted(row[0] for row in facts.select("season_id").distinct().collect())
    checks = run.spark.createDataFrame([], FORECAST_SCHEMA)
    for season in seasons[1:]:
        earlier, own = (net_model_rows(net_stints_from_facts(facts.where(part))) for part in (F.col("season_id") < season, F.col("season_id") == season))
        m = store_moments(net_features(reuse(earlier)))
        fits = m.fit(lambda m: (m.sy / m.sw, ridge_path(m, [lam]), *smallest_least_squares(m)) if m.sw > 0 else None)
        if fits is None:
            continue
        mean, ridge, plain, plain_intercept = fits
        table = pd.DataFrame({"player_id": m.names.astype(str), "apm": plain, "rapm": ridge.coefficients[0]})
        effects = add_player_effects(own, player_frame(run.spark, table, "player_id string, apm double, rapm double"), ["apm", "rapm"])
        models = {
            "none": F.lit(mean),
            "apm": F.col("apm") + F.lit(plain_intercept),
            "rapm": F.col("rapm") + F.lit(float(ridge.intercepts[0])),
        }
        predicted = F.array(*[F.struct(F.lit(name).alias("model"), value.alias("prediction")) for name, value in models.items()])
        checks = checks.unionByName(_forecast_errors(effects.select("label", "weight", F.inline(predicted)), season))
    return checks


def game_group(groups: int):
    """A fixed group, from 0 on, for every game: the first 32 bits of its key's MD5 digest, modulo `groups`."""
    digest = F.md5(F.concat_ws("|", *GAME_KEY).cast("binary"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % groups).cast("int")


def _rows_that_change(facts: DataFrame, groups: int) -> DataFrame:
    """The model rows that leaving out a group of games changes.

    Each comes twice: as it is with all games, with its weight negated, and as it is
    without the group `left_out`.  Added to the sums over all rows, they give the sums
    without the group, and most stints lie in one game, so this is about twice the rows
    however many groups there are."""
    parts = roll_up(facts.withColumn("left_out", game_group(groups)), ["left_out"])
    totals = [c for c in parts.columns if c not in ("left_out", *SLOTS)]
    same_stint = Window.partitionBy(*SLOTS)  # at most one row per group of games
    parts = parts.fillna(0, totals).select("*", *[F.sum(c).over(same_stint).alias(f"all_{c}") for c in totals])
    before = F.struct(F.lit(-1.0).alias("sign"), *[F.col(f"all_{c}").alias(c) for c in totals])
    after = F.struct(F.lit(1.0).alias("sign"), *[(F.col(f"all_{c}") - F.col(c)).alias(c) for c in totals])
    versions = parts.select("left_out", *SLOTS, F.inline(F.array(before, after)))
    by = ["left_out", "sign"]
    rows = net_model_rows(net_stints_from_facts(versions, by), by=by)
    return rows.withColumn("weight", F.col("weight") * F.col("sign")).drop("sign")


def rapm_uncertainty(run: LeagueRun, games: DataFrame, lam: float = DEFAULT_PENALTY, groups: int = 20) -> DataFrame:
    """Every player's RAPM with a standard error and a 95% interval.

    The error is the jackknife's: the games are split into fixed groups, and the model
    is fitted again without each of them, one task per group.  A player who is missing
    from a refit has 0 there.  With fewer than two groups of games there is no error."""
    present = sorted(row[0] for row in games.select(game_group(groups)).distinct().collect())
    everything = F.lit(-1)
    rows = run.net_rows().withColumn("left_out", everything).unionByName(_rows_that_change(run.facts, groups))
    rows = reuse(net_features(rows).select("left_out", "features", "label", "weight"))
    names = feature_dictionary(rows)
    players = names["feature"].to_numpy().astype(str)
    ratings = run.rapm(lam)
    if len(present) < 2:
        missing = F.lit(None).cast("double")
        return ratings.select("*", *[missing.alias(c) for c in ("std_error", "lower", "upper")])

    refits = [F.sum(F.when(F.col("left_out").isin(-1, group), F.col("s")).otherwise(0.0)) for group in present]
    sums = moment_sums(rows, names, by=["left_out"]).groupBy("i", "j").agg(F.array(*refits).alias("refits"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        m = moments_of(*(pdf[c].to_numpy() for c in "ijs"), players)
        found = ridge_path(m, [lam]).coefficients[0] if m.sw > 0 else np.zeros(len(players))
        return pd.DataFrame({"player_id": players, "rating": found})

    refitted = sums.select("i", "j", F.posexplode("refits").alias("refit", "s")).groupBy("refit").applyInPandas(fit, "player_id string, rating double")
    errors = refitted.groupBy("player_id").agg(F.sqrt(F.var_pop("rating") * (len(present) - 1)).alias("std_error"))
    margin = 1.96 * F.col("std_error")
    return ratings.join(errors, "player_id", "left").select(
        "player_id", "RAPM", "std_error", (F.col("RAPM") - margin).alias("lower"), (F.col("RAPM") + margin).alias("upper")
    )
