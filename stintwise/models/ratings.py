"""Player ratings from the model rows: RAPM, two-sided RAPM, APM, and the
cross-validated penalty search.

Spark aggregates the moments (see ``moments``) and keeps them; each model is
solved in a task, and only its ratings come to the driver.  Cross-validation runs one Python task per
fold: each task receives every pair's sums outside and inside its fold, fits
the whole penalty path on the former and scores it on the latter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise.functions.lineage import reuse
from stintwise.models.least_squares import weighted_least_squares
from stintwise.models.moments import (
    Moments,
    StoredMoments,
    feature_dictionary,
    fitted,
    moment_sums,
    moments_of,
    moments_over_same_pairs,
    net_features,
    store_moments,
    two_sided_features,
)
from stintwise.models.ridge import effective_parameters, held_out_error, lambda_grid, ridge_path
from stintwise.sources.schemas import SLOTS

# A penalty found by cross-validation of the two-sided model on full seasons; the
# default of the fits at a fixed penalty.
DEFAULT_PENALTY = 243.7
SIDE_SEPARATOR = ":"


def player_frame(spark: SparkSession, pdf: pd.DataFrame, schema: str) -> DataFrame:
    """A small driver-side result (rows per player or penalty) as a DataFrame,
    with missing numbers as NULL rather than NaN."""
    df = spark.createDataFrame(pdf, schema)
    return df.select(
        *[
            F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def known_weights(rows: DataFrame) -> DataFrame:
    """The rows to fit; a NULL weight is refused, as no fit could say what it left out."""
    bad = rows.where(F.col("weight").isNull()).limit(1).count()
    if bad:
        raise ValueError(
            "model rows hold a NULL weight; give games without a type one with stints.with_known_types"
        )
    return rows


def ridge_coefficients(generic_rows: DataFrame | Moments | StoredMoments, lam: float) -> pd.DataFrame:
    """(feature, coefficient) of one ridge fit, plus the intercept in .attrs.
    Takes generic model rows, or their moments when already aggregated."""
    m = store_moments(generic_rows) if isinstance(generic_rows, DataFrame) else generic_rows
    path = fitted(m, lambda m: ridge_path(m, [lam]))
    out = pd.DataFrame({"feature": m.names.astype(str), "coefficient": path.coefficients[0]})
    out.attrs["intercept"] = float(path.intercepts[0])
    out.attrs["label_scale"] = path.label_scale
    return out


def net_rapm_ratings(
    spark: SparkSession, rows: DataFrame, lam: float = DEFAULT_PENALTY, moments: Moments | StoredMoments | None = None
) -> DataFrame:
    """One weighted ridge fit of stint net rating on signed player indicators."""
    coefs = ridge_coefficients(moments if moments is not None else net_features(rows), lam)
    pdf = coefs.rename(columns={"feature": "player_id", "coefficient": "RAPM"})
    schema = "player_id string, RAPM double"
    return player_frame(spark, pdf[["player_id", "RAPM"]], schema)


def rapm_penalty_path(
    spark: SparkSession, rows: DataFrame, lambdas=None, count: int = 20, moments: Moments | StoredMoments | None = None
) -> DataFrame:
    """Net-model RAPM of every player at each penalty of a grid (by default
    `count` log-spaced values from the smallest all-zero penalty down to 1e-3
    of it), from one multi-shift solve.  Shows how far a rating depends on the
    penalty."""
    m = moments if moments is not None else store_moments(net_features(rows))
    path = fitted(m, lambda m: ridge_path(m, lambda_grid(m, count, min_ratio=1e-3) if lambdas is None else lambdas))
    k, p = path.coefficients.shape
    pdf = pd.DataFrame(
        {
            "lambda": np.repeat(path.lambdas, p),
            "player_id": np.tile(m.names.astype(str), k),
            "RAPM": path.coefficients.reshape(-1),
        }
    )
    return player_frame(spark, pdf, "lambda double, player_id string, RAPM double")


def split_sides(coefs: pd.DataFrame, separator: str = SIDE_SEPARATOR) -> pd.DataFrame:
    """Per player: ORAPM, DRAPM and their sum (NULL when a side is missing)."""
    parts = coefs["feature"].str.split(separator, n=1)
    side, player = parts.str[0], parts.str[1]
    wide = (
        pd.DataFrame({"player_id": player, "side": side, "c": coefs["coefficient"]})
        .pivot_table(index="player_id", columns="side", values="c", aggfunc="first")
        .reindex(columns=["offense", "defense"])
    )
    out = pd.DataFrame(
        {
            "player_id": wide.index.astype(str),
            "ORAPM": wide["offense"].to_numpy(dtype=float),
            "DRAPM": wide["defense"].to_numpy(dtype=float),
        }
    )
    out["RAPM"] = out["ORAPM"] + out["DRAPM"]
    return out


def two_sided_rapm_ratings(
    spark: SparkSession, rows: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Offensive and defensive RAPM from one joint ridge fit of side ratings."""
    rows = known_weights(rows)
    coefs = ridge_coefficients(two_sided_features(rows, SIDE_SEPARATOR), lam)
    out = split_sides(coefs)
    schema = "player_id string, ORAPM double, DRAPM double, RAPM double"
    return player_frame(spark, out[["player_id", "ORAPM", "DRAPM", "RAPM"]], schema)


def default_anchor(rows: DataFrame) -> str:
    """The player whose first appearance is the latest when the rows are ordered
    by their slots (NULLs last) and each row's players by slot position; the
    column a least-squares fit in first-appearance order would find aliased.

    The rows are sorted once (range-partitioned) and numbered in that order,
    so each player's first appearance is a plain minimum of a number."""
    ordered = rows.select(*SLOTS).orderBy(*[F.col(s).asc_nulls_last() for s in SLOTS])
    numbered = ordered.withColumn("_row", F.monotonically_increasing_id())
    keyed = numbered.select("_row", F.posexplode(F.array(*SLOTS)).alias("pos", "player_id")).where(
        F.col("player_id").isNotNull()
    )
    first = keyed.groupBy("player_id").agg(F.min(F.col("_row") * len(SLOTS) + F.col("pos")).alias("first"))
    row = first.orderBy(F.col("first").desc(), F.col("player_id").desc()).limit(1).collect()
    if not row:
        raise ValueError("no model rows to choose an anchor from")
    return row[0]["player_id"]


def least_squares_table(
    rows: DataFrame, anchor: str | None = None, moments: Moments | StoredMoments | None = None
) -> pd.DataFrame:
    """APM with standard errors, t statistics and p-values, one row per player."""
    if anchor is None:
        anchor = default_anchor(rows)
    m = moments if moments is not None else store_moments(net_features(rows))
    if anchor not in m.names:
        raise ValueError(f"anchor {anchor!r} is not a feature of the model rows")
    fit = fitted(m, lambda m: weighted_least_squares(m, anchor))
    out = pd.DataFrame(
        {
            "player_id": fit.names.astype(str),
            "estimate": fit.estimate,
            "std_error": fit.std_error,
            "t_value": fit.t_value,
            "p_value": fit.p_value,
        }
    )
    out["df"] = fit.df
    out.attrs["intercept"] = fit.intercept
    out.attrs["anchor"] = anchor
    return out


def apm_ratings(
    spark: SparkSession, rows: DataFrame, anchor: str | None = None, moments: Moments | StoredMoments | None = None
) -> DataFrame:
    """Adjusted plus-minus per player; NULL where the rating is not identified."""
    t = least_squares_table(rows, anchor, moments)
    pdf = t[["player_id", "estimate"]].rename(columns={"estimate": "APM"})
    return player_frame(spark, pdf, "player_id string, APM double")


def apm_standard_errors(
    spark: SparkSession, rows: DataFrame, anchor: str | None = None, moments: Moments | StoredMoments | None = None
) -> DataFrame:
    """Estimate, standard error, t and two-sided p-value per player."""
    t = least_squares_table(rows, anchor, moments)
    schema = "player_id string, estimate double, std_error double, t_value double, p_value double, df bigint"
    cols = ["player_id", "estimate", "std_error", "t_value", "p_value", "df"]
    return player_frame(spark, t[cols].astype({"df": "int64"}), schema)


_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def _fold_solver(features: int, lambdas: np.ndarray, tol: float):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = None

        def parts():
            nonlocal fold
            for batch in batches:
                fold = batch["fold"][0].as_py()
                yield tuple(batch[name].to_numpy() for name in ("i", "j", "outside", "inside"))

        found = moments_over_same_pairs(parts(), np.arange(features))
        if not found:
            return
        train, test = found
        if test.sw > 0 and train.sw > 0:
            error = held_out_error(test, ridge_path(train, lambdas, tol=tol))
            columns = [np.full(len(lambdas), fold, np.int32), lambdas, error, np.full(len(lambdas), test.sw)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=_FOLD_SCHEMA.names)

    return solve


def penalty_search(
    generic_rows: DataFrame,
    key_columns: list[str],
    folds: int,
    lambdas=None,
    count: int = 100,
    tol: float = 1e-8,
) -> pd.DataFrame:
    """Cross-validated error curve over ridge penalties.

    Folds are assigned by a hash of each observation's key, so the search is
    deterministic and needs no shuffle to draw them.  The error of a penalty is
    the held-out weighted mean squared error, averaged over folds by their
    total weight; cv_se is the weighted spread of the fold errors over
    sqrt(folds - 1).  The chosen penalty has the lowest error (the largest
    penalty on a tie).  Returns the curve, one row per penalty, sized by the grid.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    tagged = generic_rows.withColumn(
        "fold", F.pmod(F.xxhash64(*[F.col(c) for c in key_columns]), F.lit(folds)).cast("int")
    )
    names = feature_dictionary(generic_rows)
    sums = reuse(moment_sums(tagged, names, parts=("fold", folds)).withColumnRenamed("s", "sums"))

    def added(values):
        return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)

    if lambdas is None:
        # The grid needs only scalars, linear terms and the Gram diagonal.
        small = sums.where("i < 0 OR i = j").select("i", "j", added(F.col("sums")).alias("s")).toPandas()
        lambdas = lambda_grid(moments_of(*(small[c].to_numpy() for c in "ijs"), names["feature"].to_numpy()), count)
    lambdas = np.sort(np.asarray(lambdas, dtype=np.float64))[::-1]

    # Added up from the other folds, not subtracted from the total, so no rounding is left where they hold nothing.
    def scored(fold: int) -> DataFrame:
        others = F.transform("sums", lambda value, at: F.when(at == fold, 0.0).otherwise(value))
        sides = sums.select(F.lit(fold).alias("fold"), "i", "j", F.col("sums")[fold].alias("inside"), added(others).alias("outside"))
        return sides.coalesce(1).mapInArrow(_fold_solver(len(names), lambdas, tol), _FOLD_SCHEMA)

    # Each fold's task reads the stored sums, which are never copied for the folds.
    per_fold = reduce(DataFrame.unionByName, map(scored, range(folds)))
    curve = (
        per_fold.groupBy("lambda")
        .agg(
            F.sum("weight").alias("sw"),
            F.sum(F.col("weight") * F.col("error")).alias("swe"),
            F.sum(F.col("weight") * F.col("error") * F.col("error")).alias("swe2"),
            F.count(F.lit(1)).alias("folds"),
        )
        .toPandas()
    )
    if sums.is_cached:
        sums.unpersist()
    curve["cv_error"] = curve["swe"] / curve["sw"]
    spread = (curve["swe2"] - curve["swe"] ** 2 / curve["sw"]) / curve["sw"]
    curve["cv_se"] = np.sqrt(np.maximum(spread, 0.0) / np.maximum(curve["folds"] - 1, 1))
    curve = curve.sort_values("lambda", ascending=False).reset_index(drop=True)
    best = curve.sort_values(["cv_error", "lambda"], ascending=[True, False]).index[0]
    curve["chosen"] = curve.index == best
    return curve[["lambda", "cv_error", "cv_se", "folds", "chosen"]].astype({"folds": "int64"})


PENALTY_CURVE_SCHEMA = "lambda double, cv_error double, cv_se double, folds bigint, chosen boolean"


def net_penalty_search(spark: SparkSession, rows: DataFrame, folds: int = 10, lambdas=None, count: int = 100) -> DataFrame:
    """Ten-fold search over penalties for the net model."""
    curve = penalty_search(net_features(rows), SLOTS, folds, lambdas, count)
    return player_frame(spark, curve, PENALTY_CURVE_SCHEMA)


def two_sided_penalty_search(
    spark: SparkSession,
    rows: DataFrame,
    folds: int = 5,
    lambdas=None,
    count: int = 100,
) -> DataFrame:
    """Five-fold search over penalties for the two-sided model."""
    rows = known_weights(rows)
    keys = ["game_type", "game_phase", *SLOTS, "team"]
    curve = penalty_search(two_sided_features(rows, SIDE_SEPARATOR), keys, folds, lambdas, count)
    return player_frame(spark, curve, PENALTY_CURVE_SCHEMA)


def generalised_validation_curve(
    spark: SparkSession, rows: DataFrame, lambdas=None, count: int = 100, moments: Moments | StoredMoments | None = None
) -> DataFrame:
    """Score penalties of the net model without folds.

    The error on all rows is raised by the share of its freedom that a fit has used:
    gcv = mse / (1 - edf / rows) squared, with edf the effective number of parameters.  The
    lowest is chosen, the largest penalty on a tie."""
    m = moments if moments is not None else store_moments(net_features(rows))

    def scores(m: Moments) -> tuple[np.ndarray, ...]:
        grid = lambda_grid(m, count) if lambdas is None else np.sort(np.asarray(lambdas, dtype=np.float64))[::-1]
        return grid, effective_parameters(m, grid), held_out_error(m, ridge_path(m, grid))

    grid, edf, mse = fitted(m, scores)
    with np.errstate(divide="ignore", invalid="ignore"):
        gcv = mse / (1.0 - edf / m.rows) ** 2
    curve = pd.DataFrame({"step": np.arange(1, len(grid) + 1, dtype=np.int32), "lambda": grid, "edf": edf, "mse": mse, "gcv": gcv})
    curve["chosen"] = curve.index == int(np.argmin(np.where(np.isnan(gcv), np.inf, gcv)))
    return player_frame(spark, curve, "step int, lambda double, edf double, mse double, gcv double, chosen boolean")


def chosen_penalty(curve: DataFrame) -> float:
    return float(curve.where("chosen").select("lambda").first()[0])
