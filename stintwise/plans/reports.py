"""End-to-end reports: the impact table, leaderboards, correlations,
distributions, rankings and export strings.

``prepare`` runs the one pass over the actions that every report shares: the
enriched actions are grouped into game-grain lineup facts (game, context and
ten slots) and materialised once.  Net stints, context stints, on-court
profiles and on-off impact are all roll-ups of that table, so the raw actions
are scanned and shuffled once per analysis however many reports follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.columns import player_label, sorted_unit
from stintwise.functions.formatting import number_text, percent_text
from stintwise.functions.lineage import reuse
from stintwise.functions.ranking import with_positions
from stintwise.models import ratings as R
from stintwise.models.moments import collect_moments, net_features, store_moments
from stintwise.operators.actions import enrich, with_clock_drop
from stintwise.operators.design import add_player_effects, net_model_rows, two_sided_model_rows
from stintwise.operators.lineups import GAME_DIMENSIONS, lineup_facts, roll_up
from stintwise.operators.players import impact_from_facts, profile_from_facts
from stintwise.operators.rosters import latest_rosters
from stintwise.operators.stints import (
    context_stints_from_facts,
    net_stints_from_facts,
    side_observations,
    with_known_types,
)
from stintwise.sources.league import write_report
from stintwise.sources.schemas import GAME_KEY, SLOTS

CORRELATION_METRICS = ["RAPM", "APM", "PM", "NETRTG_ON", "RECORD"]


@dataclass
class LeagueRun:
    """Shared intermediate results of one analysis of a league."""

    spark: SparkSession
    facts: DataFrame
    boxscores: DataFrame
    rosters: DataFrame | None
    cache: dict = field(default_factory=dict)

    def memo(self, key, build):
        if key not in self.cache:
            self.cache[key] = build()
        return self.cache[key]

    def net_rows(self) -> DataFrame:
        return self.memo("net_rows", lambda: reuse(net_model_rows(net_stints_from_facts(self.facts))))

    def two_sided_rows(self) -> DataFrame:
        return self.memo(
            "two_sided_rows",
            lambda: reuse(two_sided_model_rows(side_observations(with_known_types(context_stints_from_facts(self.facts))))),
        )

    def profile(self) -> DataFrame:
        return self.memo("profile", lambda: profile_from_facts(roll_up(self.facts, []), self.boxscores))

    def impact(self) -> DataFrame:
        return self.memo("impact", lambda: impact_from_facts(roll_up(self.facts, GAME_KEY)))

    def net_sums(self):
        """Net-model moments, aggregated once and kept on the cluster for every fit that needs them."""
        return self.memo("net_sums", lambda: store_moments(net_features(self.net_rows())))

    def net_moments(self):
        """Net-model moments on the driver, for leagues with few players."""
        return self.memo("net_moments", lambda: collect_moments(net_features(self.net_rows())))

    def rapm(self, lam: float) -> DataFrame:
        return self.memo(
            ("rapm", lam), lambda: R.net_rapm_ratings(self.spark, self.net_rows(), lam, self.net_sums())
        )

    def apm(self, anchor: str | None) -> DataFrame:
        return self.memo(
            ("apm", anchor), lambda: R.apm_ratings(self.spark, self.net_rows(), anchor, self.net_sums())
        )

    def two_sided(self, lam: float) -> DataFrame:
        return self.memo(
            ("two_sided", lam),
            lambda: R.two_sided_rapm_ratings(self.spark, self.two_sided_rows(), lam),
        )


def prepare(spark: SparkSession, tables: dict, **weights) -> LeagueRun:
    """Enrich the actions once and materialise the game-grain lineup facts."""
    enriched = with_clock_drop(enrich(tables["actions"], tables["games"], **weights))
    facts = reuse(lineup_facts(enriched, GAME_DIMENSIONS))
    return LeagueRun(spark, facts, tables["boxscores"], tables.get("rosters"))


def _by_rating(metric: str = "RAPM"):
    return [F.col(metric).desc_nulls_last(), F.col("player_id").asc()]


def impact_results(run: LeagueRun, lam: float = R.DEFAULT_PENALTY, anchor: str | None = None) -> DataFrame:
    """One row per player with RAPM, APM, profile and IMPACT, best RAPM first."""
    out = (
        run.rapm(lam)
        .join(run.apm(anchor), "player_id", "inner")
        .join(run.profile(), "player_id", "inner")
        .join(run.impact().select("player_id", "IMPACT"), "player_id", "left")
    )
    return out.select(
        "player_id", "RAPM", "APM", "GAMES", "W", "L", "RECORD", "MIN", "POSS", "PM", "NETRTG_tm_on", "IMPACT"
    ).orderBy(*_by_rating())


def two_sided_results(
    run: LeagueRun, lam: float = R.DEFAULT_PENALTY, anchor: str | None = None
) -> DataFrame:
    """Per player the two-sided ratings beside APM, profile and IMPACT."""
    return (
        run.two_sided(lam)
        .join(run.apm(anchor), "player_id", "inner")
        .join(run.profile(), "player_id", "inner")
        .join(run.impact().select("player_id", "IMPACT"), "player_id", "left")
    )


def _leaderboard(results: DataFrame, rosters: DataFrame, min_minutes: float, k: int, ratings: list[str]) -> DataFrame:
    latest = latest_rosters(rosters, keep_ties=True).select("player_id", "team_id", "name", "surname", "picture_url")
    joined = results.where(F.col("MIN") >= min_minutes).join(latest, "player_id", "inner")
    order = [F.col("RAPM").desc_nulls_last(), F.col("player_id").asc(), F.col("team_id").asc()]
    top = joined.orderBy(*order).limit(k)
    # The window runs over the k rows that survive the top-k, never the table.
    ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    games = F.col("GAMES").cast("double")
    return ranked.select(
        F.concat(F.col("_pos").cast("string"), F.lit(".")).alias("rank"),
        "player_id",
        "picture_url",
        player_label(F.col("name"), F.col("surname")).alias("player"),
        "GAMES",
        "RECORD",
        "MIN",
        F.try_divide(F.col("MIN"), games).alias("MPG"),
        F.try_divide(F.col("PM").cast("double"), games).alias("PM"),
        "NETRTG_tm_on",
        "IMPACT",
        *ratings,
        "_pos",
    ).orderBy("_pos").drop("_pos")


def impact_leaderboard(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    min_minutes: float = 1000.0,
    k: int = 10,
    report_path: str | None = None,
) -> DataFrame:
    """Top k players by RAPM among those with at least min_minutes."""
    board = _leaderboard(impact_results(run, lam, anchor), run.rosters, min_minutes, k, ["APM", "RAPM"])
    return write_report(board, report_path) if report_path else board


def two_sided_leaderboard(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    min_minutes: float = 1000.0,
    k: int = 10,
    report_path: str | None = None,
) -> DataFrame:
    """Top k players by two-sided RAPM, with its offensive and defensive parts."""
    board = _leaderboard(
        two_sided_results(run, lam, anchor), run.rosters, min_minutes, k, ["APM", "ORAPM", "DRAPM", "RAPM"]
    )
    return write_report(board, report_path) if report_path else board


def best_offense_defense_players(run: LeagueRun, lam: float = R.DEFAULT_PENALTY, k: int = 6) -> DataFrame:
    """The k best players by ORAPM and the k best by DRAPM (no minutes filter)."""
    base = run.two_sided(lam).join(run.profile().select("player_id", "MIN", "GAMES"), "player_id", "inner")
    boards = []
    for board, metric in [("offense", "ORAPM"), ("defense", "DRAPM")]:
        order = [F.col(metric).desc(), F.col("player_id").asc()]
        top = base.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
        boards.append(
            top.select(
                F.lit(board).alias("board"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                "player_id",
                "ORAPM",
                "DRAPM",
                "RAPM",
                "MIN",
                "GAMES",
            )
        )
    return boards[0].unionByName(boards[1])


def _metric_frame(run: LeagueRun, lam: float, anchor: str | None, min_minutes: float) -> DataFrame:
    return impact_results(run, lam, anchor).where(F.col("MIN") >= min_minutes).select(
        "player_id",
        "RAPM",
        "APM",
        F.col("PM").cast("double").alias("PM"),
        F.col("NETRTG_tm_on").alias("NETRTG_ON"),
        "RECORD",
    )


def metric_correlation_report(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    min_minutes: float = 100.0,
    report_path: str | None = None,
) -> DataFrame:
    """Pearson r and n for every pair of impact metrics, in one aggregation."""
    df = _metric_frame(run, lam, anchor, min_minutes)
    pairs = [(a, b) for i, a in enumerate(CORRELATION_METRICS) for b in CORRELATION_METRICS[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        y, x = F.col(b), F.col(a)
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("metric_a"),
                F.lit(b).alias("metric_b"),
                F.col(f"n{i}").cast("long").alias("n"),
                F.col(f"r{i}").alias("r"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    table = one.select(F.inline(rows))
    return write_report(table, report_path) if report_path else table


def _long_metrics(df: DataFrame, metrics: list[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    ).where(F.col("value").isNotNull())


def metric_distributions(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    bins: int = 20,
    min_minutes: float = 100.0,
) -> DataFrame:
    """Equal-width histogram of each metric, one row per non-empty bin."""
    long = _long_metrics(_metric_frame(run, lam, anchor, min_minutes), CORRELATION_METRICS)
    bounds = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1
    binned = long.join(F.broadcast(bounds), "metric", "inner").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    )
    counted = binned.groupBy("metric", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("players"))
    return counted.select(
        "metric",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        "players",
    )


def metric_pair_counts(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    bins: int = 20,
    min_minutes: float = 100.0,
) -> DataFrame:
    """Players per non-empty cell of every pair of metrics, each in equal-width
    bins over all its values; the scatter panels beside the correlations."""
    df = reuse(_metric_frame(run, lam, anchor, min_minutes))
    ends = df.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in CORRELATION_METRICS for f in (F.min, F.max)]).first()

    def bin_of(metric: str):
        low, high = ends[f"min_{metric}"], ends[f"max_{metric}"]
        if low is None or low == high:
            return F.when(F.col(metric).isNotNull(), F.lit(1))
        return F.least(F.floor((F.col(metric) - F.lit(low)) / F.lit((high - low) / bins)).cast("int") + 1, F.lit(bins))

    pairs = [
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.when(F.col(a).isNotNull(), bin_of(a)).alias("bin_a"), F.when(F.col(b).isNotNull(), bin_of(b)).alias("bin_b"))
        for i, a in enumerate(CORRELATION_METRICS)
        for b in CORRELATION_METRICS[i + 1 :]
    ]
    cells = df.select(F.inline(F.array(*pairs))).where("bin_a IS NOT NULL AND bin_b IS NOT NULL")
    return cells.groupBy("metric_a", "metric_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("players"))


def unit_sides(run: LeagueRun, lam: float = R.DEFAULT_PENALTY) -> DataFrame:
    """Both sides of every stint of the net model: the five-player unit, its net rating
    (label), what the ratings of all ten players lead one to expect, and the weight."""
    intercept = R.ridge_coefficients(run.net_sums(), lam).attrs["intercept"]
    known = add_player_effects(run.net_rows(), run.rapm(lam), ["RAPM"]).withColumn("expected", F.col("RAPM") + F.lit(intercept))
    sides = [
        F.struct(sorted_unit(slots).alias("unit"), (sign * F.col("label")).alias("label"), (sign * F.col("expected")).alias("expected"), "weight")
        for slots, sign in ((SLOTS[:5], F.lit(1.0)), (SLOTS[5:], F.lit(-1.0)))
    ]
    return known.select(F.inline(F.array(*sides)))


def lineup_fit(run: LeagueRun, lam: float = R.DEFAULT_PENALTY) -> DataFrame:
    """Net rating of every five-player unit against what its players' and its
    opponents' ratings lead one to expect; both sides of a stint count."""

    def mean(column: str):
        return F.sum(F.col(column) * F.col("weight")) / F.sum("weight")

    return unit_sides(run, lam).groupBy("unit").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum("weight").alias("possessions"),
        mean("label").alias("net_rating"),
        mean("expected").alias("expected"),
        (mean("label") - mean("expected")).alias("fit"),
    )


def tuned_leaderboards(
    run: LeagueRun, net_lam: float, two_sided_lam: float, anchor: str | None = None, min_minutes: float = 1000.0, k: int = 10
) -> DataFrame:
    """Both leaderboards in one table, each with the penalty of its own model."""
    net = impact_leaderboard(run, net_lam, anchor, min_minutes, k)
    two = two_sided_leaderboard(run, two_sided_lam, anchor, min_minutes, k)
    missing = F.lit(None).cast("double")
    net = net.select(F.lit("net").alias("board"), "*", missing.alias("ORAPM"), missing.alias("DRAPM"), F.lit(net_lam).alias("lambda"))
    two = two.select(F.lit("two_sided").alias("board"), "*", F.lit(two_sided_lam).alias("lambda"))
    return two.unionByName(net)


def minutes_funnel(
    run: LeagueRun, lam: float = R.DEFAULT_PENALTY, anchor: str | None = None, bucket_minutes: float = 250.0
) -> DataFrame:
    """Count, mean and sample deviation of APM and RAPM per band of minutes."""
    df = impact_results(run, lam, anchor).withColumn(
        "band_start", F.floor(F.col("MIN") / F.lit(float(bucket_minutes))) * F.lit(float(bucket_minutes))
    )
    return df.where(F.col("band_start").isNotNull()).groupBy("band_start").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("APM").alias("apm_mean"),
        F.stddev_samp("APM").alias("apm_sd"),
        F.avg("RAPM").alias("rapm_mean"),
        F.stddev_samp("RAPM").alias("rapm_sd"),
    ).select(F.col("band_start").cast("double").alias("band_start"), "players", "apm_mean", "apm_sd", "rapm_mean", "rapm_sd")


def player_rapm_ranking(run: LeagueRun, lam: float = R.DEFAULT_PENALTY, anchor: str | None = None) -> DataFrame:
    """Every player with a position by RAPM, missing ratings last."""
    results = impact_results(run, lam, anchor).select("player_id", "RAPM", "MIN")
    ranked = with_positions(results, _by_rating())
    return ranked.select("position", "player_id", "RAPM", "MIN")


def leaderboard_export_strings(
    run: LeagueRun,
    lam: float = R.DEFAULT_PENALTY,
    anchor: str | None = None,
    two_sided_lam: float | None = None,
    min_minutes: float = 1000.0,
    k: int = 10,
) -> DataFrame:
    """Both leaderboards as display strings with fixed decimals and signs."""
    net = impact_leaderboard(run, lam, anchor, min_minutes, k)
    two = two_sided_leaderboard(run, two_sided_lam or lam, anchor, min_minutes, k)

    def strings(board: DataFrame, name: str, signed: bool) -> DataFrame:
        def rating(c):
            if c in board.columns:
                return number_text(F.col(c), 2, signed).alias(c)
            return F.lit(None).cast("string").alias(c)

        return board.select(
            F.lit(name).alias("board"),
            "rank",
            "player",
            number_text(F.col("GAMES"), 0).alias("GAMES"),
            percent_text(F.col("RECORD")).alias("RECORD"),
            number_text(F.col("MIN"), 0).alias("MIN"),
            number_text(F.col("MPG"), 1).alias("MPG"),
            number_text(F.col("PM"), 1, True).alias("PM"),
            number_text(F.col("NETRTG_tm_on"), 1, True).alias("NETRTG_tm_on"),
            number_text(F.col("IMPACT"), 1, True).alias("IMPACT"),
            rating("APM"),
            rating("ORAPM"),
            rating("DRAPM"),
            rating("RAPM"),
        )

    return strings(net, "net", False).unionByName(strings(two, "two_sided", True))
