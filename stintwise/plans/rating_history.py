"""Ratings as they stood at the end of each month of play."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.lineage import reuse, stored
from stintwise.models.moments import feature_dictionary, moment_sums, moments_over_same_pairs, net_features
from stintwise.models.ratings import DEFAULT_PENALTY
from stintwise.models.ridge import ridge_path
from stintwise.operators.design import net_model_rows
from stintwise.operators.stints import net_stints_from_facts
from stintwise.operators.lineups import roll_up
from stintwise.plans.reports import LeagueRun
from stintwise.sources.schemas import GAME_KEY, SLOTS


def _stints_over_time(facts: DataFrame, months: int) -> DataFrame:
    """Every stint's totals after each month in which it grew.

    They hold from month `since` up to, not including, month `until`."""
    grown = roll_up(facts, ["since"])
    totals = [c for c in grown.columns if c not in ("since", *SLOTS)]
    in_order = Window.partitionBy(*SLOTS).orderBy("since")  # at most one row per month
    until = F.coalesce(F.lead("since").over(in_order), F.lit(months)).alias("until")
    return grown.select("since", until, *SLOTS, *[F.sum(c).over(in_order).alias(c) for c in totals])


def rating_history(run: LeagueRun, games: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Every player's RAPM at the end of each month, from all games up to then, and the
    possessions behind it.

    Most stints never come back, so the model's sums are formed once for each span of
    months in which a stint stays as it is.  Each pair of players then gets a column for
    every month, the sum of the spans that it lies in, and one task fits one month from
    its column alone.  Games without a tip-off time are left out."""
    month = F.trunc(F.col("tipoff").cast("date"), "month")
    dated = games.select(*GAME_KEY, month.alias("month")).where("month IS NOT NULL").distinct()
    months = sorted(row[0] for row in dated.select("month").distinct().collect())
    schema = "month date, player_id string, RAPM double, possessions double"
    if not months:
        return run.spark.createDataFrame([], schema)
    since = F.array_position(F.array(*map(F.lit, months)), F.col("month")).cast("int") - 1
    facts = run.facts.join(dated.select(*GAME_KEY, since.alias("since")), GAME_KEY)

    span = ["since", "until"]
    stints = net_stints_from_facts(_stints_over_time(facts, len(months)), span)
    rows = reuse(net_features(net_model_rows(stints, by=span)).select(*span, "features", "label", "weight"))
    names = feature_dictionary(rows)
    players = names["feature"].to_numpy().astype(str)
    spans = moment_sums(rows, names, by=span).groupBy("i", "j").agg(F.collect_list(F.struct(*span, "s")).alias("spans"))

    def sum_at(month: int):
        lasting = F.filter("spans", lambda x: (x["since"] <= month) & (x["until"] > month))
        return F.aggregate(lasting, F.lit(0.0), lambda total, x: total + x["s"]).alias(f"s{month}")

    sums = stored(spans.select("i", "j", *map(sum_at, range(len(months)))))

    def fitted_at(month: int) -> DataFrame:
        columns = ["i", "j", f"s{month}"]

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for m in moments_over_same_pairs((tuple(batch[name].to_numpy() for name in columns) for batch in batches), players):
                seen = np.flatnonzero(m.gram.diagonal)  # an indicator is 1 or -1, so its square sums up the weights
                rating = ridge_path(m, [lam]).coefficients[0][seen]
                found = [pa.array([months[month]] * len(seen), pa.date32()), pa.array(players[seen]), pa.array(rating), pa.array(m.gram.diagonal[seen])]
                yield pa.RecordBatch.from_arrays(found, ["month", "player_id", "RAPM", "possessions"])

        return sums.select(columns).where(F.col(f"s{month}") != 0).coalesce(1).mapInArrow(fit, schema)

    return reduce(DataFrame.unionByName, map(fitted_at, range(len(months))))
