"""Readers, ingestion and report sinks for the league tables.

Every read applies the declared schema, so columns are matched by name and
ids stay text.  Files of several seasons are read one by one and combined with
``unionByName``, which can never swap two reordered columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.sources.schemas import ACTION_KEY, GAME_KEY, SCHEMAS

TABLES = ["actions", "games", "boxscores", "rosters", "teams"]


def read_table(spark: SparkSession, path: str | list[str], table: str, fmt: str = "parquet", **options) -> DataFrame:
    """One table from one path, or from files that are alike, with its declared schema.

    Parquet and ORC columns are matched by name through the schema.  CSV is
    read as text with its header, then each declared column is picked by name
    and cast, so a file with reordered columns reads correctly.  NA is NULL
    unless the option nullValue says otherwise.
    """
    schema = SCHEMAS[table]
    if fmt == "csv":
        raw = spark.read.options(**{"header": True, "nullValue": "NA", **options}).csv(path)
        present = set(raw.columns)
        cols = [
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        return raw.select(*cols)
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def union_seasons(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate per-season frames by column name, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("no input frames")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_league(spark: SparkSession, path: str, tables: Iterable[str] = TABLES, fmt: str = "parquet") -> dict:
    """The league tables stored as ``<path>/<table>.<fmt>``."""
    return {t: read_table(spark, os.path.join(path, f"{t}.{fmt}"), t, fmt) for t in tables}


def read_league_seasons(spark: SparkSession, paths: dict, fmt: str = "parquet", **options) -> dict:
    """Tables given as lists of files (for example one per season), each file
    read with the declared schema and the lists combined by column name."""
    return {t: union_seasons(read_table(spark, p, t, fmt, **options) for p in files) for t, files in paths.items()}


#: How season files write text: quotes are doubled, and text may span lines and keep outer spaces.
CSV_TEXT = {"multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def season_files(spark: SparkSession, folder: str, fmt: str = "csv") -> dict[str, dict[str, list[str]]]:
    """Table -> season -> files of ``<folder>/<season>/<table>.<fmt>``, which may be a file or a folder of parts."""
    parts = [F.regexp_extract("path", rf"([^/]+)/([^/]+)\.{fmt}(/[^/]*)?$", group) for group in (1, 2)]
    # Lists the files only: their content is a column that is not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    found: dict[str, dict[str, list[str]]] = {}
    for season, table, path in files.select(*parts, "path").orderBy("path").collect():
        found.setdefault(table, {}).setdefault(season, []).append(path)
    return found


def read_league_folder(
    spark: SparkSession, folder: str, tables: Iterable[str] = TABLES, fmt: str = "csv", season_column: str | None = None, **options
) -> dict:
    """The league tables of all seasons, stored as ``<folder>/<season>/<table>.<fmt>``.

    Files may order their columns differently from season to season.  With
    `season_column`, a column of that name tells each row's season folder.  A table
    without files in any season is left out."""
    out = {}
    found = season_files(spark, folder, fmt)
    for table in tables:
        frames = []
        for season, files in found.get(table, {}).items():
            frame = read_table(spark, files, table, fmt, **{**(CSV_TEXT if fmt == "csv" else {}), **options})
            frames.append(frame.withColumn(season_column, F.lit(season)) if season_column else frame)
        if frames:
            out[table] = union_seasons(frames)
    return out


def column_counts(tables: dict[str, DataFrame], by: str) -> DataFrame:
    """Rows, NULLs and different values of every column, per table and value of `by`.

    Equal values are counted together first, so a frequent one never fills a task."""
    counts = []
    for name, df in tables.items():
        columns = [f for f in df.schema.fields if f.name != by]
        # Adding 0 makes -0.0 and 0.0 one value.
        texts = [(F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name)).cast("string") for f in columns]
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text.alias("value")) for f, text in zip(columns, texts, strict=True)])
        values = df.select(by, F.inline(cells)).groupBy(by, "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(
            values.groupBy(by, F.lit(name).alias("table_name"), "column_name").agg(
                F.sum("rows").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            )
        )
    return union_seasons(counts)


def load_season_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of season files by its path, write each table under `target` and
    report what arrived: rows, NULLs and different values per season, table and column."""
    loaded = read_league_folder(spark, folder, season_column="season_folder")
    written = {name: write_report(df, os.path.join(target, name), partition_by=["season_folder"]) for name, df in loaded.items()}
    return column_counts(written, "season_folder").select(
        F.col("season_folder").cast("int").alias("season_id"), "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )


def store_by_game(tables: dict[str, DataFrame], prefix: str, buckets: int = 200) -> dict[str, DataFrame]:
    """Store tables that have the game key as catalogue tables `<prefix>_<table>`, bucketed by game.

    All rows of a game then lie in one bucket of each table, so de-duplication, joins and
    per-game windows over them need no shuffle, however often they run.  Choose `buckets` so
    that one holds a task's worth of rows.  Returns the stored tables; they are found again
    by name.  An existing table is not replaced."""
    stored = {}
    for name, df in tables.items():
        # One file per bucket: the rows are dealt to the buckets' tasks before they are written.
        by_game = df.repartition(buckets, *GAME_KEY)
        by_game.write.bucketBy(buckets, *GAME_KEY).sortBy(*GAME_KEY).saveAsTable(f"{prefix}_{name}")
        stored[name] = df.sparkSession.table(f"{prefix}_{name}")
    return stored


def write_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table to a new path and return it read back.

    The path must not exist yet: nothing already stored is ever replaced.
    Reading the written table back cuts the lineage of what follows.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    back = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return back.select(*df.columns)


def write_split(df: DataFrame, path: str, table: Column, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to several tables in one pass: each row to ``<path>/table=<name>``, as `table` names it.

    The input is computed once and each row stored once.  Returns all tables read back, with
    the column `table`: a filter on it reads the files of that table alone, and finds no rows,
    rather than no path, where nothing was written to it."""
    return write_report(df.withColumn("table", table), path, partition_by=["table", *(partition_by or [])])


def action_problems(actions: DataFrame, games: DataFrame) -> DataFrame:
    """Actions with the reason they fail validation, or NULL when valid.

    A required column that is NULL, then a game key absent from games.  The
    game lookup is a left join on the game key (hash-partitioned at scale,
    broadcast by Spark when games is small)."""
    keys = games.select(*GAME_KEY).distinct().withColumn("_known", F.lit(True))
    checks = [(F.col(c).isNull(), f"null_{c}") for c in ACTION_KEY + ["period", "remaining_period_time", "type"]]
    reason = None
    for cond, label in checks:
        reason = (F.when if reason is None else reason.when)(cond, F.lit(label))
    reason = reason.when(F.col("_known").isNull(), F.lit("no_game"))
    # Rows with a NULL key part are invalid anyway; keeping them out of the
    # join stops them from piling into the single partition of the NULL key.
    keyed = F.lit(True)
    for c in GAME_KEY:
        keyed = keyed & F.col(c).isNotNull()
    joined = actions.where(keyed).join(keys, GAME_KEY, "left")
    unkeyed = actions.where(~keyed).withColumn("_known", F.lit(None).cast("boolean"))
    return joined.unionByName(unkeyed).withColumn("reason", reason).drop("_known")


def ingest_league_files(
    spark: SparkSession,
    sources: dict,
    target: str,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Load every season's files of the five tables, validate the actions and
    write the league tables.

    sources maps each table name to its list of files.  Tables are written
    under ``target/<table>`` partitioned by season (teams have no season).
    Actions are written in one pass to ``target/checked_actions``: valid ones to
    ``table=actions``, the others with a reason to ``table=quarantine``.  Returns the
    valid actions, read back from the written table, with exact repeated rows
    kept as delivered.
    """
    tables = read_league_seasons(spark, sources, fmt, **options)
    for name in ["games", "boxscores", "rosters", "teams"]:
        if name in tables:
            part = ["season_id"] if "season_id" in tables[name].columns else None
            write_report(tables[name], os.path.join(target, name), partition_by=part)
    games = spark.read.parquet(os.path.join(target, "games"))
    checked = action_problems(tables["actions"], games)
    table = F.when(F.col("reason").isNull(), "actions").otherwise("quarantine")
    written = write_split(checked, os.path.join(target, "checked_actions"), table, partition_by=["season_id"])
    valid = written.where(F.col("table") == "actions")
    cols = [f.name for f in SCHEMAS["actions"].fields]
    return valid.select(*[F.col(c).cast(SCHEMAS["actions"][c].dataType) for c in cols])
