"""Readers, season union and ingestion.  Ids and rows are made up for the tests."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from stintwise.operators.actions import enrich
from stintwise.operators.stints import net_stints
from stintwise.sources.league import (
    ingest_league_files,
    load_season_folder,
    read_league,
    read_league_folder,
    read_table,
    store_by_game,
    union_seasons,
    write_report,
    write_split,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.league_builder import GameLog, frames


def test_csv_columns_by_name_and_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = os.path.join(folder, "2017.csv")
    b = os.path.join(folder, "2018.csv")
    with open(a, "w") as f:
        f.write("season_id,team_id,player_id,name,surname,picture_url\n2017,AAA,007,Ann,Zed,\n")
    with open(b, "w") as f:  # same table, columns in another order
        f.write("player_id,surname,name,team_id,season_id,picture_url\n0042,Yu,Bo,BBB,2018,x.png\n")
    rows = union_seasons([read_table(spark, a, "rosters", "csv"), read_table(spark, b, "rosters", "csv")])
    got = sorted((r["season_id"], r["team_id"], r["player_id"], r["name"]) for r in rows.collect())
    assert got == [(2017, "AAA", "007", "Ann"), (2018, "BBB", "0042", "Bo")]


def test_season_folders_with_missing_values_and_reordered_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "2017": "season_id,team_id,player_id,name,surname,picture_url\n2017,AAA,007,Ann,Zed,NA\n",
        "2018": "player_id,surname,name,team_id,season_id,picture_url\n0042,Yu,NA,BBB,NA,x.png\n",
    }
    for season, content in files.items():
        os.makedirs(os.path.join(folder, season))
        with open(os.path.join(folder, season, "rosters.csv"), "w") as f:
            f.write(content)
    rosters = read_league_folder(spark, folder, ["rosters"])["rosters"]
    got = {(r["season_id"], r["team_id"], r["player_id"], r["name"], r["picture_url"]) for r in rosters.collect()}
    assert got == {(2017, "AAA", "007", "Ann", None), (None, "BBB", "0042", None, "x.png")}


def test_season_folder_keeps_text_and_counts_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Names made up to be hard to read back: quotes, a line break, outer spaces, a backslash, empty text.
    files = {
        ("2017", "teams"): 'team_id,name,city,country\n007,"He said ""go""",\" two\nlines \",NA\n008,  Žalgiris ,"",LT\n',
        ("2018", "teams"): 'country,name,team_id,city\nLT,back\\slash,007,"a, b"\nLT,back\\slash,007,"a, b"\n',
        ("2018", "games"): "tipoff,season_id,edition_id,game_id,home_team_id,away_team_id,type\n2018-03-25 02:30:00,2018,E,01,007,008,NA\n",
    }
    for (season, table), content in files.items():
        os.makedirs(os.path.join(folder, season), exist_ok=True)
        with open(os.path.join(folder, season, f"{table}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(content.replace('\\"', '"'))
    tables = read_league_folder(spark, folder)
    assert set(tables) == {"teams", "games"}
    teams = sorted(tuple(r) for r in tables["teams"].where("name <> 'back\\\\slash'").collect())
    assert teams == [("007", 'He said "go"', " two\nlines ", None), ("008", "  Žalgiris ", "", "LT")]
    assert tables["teams"].where(F.col("name") == "back\\slash").count() == 2
    assert str(tables["games"].first()["tipoff"]) == "2018-03-25 02:30:00"
    report = load_season_folder(spark, folder, os.path.join(folder, "loaded")).collect()
    got = {(r["season_id"], r["table_name"], r["column_name"]): (r["row_count"], r["null_count"], r["distinct_count"]) for r in report}
    assert len(got) == len(report) == 4 + 4 + 7
    assert got[2017, "teams", "country"] == (2, 1, 1)
    assert got[2018, "teams", "team_id"] == (2, 0, 1)
    assert got[2018, "games", "type"] == (1, 1, 0)


def test_ingest_quarantines_invalid_actions(spark):
    g = GameLog()
    for i in range(3):
        g.add("ABCDE", "FGHIJ", "TOV", "home", clock=600 - i)
    g.rows.append(dict(g.rows[0]))  # an exact repeat is kept as delivered
    orphan = dict(g.rows[1], game_id="999")
    no_type = dict(g.rows[2], action_number=50, type=None)
    t = frames(spark, g.rows + [orphan, no_type], [g.game_row()])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = {}
    for name in ["actions", "games", "boxscores", "rosters"]:
        path = os.path.join(folder, "src", f"{name}.parquet")
        t[name].write.parquet(path)
        sources[name] = [path]
    target = os.path.join(folder, "league")
    valid = ingest_league_files(spark, sources, target)
    assert valid.count() == 4
    tables = {name: spark.read.parquet(os.path.join(target, "checked_actions", f"table={name}")) for name in ("actions", "quarantine")}
    assert sorted(r["reason"] for r in tables["quarantine"].collect()) == ["no_game", "null_type"]
    assert tables["actions"].count() == valid.count() == 4
    assert spark.read.parquet(os.path.join(target, "games")).count() == 1


def test_split_write_computes_its_input_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return value * 10

    rows = spark.range(9).select("id", counted("id").alias("x"))
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    written = write_split(rows, os.path.join(folder, "split"), parity)
    assert {r.x for r in written.where("table = 'odd'").collect()} == {10, 30, 50, 70}
    assert spark.read.parquet(os.path.join(folder, "split", "table=even")).count() == 5
    assert written.where("table = 'neither'").count() == 0 and seen.value == 9
    nothing = write_split(rows.limit(0), os.path.join(folder, "empty"), parity)
    assert nothing.where("table = 'odd'").count() == 0


def test_write_report_never_replaces(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "report")
    df = spark.range(3).withColumn("x", F.col("id") * 2)
    assert write_report(df, path).count() == 3
    try:
        write_report(df, path)
        raise AssertionError("an existing report was replaced")
    except Exception as error:
        assert "already exists" in str(error).lower() or "exist" in str(error).lower()


def test_tables_stored_by_game_need_no_shuffle_within_games(spark):
    tables = read_league(spark, data_dir("sf0.001"), ["actions", "games"])
    stored = store_by_game(tables, f"test_{uuid.uuid4().hex}", buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stints = net_stints(enrich(stored["actions"], stored["games"]))
        plan = stints._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(h1" in exchanges[0]
    assert_same_rows(stints.toPandas(), net_stints(enrich(tables["actions"], tables["games"])).toPandas())
