"""Plan shape: built-in expressions only, pruned scans, no single-partition exchange."""

import pytest

from stintwise.plans import jobs
from tests.conftest import data_dir

RELATIONAL = [
    "enrich_actions",
    "net_stints",
    "context_stints",
    "player_profile",
    "on_off_impact",
    "team_season_ratings",
    "five_man_unit_ratings",
    "player_pair_ratings",
    "action_quarantine",
    "boxscore_minutes_check",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in RELATIONAL if n != "action_quarantine"])
def test_no_python_and_no_single_partition(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "SinglePartition" not in text


def test_unused_action_columns_are_not_read(spark):
    text = plan_text(jobs.net_stints(spark, data_dir("sf0.001")))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ["x:", "y:", "opponent_id", "linked_action_number"]:
        assert unused not in schema
