"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

import pytest

from stintwise.plans import jobs
from stintwise.reference_sql import reference_queries
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_dir

QUERIES = sorted(reference_queries())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_frame(reference_queries()[name], folder)
    assert_same_rows(got, want)
