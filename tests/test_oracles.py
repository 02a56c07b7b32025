"""Each query with a DuckDB statement of its result must match it exactly."""

import pytest

from chartflow.oracles import JSON_ORACLES, ORACLES
from chartflow.plans import jobs
from compare import assert_same
from folders import data_dir

BUILD_TIME = ("dbt_updated_at", "dbt_created_at")


JOBS_ONLY = {name for name in ORACLES if hasattr(jobs, name)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS_ONLY))
def test_query_matches_statement(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    columns = [c for c in df.columns if c not in BUILD_TIME]
    assert_same(df, ORACLES[name], root, columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JSON_ORACLES))
def test_json_query_matches_statement(spark, name, scale):
    root = data_dir(scale)
    sql, json_column = JSON_ORACLES[name]
    assert_same(getattr(jobs, name)(spark, root), sql, root, json_column=json_column)
