"""Plan shape: no Python evaluation, no cartesian products, filters and columns pushed to scans."""

import pytest

from chartflow.plans import jobs
from folders import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_tracks", "dim_artists_history", "top_artists",
                                  "mart_audio_trends", "track_artist_as_of", "unwrap_responses",
                                  "deezer_tracks", "chart_entries_exits", "quality_report",
                                  "genre_share_by_day", "weekly_chart_summary",
                                  "artist_genre_drift"])
def test_no_python_or_cartesian_nodes(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_latest_run_filter_reaches_the_scan(spark):
    plan = plan_text(jobs.latest_run_tracks(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<raw_data:string,loaded_at:timestamp_ntz,run_date:date" in plan


def test_top_one_per_key_uses_group_limit(spark):
    plan = plan_text(jobs.stg_tracks(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
