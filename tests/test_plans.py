"""Physical-plan properties of the jobs on the shared tables."""

import os
import re

import pytest

from channelhouse import jobs
from channelhouse.operators import extract as ex
from channelhouse.sources.landing import read_landing


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan_of(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["videos_with_channels", "channel_with_most_videos", "most_viewed_videos", "comment_counts",
           "most_liked_video", "video_likes", "channel_views", "videos_published_in_year",
           "average_duration_by_channel", "most_commented_videos", "channel_scorecard", "like_rate_ranking",
           "top_videos_per_channel", "upload_cube", "requests_per_channel", "comment_sessions"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_row_python(spark, tables, name):
    plan = plan_of(spark, tables, name)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["channel_with_most_videos", "most_viewed_videos", "most_liked_video",
                                  "most_commented_videos"])
def test_top_n_is_a_per_task_top_n(spark, tables, name):
    assert "TakeOrderedAndProject" in plan_of(spark, tables, name)


def test_year_range_reaches_the_scan(spark, tables):
    plan = plan_of(spark, tables, "videos_published_in_year")
    assert re.search(r"PushedFilters: \[IsNotNull\(video_pubat\), GreaterThanOrEqual\(video_pubat", plan)


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(spark, tables, "most_commented_videos")
    assert "ReadSchema: struct<video_id:string,video_name:string,video_cmntc:bigint>" in plan


def test_per_channel_top_k_limits_before_the_shuffle(spark, tables):
    plan = plan_of(spark, tables, "top_videos_per_channel")
    final = plan.index("WindowGroupLimit")
    shuffle = plan.index("Exchange hashpartitioning(channel_id", final)
    partial = plan.index("WindowGroupLimit", shuffle)
    assert "Final" in plan[final:shuffle] and "Partial" in plan[partial:partial + 300]


def test_each_landed_body_is_parsed_for_syntax_and_for_fields_only(spark, tables):
    rejects = ex.landing_rejects(read_landing(spark, tables))
    plan = rejects._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 8


def test_text_pipeline_runs_python_once(spark, tables):
    for name in ("comment_word_counts", "comment_search", "repeated_comment_texts"):
        assert plan_of(spark, tables, name).count("ArrowEvalPython") == 1, name


def ancestors(lines, i):
    """The operators above a line of a plan, nearest first."""
    depth = {n: re.match(r"[ :+-]*", line).end() for n, line in enumerate(lines)}
    for n in range(i - 1, -1, -1):
        if depth[n] < depth[i]:
            i = n
            yield lines[n]


@pytest.mark.parametrize("name", ["extract_videos", "extract_comments", "video_view_velocity", "video_stats_history"])
def test_only_standing_bodies_leave_their_task(spark, tables, name):
    lines = plan_of(spark, tables, name).split("\n")
    for i, line in enumerate(lines):
        if re.search(r"FileScan parquet \[[^]]*\bbody#", line):
            above = list(ancestors(lines, i))
            semi = next(n for n, op in enumerate(above) if "LeftSemi" in op)
            shuffle = next((n for n, op in enumerate(above) if "Exchange" in op), len(above))
            assert semi < shuffle
