import datetime as dt

from channelhouse.operators.joins import channel_videos
from channelhouse.sources.warehouse import open_warehouse

from .conftest import rows

D = dt.datetime


def test_join_path(golden):
    got = sorted(rows(channel_videos(golden).select("channel_id", "video_id")))
    assert got == sorted([("UCa", "v1"), ("UCa", "v2"), ("UCb", "v3"), ("UCb", "v3"), ("UCb", "v4"),
                          ("UCc", "v5"), ("UCe", "v6")])


def test_uploads_per_year_levels(spark, golden, root):
    from channelhouse.plans.channel_stats import uploads_per_year
    got = sorted(rows(uploads_per_year(golden)), key=str)
    assert ("all", None, None, 6) in got and ("channel", "UCb", None, 2) in got
    assert ("year", "UCa", 2021, 1) in got and ("year", "UCa", 2022, 1) in got
    assert rows(uploads_per_year(open_warehouse(spark, root))) == [("all", None, None, 0)]
