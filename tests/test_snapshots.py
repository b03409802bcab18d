"""Snapshot history, velocity and merges on made-up landed responses."""

import datetime as dt

from channelhouse.plans import snapshots as sn

from .conftest import make_warehouse
from .landing_rows import at, channel_body, landing, video_body


def _responses(spark):
    def v(vid, minutes, views, likes="1"):
        return (vid, None, True, at(minutes), video_body(vid, stats={"viewCount": str(views), "likeCount": likes}))
    rows = [
        v("v1", 0, 100), v("v1", 0, 100), v("v1", 60 * 24, 100), v("v1", 60 * 48, 400),
        v("v1", 60 * 49, 400, likes="2"), v("v2", 5, 10),
        ("v3", None, True, at(1), video_body("v3", stats={"viewCount": "x"})),
    ]
    return landing(spark, video_responses=rows)


def test_view_velocity(spark):
    got = sorted((r.video_id, r.fetched_at, r.views_gained, r.views_per_day)
                 for r in sn.video_view_velocity(_responses(spark)).collect())
    assert got == [("v1", at(60 * 24), 0, 0.0), ("v1", at(60 * 48), 300, 300.0),
                   ("v1", at(60 * 49), 0, 0.0)]


def test_stats_history(spark):
    got = sorted((r.video_id, r.valid_from, r.valid_to, r.video_vc, r.video_likes, r.is_current)
                 for r in sn.video_stats_history(_responses(spark)).collect())
    assert got == [
        ("v1", at(0), at(60 * 48), 100, 1, False),
        ("v1", at(60 * 48), at(60 * 49), 400, 1, False),
        ("v1", at(60 * 49), None, 400, 2, True),
        ("v2", at(5), None, 10, 1, True),
    ]


def test_merge_video_stats_is_idempotent(spark):
    stored = make_warehouse(spark, video_table=[
        dict(video_id="v1", plid="UUx", video_name="Kept", video_vc=1, video_likes=1, video_favc=0,
             video_cmntc=0, video_duration=5),
        dict(video_id="v9", video_name="Untouched", video_vc=7),
    ]).video_table
    resp = _responses(spark).video_responses
    merged = sn.merge_video_stats(stored, resp)
    got = {r.video_id: r for r in merged.collect()}
    assert sorted(got) == ["v1", "v2", "v9"]
    assert (got["v1"].video_name, got["v1"].plid, got["v1"].video_vc, got["v1"].video_likes) == ("Kept", "UUx", 400, 2)
    assert got["v1"].video_duration == 5
    assert (got["v2"].plid, got["v2"].video_vc, got["v2"].video_duration) == (None, 10, 60)
    assert got["v9"].video_vc == 7
    again = sn.merge_video_stats(merged, resp)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_merge_channel_stats(spark):
    stored = make_warehouse(spark, channel_details=[
        dict(channel_id="UCa", channel_name="Old", channel_pat=dt.datetime(2000, 1, 1), channel_plid="UUkeep",
             channel_vc=1),
        dict(channel_id="UCa", channel_name="Old", channel_pat=dt.datetime(2000, 1, 1), channel_plid="UUkeep",
             channel_vc=1),
    ]).channel_details
    resp = landing(spark, channel_responses=[
        ("UCa", None, True, at(0), channel_body("UCa", title="New", views="55")),
        ("UCn", None, True, at(0), channel_body("UCn", title="Fresh")),
    ]).channel_responses
    got = {r.channel_id: r for r in sn.merge_channel_stats(stored, resp).collect()}
    assert (got["UCa"].channel_name, got["UCa"].channel_vc, got["UCa"].channel_plid) == ("New", 55, "UUkeep")
    assert got["UCa"].channel_pat == dt.datetime(2000, 1, 1)
    assert (got["UCn"].channel_name, got["UCn"].channel_plid) == ("Fresh", "UUn")


def test_channel_subscriber_growth(spark):
    land = landing(spark, channel_responses=[
        ("UCg", None, True, at(0), channel_body("UCg", subs="100", views="1000")),
        ("UCg", None, True, at(0), channel_body("UCg", subs="100", views="1000")),
        ("UCg", None, True, at(60 * 12), channel_body("UCg", subs="150", views="900")),
        ("UCg", None, True, at(60 * 13), channel_body("UCg", subs=None)),
        ("UCh", None, True, at(5), channel_body("UCh")),
    ])
    got = [tuple(r) for r in sn.channel_subscriber_growth(land).collect()]
    assert got == [("UCg", at(60 * 12), 50, -100, 100.0)]
