"""Tables that follow later responses.  All ids, titles and comments are made up for the tests."""

import json

from channelhouse.plans import refresh, requests, snapshots
from channelhouse.plans.ingest import ingest_channels
from channelhouse.sources.warehouse import open_warehouse, write_batch

from .landing_rows import at, channel_body, comment, comment_body, landing, page_body, simple_batch, video_body

EMPTY = '{"items": []}'


def state(spark, root):
    wh = open_warehouse(spark, root)
    return {t: sorted(map(str, wh.table(t).collect())) for t in ("channel_details", "playlist_table", "primary_table",
                                                                 "video_table", "comment_table")}


def test_a_refresh_follows_every_change_once(spark, root):
    first = simple_batch(spark, cid="UCa", videos=("v1", "v2", "v3"))
    ingest_channels(spark, landing(spark, **first), root, "b1")
    later = dict(
        channel_responses=[("UCa", None, True, at(90), channel_body("UCa", title="New name"))],
        playlist_item_pages=[("UUa", None, True, at(90), page_body("UUa", "UCa", ["v1", "v3", "v4"]))],
        video_responses=[
            ("v1", None, True, at(90), video_body("v1", title="New title", stats={"viewCount": "7"})),
            ("v2", None, True, at(90), EMPTY), ("v3", None, True, at(90), EMPTY), ("v3", None, False, at(95), "{}"),
            ("v3", None, True, at(90), video_body("v3", stats={})),
        ],
        comment_thread_pages=[("v1", None, True, at(90), comment_body([comment("c9", "v1"), comment("c8", "v2")]))],
    )
    land = landing(spark, **later)
    changed = {r.table_name: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, land, root, "r1").collect()}
    assert changed["channel_details"] == (1, 1, 1, 1) and changed["playlist_table"] == (1, 0, 0, 1)
    assert changed["primary_table"] == (3, 1, 1, 3)
    assert changed["video_table"] == (3, 3, 2, 2)
    after = state(spark, root)
    assert "New name" in after["channel_details"][0] and "New title" in after["video_table"][0]
    assert [v for v in after["video_table"] if "'v2'" in v] == [] and [c for c in after["comment_table"] if "'v2'" in c] == []
    again = refresh.refresh_warehouse(spark, land, root, "r2")
    assert all(r.removed == r.added == 0 for r in again.collect()) and state(spark, root) == after


def test_removed_videos_leave_three_tables_together(spark, root):
    ingest_channels(spark, landing(spark, **simple_batch(spark, videos=("v1", "v2", "v2"))), root, "b1")
    before = state(spark, root)
    land = landing(spark, video_responses=[
        ("v2", None, True, at(5), EMPTY), ("v1", None, True, at(5), '{"items": 3}'), ("v1", None, False, at(6), EMPTY),
        ("v9", None, True, at(5), EMPTY),
    ])
    gone = refresh.gone_videos(land.video_responses)
    new = refresh.without_videos(open_warehouse(spark, root), gone)
    write_batch(new["video_table"], root, "video_table", "p1")  # a run that stopped after one table
    assert state(spark, root) == before
    removed = refresh.prune_removed_videos(spark, land, root, "p1").collect()
    assert [(r.video_id, r.gone_at, r.video_rows, r.bridge_rows) for r in removed] == [("v2", at(5), 1, 2)]
    after = state(spark, root)
    assert len(after["video_table"]) == 1 and len(after["primary_table"]) == 1
    assert refresh.prune_removed_videos(spark, land, root, "p2").count() == 0 and state(spark, root) == after


def test_comments_of_all_pages_are_merged_once(spark, root):
    odd = comment("c3", "v1")
    page = json.dumps({"items": [comment("c1", "v1", text="edited"), 7, {"snippet": 3}, comment("c2", "v1", author=None), odd]})
    land = landing(spark, comment_thread_pages=[
        ("v1", None, True, at(0), comment_body([comment("c1", "v1", text="first"), comment("c4", "v1")])),
        ("v1", "next", True, at(3), page), ("v1", "next", True, at(3), page), ("v1", None, True, at(9), page + "}"),
    ])
    for batch in ("m1", "m2"):
        merged = refresh.upsert_comments(spark, land, root, batch).collect()
        assert sorted((r.comment_id, r.comment_text) for r in merged) == [("c1", "edited"), ("c3", "nice"), ("c4", "nice")]


def test_only_gaps_are_requested_again(spark):
    disabled = '{"error": {"code": 403, "message": "off"}}'
    land = landing(
        spark,
        channel_responses=[("UCa", None, True, at(0), channel_body("UCa")), ("UCb", None, False, at(0), "{}"),
                           ("UCb", None, False, at(0), "{}"), ("UCb", None, False, at(1), "{}")],
        playlist_item_pages=[("UUz", None, True, at(0), page_body("UUz", "UCz", ["v1", "v2"], "p2")),
                             ("UUz", "p2", False, at(1), "{}")],
        video_responses=[("v1", None, True, at(0), EMPTY), ("v2", None, True, at(0), '{"items": [')],
        comment_thread_pages=[("v1", None, False, at(0), disabled), ("v2", None, True, at(0), comment_body([], "more"))],
    )
    assert sorted(tuple(r) for r in requests.next_requests(land).collect()) == [
        ("channel_responses", "UCb", None, 2), ("comment_thread_pages", "v2", "more", 0),
        ("playlist_item_pages", "UUa", None, 0), ("playlist_item_pages", "UUz", "p2", 1), ("video_responses", "v2", None, 1),
    ]


def test_daily_views_have_no_gaps(spark):
    def seen(video, day, views):
        body = json.loads(video_body(video, stats={"viewCount": str(views)}))
        body["items"][0]["snippet"]["channelId"] = "UCa" if video != "v9" else None
        return (video, None, True, at(day * 1440), json.dumps(body))

    land = landing(spark, video_responses=[seen("v1", 0, 5), seen("v1", 3, 9), seen("v2", 1, 100), seen("v1", 0.5, 6),
                                           seen("v2", 3, 90), seen("v9", 4, 1), seen("v1", 3, 9)])
    got = [tuple(r)[2:] for r in snapshots.channel_views_daily(land).orderBy("day").collect()]
    assert got == [(1, 6, 0), (2, 106, 0), (2, 106, 0), (2, 99, -7), (2, 99, 0)]
