"""Streaming jobs fed file by file, stopped and restarted from their checkpoints.

All landed rows are made up for the tests."""

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from channelhouse import jobs
from channelhouse.plans.ingest import ingest_channels
from channelhouse.sources.schemas import LANDING_TABLES
from channelhouse.sources.warehouse import open_warehouse
from channelhouse.streaming import comment_counts as cc
from channelhouse.streaming import trending as tr
from channelhouse.streaming.ingest import fold_epoch, start_stream_ingest, stream_summary
from channelhouse.streaming.sources import landing_stream

from .landing_rows import at, comment, comment_body, landing, page_body, simple_batch, video_body

COLS = ["request_id", "page_token", "ok", "fetched_at", "body"]


def land_file(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    arrays = list(zip(*rows)) if rows else [[] for _ in COLS]
    table = pa.table({
        "request_id": pa.array(arrays[0], pa.string()), "page_token": pa.array(arrays[1], pa.string()),
        "ok": pa.array(arrays[2], pa.bool_()), "fetched_at": pa.array(arrays[3], pa.timestamp("us")),
        "body": pa.array(arrays[4], pa.string()),
    })
    pq.write_table(table, str(folder / name))


def test_hourly_comment_counts_restart(spark, tmp_path):
    src, out, ck = tmp_path / "pages", str(tmp_path / "out"), str(tmp_path / "ck")
    first = [
        ("v1", None, True, at(0), comment_body([comment("a", "v1", when="2024-01-01T10:05:00Z"),
                                                comment("b", "v1", when="2024-01-01T10:55:00Z")])),
        ("v1", None, True, at(1), comment_body([comment("a", "v1", when="2024-01-01T10:05:00Z")])),
        ("v2", None, False, at(1), '{"error": {"code": 403}}'),
    ]
    land_file(src, "part-1.parquet", first)
    cc.start_hourly_comment_counts(landing_stream(spark, str(src)), out, ck, available_now=True).awaitTermination()
    second = [("v1", "p2", True, at(9), comment_body([comment("c", "v1", when="2024-01-01T09:59:59Z"),
                                                     comment("b", "v1", when="2024-01-01T10:55:00Z")]))]
    land_file(src, "part-2.parquet", second)
    cc.start_hourly_comment_counts(landing_stream(spark, str(src)), out, ck, available_now=True).awaitTermination()
    got = sorted((r.video_id, r.hour.hour, r.comments) for r in cc.hourly_comment_counts(spark, out).collect())
    assert got == [("v1", 9, 1), ("v1", 10, 2)]


def test_trending_updates_late_days(spark, tmp_path):
    src, out, ck = tmp_path / "videos", str(tmp_path / "out"), str(tmp_path / "ck")

    def snap(vid, minutes, views):
        return (vid, None, True, at(minutes), video_body(vid, stats={"viewCount": str(views)}))

    day = 24 * 60
    land_file(src, "part-1.parquet", [snap("a", 0, 10), snap("b", 0, 10), snap("a", day, 50),
                                      snap("b", day, 30), snap("a", day + 5, 60)])
    tr.start_trending_days(landing_stream(spark, str(src)), out, ck, available_now=True).awaitTermination()
    # a late snapshot of day 2 for b, landed afterwards
    land_file(src, "part-2.parquet", [snap("b", day + 9, 95), snap("c", 2 * day, 1)])
    tr.start_trending_days(landing_stream(spark, str(src)), out, ck, available_now=True).awaitTermination()
    got = [tuple(r) for r in tr.trending_videos_daily(spark, out).orderBy("day", "rank").collect()]
    d2 = at(day).date()
    assert got == [(d2, 1, "b", 85), (d2, 2, "a", 50)]


def test_comments_count_with_the_values_they_landed_with_first(spark, tmp_path):
    src, out = tmp_path / "pages", str(tmp_path / "out")
    hours = {5: "12", 1: "10", 3: "11"}
    land_file(src, "part-1.parquet", [
        (f"v{n}", None, True, at(n), comment_body([comment("a", f"v{n}", when=f"2024-01-01T{hour}:05:00Z")]))
        for n, hour in hours.items()
    ])
    cc.start_hourly_comment_counts(landing_stream(spark, str(src)), out, str(tmp_path / "ck"), available_now=True).awaitTermination()
    assert [(r.video_id, r.hour.hour, r.comments) for r in cc.hourly_comment_counts(spark, out).collect()] == [("v1", 10, 1)]


def test_comment_counts_of_a_table_of_several_files(spark, tmp_path):
    pages = [(f"v{n}", None, True, at(n), comment_body([comment(f"c{n}", f"v{n}", when="2024-01-01T10:05:00Z")])) for n in range(3)]
    land_file(tmp_path / "one", "comment_thread_pages.parquet", pages)
    for n, page in enumerate(pages):
        land_file(tmp_path / "many" / "comment_thread_pages.parquet", f"part-{n}.parquet", [page])
    for folder in ("one", "many"):
        got = jobs.hourly_comment_counts_stream(spark, str(tmp_path / folder)).collect()
        assert sorted((r.video_id, r.comments) for r in got) == [("v0", 1), ("v1", 1), ("v2", 1)]


def test_trending_videos_of_a_table_of_several_files(spark, tmp_path):
    day = 24 * 60
    for n, views in enumerate((10, 50, 70)):
        land_file(tmp_path / "video_responses.parquet", f"part-{n}.parquet",
                  [("a", None, True, at(n * day), video_body("a", stats={"viewCount": str(views)}))])
    got = jobs.trending_videos_daily(spark, str(tmp_path)).orderBy("day").collect()
    assert [(r.day, r.rank, r.video_id, r.gain) for r in got] == [
        (at(day).date(), 1, "a", 40), (at(2 * day).date(), 1, "a", 20),
    ]


def test_stream_ingest_matches_batch(spark, tmp_path):
    batch = simple_batch(spark, cid="UCs", videos=("v1", "v2", "v3"))
    # the playlist arrives in two pages; the second lands with the second file
    batch["playlist_item_pages"] = [
        ("UUs", None, True, at(1), page_body("UUs", "UCs", ["v1", "v2"], "next")),
        ("UUs", "next", True, at(2), page_body("UUs", "UCs", ["v3"])),
    ]
    first = {t: [r for r in batch[t] if r[1] != "next"] for t in LANDING_TABLES}
    second = {t: [r for r in batch[t] if r[1] == "next"] for t in LANDING_TABLES}
    root, archive, ck = str(tmp_path / "wh"), str(tmp_path / "archive"), str(tmp_path / "ck")
    for part, rows in (("part-1.parquet", first), ("part-2.parquet", second)):
        for t in LANDING_TABLES:
            land_file(tmp_path / "landing" / t, part, rows[t])
        streams = {t: landing_stream(spark, str(tmp_path / "landing" / t)) for t in LANDING_TABLES}
        start_stream_ingest(spark, streams, root, archive, ck, available_now=True).awaitTermination()
    batch_root = str(tmp_path / "batch")
    want = {r.table_name: r.total for r in ingest_channels(spark, landing(spark, **batch), batch_root, "b1").collect()}
    got = {r.table_name: (r.loaded, r.total) for r in stream_summary(spark, root).collect()}
    assert {t: v[1] for t, v in got.items()} == want
    assert want["primary_table"] == 3 and want["video_table"] == 3
    for t in ("video_table", "comment_table"):
        a = open_warehouse(spark, root).table(t).orderBy(F.col(open_warehouse(spark, root).table(t).columns[0]))
        b = open_warehouse(spark, batch_root).table(t).orderBy(F.col(a.columns[0]))
        assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_stream_ingest_loads_late_videos_and_comments(spark, tmp_path):
    batch = simple_batch(spark, cid="UCt", videos=("w1", "w2"))
    late_ids = {"w2"}
    first = {t: [r for r in batch[t] if not (t != "channel_responses" and t != "playlist_item_pages"
                                             and (r[0] in late_ids or t == "comment_thread_pages"))]
             for t in LANDING_TABLES}
    second = {t: [r for r in batch[t] if r not in first[t]] for t in LANDING_TABLES}
    assert second["video_responses"] and second["comment_thread_pages"]
    root, archive, ck = str(tmp_path / "wh"), str(tmp_path / "archive"), str(tmp_path / "ck")
    for part, rows in (("part-1.parquet", first), ("part-2.parquet", second)):
        for t in LANDING_TABLES:
            land_file(tmp_path / "landing" / t, part, rows[t])
        streams = {t: landing_stream(spark, str(tmp_path / "landing" / t)) for t in LANDING_TABLES}
        start_stream_ingest(spark, streams, root, archive, ck, available_now=True).awaitTermination()
    batch_root = str(tmp_path / "batch")
    ingest_channels(spark, landing(spark, **batch), batch_root, "b1").collect()
    for t in ("channel_details", "playlist_table", "primary_table", "video_table", "comment_table"):
        a = open_warehouse(spark, root).table(t)
        b = open_warehouse(spark, batch_root).table(t)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), t


def test_stream_ingest_follows_a_changed_playlist(spark, tmp_path):
    batch = simple_batch(spark, cid="UCr", videos=("v1", "v2"))
    pages = {"first": [("UUr", None, True, at(1), page_body("UUr", "UCr", ["v1"]))],
             "again": [("UUr", None, True, at(50), page_body("UUr", "UCr", ["v2"]))],
             "broken": [("UUr", None, True, at(90), page_body("UUr", "UCr", ["v2"], "gone"))]}
    root, archive, ck = str(tmp_path / "wh"), str(tmp_path / "archive"), str(tmp_path / "ck")
    landed = {t: [] for t in LANDING_TABLES}
    for part, rows in pages.items():
        new = {t: batch[t] if part == "first" else [] for t in LANDING_TABLES} | {"playlist_item_pages": rows}
        for t in LANDING_TABLES:
            landed[t] = landed[t] + new[t]
            land_file(tmp_path / "landing" / t, f"{part}.parquet", new[t])
        streams = {t: landing_stream(spark, str(tmp_path / "landing" / t)) for t in LANDING_TABLES}
        start_stream_ingest(spark, streams, root, archive, ck, available_now=True).awaitTermination()
        at_once = str(tmp_path / part)
        ingest_channels(spark, landing(spark, **landed), at_once, "b1")
        for t in ("channel_details", "playlist_table", "primary_table", "video_table", "comment_table"):
            a, b = open_warehouse(spark, root).table(t), open_warehouse(spark, at_once).table(t)
            assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), (part, t)
        assert open_warehouse(spark, root).video_table.count() == (0 if part == "broken" else 1)


def test_unreadable_state_stops_the_stream(spark, tmp_path):
    state = tmp_path / "state"
    (state / "epoch=0").mkdir(parents=True)
    (state / "epoch=0" / "part-0.parquet").write_text("not Parquet; made up for the test")
    batch = landing(spark, **simple_batch(spark)).channel_responses.withColumn("source", F.lit("channel_responses"))
    with pytest.raises(Exception, match="part-0.parquet"):
        fold_epoch(spark, batch, str(state), 1).channel_responses.collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reduced_landing_extracts_the_same(spark, data_dir, folder):
    import os

    from channelhouse.operators import extract as ex
    from channelhouse.sources.landing import read_landing
    from channelhouse.streaming.ingest import reduce_landing

    full = read_landing(spark, os.path.join(data_dir, folder))
    small = reduce_landing(full)

    def extracted(land):
        channels = ex.extract_channels(land.channel_responses)
        complete = ex.assemble_playlist_pages(land.playlist_item_pages).filter("complete")
        bridge = ex.extract_playlist_videos(land.playlist_item_pages)
        listed = ex.list_channel_videos(ex.extract_playlists(channels), bridge)
        return [channels, complete, bridge, ex.extract_videos(land.video_responses, listed),
                ex.extract_comments(land.comment_thread_pages, listed)]

    for a, b in zip(extracted(full), extracted(small)):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert small.video_responses.count() < full.video_responses.count()
