import datetime as dt

from channelhouse.operators import extract as ex

from .landing_rows import (
    at, channel_body, collect_sorted, comment, comment_body, landing, page_body, video_body,
)


def test_first_item_wins_and_latest_record(spark):
    second = {"id": "UCother", "snippet": {}}
    land = landing(spark, channel_responses=[
        ("UCa", None, True, at(0), channel_body("UCa", title="Old", extra_item=second)),
        ("UCa", None, True, at(5), channel_body("UCa", title="New", views="12345678901")),
        ("UCa", None, True, at(5), channel_body("UCa", title="New", views="12345678901")),
    ])
    got = ex.extract_channels(land.channel_responses).collect()
    assert [(r.channel_id, r.channel_name, r.channel_vc, r.fetched_at) for r in got] == [
        ("UCa", "New", 12345678901, at(5))]
    assert got[0].channel_pat == dt.datetime(2015, 5, 5, 10, 0)


def test_channel_rejects(spark):
    land = landing(spark, channel_responses=[
        ("UCb", None, True, at(0), '{"items": []}'),
        ("UCc", None, True, at(0), '{"items": [{"id": "UCc"'),
        ("UCd", None, True, at(0), channel_body("UCd", subs=None)),
        ("UCe", None, False, at(0), '{"error": {"code": 500, "message": "x"}}'),
        ("UCf", None, True, at(0), channel_body("UCf", views="12a")),
        ("UCg", None, True, at(0), channel_body("UCg")),
    ])
    assert [r.channel_id for r in ex.extract_channels(land.channel_responses).collect()] == ["UCg"]
    reasons = collect_sorted(ex.landing_rejects(land), "request_id", "reason")
    assert reasons == [("UCb", "not_found"), ("UCc", "invalid_json"), ("UCd", "missing_field"),
                       ("UCe", "failed"), ("UCf", "bad_number")]


def _pages(pid, cid, chunks, drop=(), fail=()):
    rows, tokens = [], [None] + [f"tok{i}" for i in range(1, len(chunks))]
    for i, vids in enumerate(chunks):
        nxt = tokens[i + 1] if i + 1 < len(chunks) else None
        ok = i not in fail
        body = page_body(pid, cid, vids, nxt) if ok else '{"error": {"code": 500}}'
        if i not in drop:
            rows.append((pid, tokens[i], ok, at(10 - i), body))
    return rows


def test_playlist_chain_complete_out_of_order(spark):
    chunks = [[f"a{i}" for i in range(50)], [f"b{i}" for i in range(50)], [f"c{i}" for i in range(20)]]
    land = landing(spark, playlist_item_pages=_pages("UUx", "UCx", chunks) + _pages("UUy", "UCy", [[]]))
    got = collect_sorted(ex.assemble_playlist_pages(land.playlist_item_pages), "playlist_id", "pages",
                         "items", "complete")
    assert got == [("UUx", 3, 120, True), ("UUy", 1, 0, True)]
    assert ex.extract_playlist_videos(land.playlist_item_pages).count() == 120


def test_playlist_chain_broken(spark):
    chunks = [["a"], ["b"], ["c"]]
    pages = (_pages("UU1", "UC1", chunks, drop=(0,)) + _pages("UU2", "UC2", chunks, drop=(1,))
             + _pages("UU3", "UC3", chunks, fail=(2,)))
    land = landing(spark, playlist_item_pages=pages)
    got = collect_sorted(ex.assemble_playlist_pages(land.playlist_item_pages), "playlist_id", "complete")
    assert got == [("UU1", False), ("UU2", False), ("UU3", False)]
    assert ex.extract_playlist_videos(land.playlist_item_pages).count() == 0


def test_failed_page_then_retry_and_repeats(spark):
    pages = [
        ("UUr", None, True, at(0), page_body("UUr", "UCr", ["v1", "v1"], "t2")),
        ("UUr", None, True, at(0), page_body("UUr", "UCr", ["v1", "v1"], "t2")),
        ("UUr", "t2", False, at(1), '{"error": {"code": 500}}'),
        ("UUr", "t2", True, at(2), page_body("UUr", "UCr", ["v2"])),
    ]
    land = landing(spark, playlist_item_pages=pages)
    assert collect_sorted(ex.extract_playlist_videos(land.playlist_item_pages), "video_id") == [
        ("v1",), ("v1",), ("v2",)]


def test_videos(spark):
    listed = spark.createDataFrame([("v1",), ("v2",), ("v3",), ("v4",), ("v5",)], "video_id string")
    land = landing(spark, video_responses=[
        ("v1", None, True, at(0), video_body("v1", stats={})),
        ("v2", None, True, at(0), video_body("v2", stats=None)),
        ("v3", None, True, at(0), video_body("v3", stats={"viewCount": "abc"})),
        ("v4", None, True, at(0), '{"items": []}'),
        ("v5", None, True, at(0), video_body("v5", duration="P1DT2H", stats={"viewCount": "7", "likeCount": "2"})),
        ("v5", None, True, at(1), video_body("v5", duration="P1DT2H", stats={"viewCount": "9"})),
        ("v9", None, True, at(0), video_body("v9", stats={})),
    ])
    got = {r.video_id: r for r in ex.extract_videos(land.video_responses, listed).collect()}
    assert sorted(got) == ["v1", "v5"]
    assert (got["v1"].video_vc, got["v1"].video_likes, got["v1"].video_favc, got["v1"].video_cmntc) == (0, 0, 0, 0)
    assert (got["v5"].video_vc, got["v5"].video_likes, got["v5"].video_duration) == (9, 0, 7200)
    assert got["v5"].video_pubat == dt.datetime(2022, 3, 4, 5, 6, 7, 123456)
    reasons = collect_sorted(ex.landing_rejects(land), "request_id", "reason")
    assert reasons == [("v2", "missing_field"), ("v3", "bad_number")]


def test_comments(spark):
    listed = spark.createDataFrame([("va",), ("vb",), ("vc",)], "video_id string")
    first_a = [comment(f"a{i}", "va") for i in range(50)]
    items_b = [comment("b1", "vb"), comment("b2", "vb"), comment("b3", "vb", author=None),
               comment("b4", "vb"), comment("b5", "vb")]
    land = landing(spark, comment_thread_pages=[
        ("va", None, True, at(0), comment_body(first_a, "n2")),
        ("va", "n2", True, at(1), comment_body([comment(f"x{i}", "va") for i in range(10)])),
        ("vb", None, True, at(0), comment_body(items_b)),
        ("vc", None, False, at(0), '{"error": {"code": 403}}'),
        ("vz", None, True, at(0), comment_body([comment("z1", "vz")])),
    ])
    got = ex.extract_comments(land.comment_thread_pages, listed)
    ids = sorted(r.comment_id for r in got.collect())
    assert ids == sorted([f"a{i}" for i in range(50)] + ["b1", "b2"])


def test_normalize_durations(spark):
    land = landing(spark, video_responses=[
        ("v1", None, True, at(0), video_body("v1", duration="PT4M13S", stats={})),
        ("v2", None, True, at(0), video_body("v2", duration="P0D", stats={})),
        ("v3", None, True, at(0), video_body("v3", duration="PT4M13S", stats={})),
    ])
    assert collect_sorted(ex.normalize_durations(land.video_responses), "duration_text", "seconds") == [
        ("P0D", None), ("PT4M13S", 253)]


def test_body_syntax_is_strict(spark):
    from channelhouse.sources.landing import parse_body
    from channelhouse.sources.schemas import LANDING_SCHEMA
    bodies = {  # made up to be well-formed or not
        '{"items": []}]}': False, '{"items": []}]} junk': False, '{"items": []},"end"]': False, '{"items": []} ': True,
        '{"items": []}': True, '{"items":[{"id":"a","snippet":"x"}]}': True, '{"items": []} xx{': False,
        '{"items": []}{"items"': False, "{'items': []}": False, '{"items": []}, {"items": []}': False, '{"items": [': False,
    }
    rows = [(str(i), None, True, None, b) for i, b in enumerate(bodies)]
    got = parse_body(spark.createDataFrame(rows, LANDING_SCHEMA), "channel_responses").collect()
    assert {r.body: r.valid for r in got} == bodies
