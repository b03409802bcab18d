import pytest
from pyspark.sql import functions as F

from channelhouse.operators.audit import audit_constraints
from channelhouse.plans.ingest import ingest_channel_ids, ingest_channels
from channelhouse.sources.warehouse import commit, open_warehouse, replace_tables, write_batch

from .conftest import make_warehouse
from .landing_rows import at, channel_body, landing, page_body, simple_batch


def _totals(spark, root):
    wh = open_warehouse(spark, root)
    return {t: wh.table(t).count() for t in ("channel_details", "playlist_table", "primary_table",
                                              "video_table", "comment_table")}


def _summary(df):
    return {r.table_name: (r.loaded, r.total) for r in df.collect()}


def test_empty_warehouse_is_typed(spark, root):
    wh = open_warehouse(spark, root)
    assert wh.video_table.count() == 0
    assert "video_duration" in wh.video_table.columns


def test_ingest_then_retry(spark, root):
    land = landing(spark, **simple_batch(spark))
    first = _summary(ingest_channels(spark, land, root, "b1"))
    assert first == {"channel_details": (1, 1), "playlist_table": (1, 1), "primary_table": (2, 2),
                     "video_table": (2, 2), "comment_table": (2, 2)}
    again = _summary(ingest_channels(spark, land, root, "b1"))
    assert {t: v[0] for t, v in again.items()} == dict.fromkeys(again, 0)
    other = _summary(ingest_channels(spark, land, root, "b2"))
    assert {t: v for t, v in other.items()} == {t: (0, v[1]) for t, v in first.items()}
    assert _totals(spark, root) == {t: v[1] for t, v in first.items()}
    wh = open_warehouse(spark, root)
    assert wh.playlist_table.first().playlist_name is None
    assert wh.video_table.filter(F.col("plid").isNotNull()).count() == 0


def test_restart_after_partial_write(spark, root, tmp_path):
    land = landing(spark, **simple_batch(spark))
    clean_root = str(tmp_path / "clean")
    ingest_channels(spark, land, clean_root, "b1")
    # A run that stopped after the first two tables: write them by hand.
    from channelhouse.plans.ingest import BatchPlan
    plan = BatchPlan(spark, land, open_warehouse(spark, root, exclude_batch="b1"))
    write_batch(plan.accepted, root, "channel_details", "b1")
    write_batch(plan.bridge, root, "primary_table", "b1")
    plan.release()
    assert set(_totals(spark, root).values()) == {0}
    # Another batch brings the channel whole; the stopped one then has nothing to add.
    ingest_channels(spark, land, root, "b2")
    assert _totals(spark, root) == _totals(spark, clean_root)
    ingest_channels(spark, land, root, "b1")
    assert _totals(spark, root) == _totals(spark, clean_root)


def test_a_stopped_load_ends_in_the_same_state(spark, root, tmp_path):
    land = landing(spark, **simple_batch(spark))
    rows = spark.createDataFrame([("UCx", "UUx", "v1")], "channel_id string, playlist_id string, video_id string")
    write_batch(rows, root, "primary_table", "b1")
    ingest_channels(spark, land, root, "b1")
    ingest_channels(spark, land, str(tmp_path / "clean"), "b1")
    assert _totals(spark, root) == _totals(spark, str(tmp_path / "clean"))


def test_tables_are_replaced_together(spark, root):
    ingest_channels(spark, landing(spark, **simple_batch(spark)), root, "b1")
    before = open_warehouse(spark, root)
    new = {"video_table": before.video_table.limit(1), "comment_table": before.comment_table.limit(0)}
    write_batch(new["video_table"], root, "video_table", "r1")  # stopped after the first table
    assert open_warehouse(spark, root).video_table.count() == 2
    for _ in range(2):
        replace_tables(spark, root, "r1", new)
        totals = _totals(spark, root)
        assert (totals["video_table"], totals["comment_table"], totals["primary_table"]) == (1, 0, 2)
    assert (before.video_table.count(), before.comment_table.count()) == (2, 2)
    commit(spark, root, "epoch-000000001")
    with pytest.raises(ValueError, match="stream"):
        replace_tables(spark, root, "r2", new)


def test_known_channel_and_incomplete_playlist(spark, root):
    known = simple_batch(spark, cid="UCknown")
    write_batch(spark.createDataFrame([("Old", None, None, "UUknown", 1, 1, "UCknown")],
                                      open_warehouse(spark, root).channel_details.schema),
                root, "channel_details", "b0")
    commit(spark, root, "b0", ["channel_details"])
    broken = dict(
        channel_responses=[("UCbroken", None, True, at(0), channel_body("UCbroken"))],
        playlist_item_pages=[("UUbroken", None, True, at(0), page_body("UUbroken", "UCbroken", ["x"], "gone"))],
    )
    rows = {k: known.get(k, []) + broken.get(k, []) for k in known}
    land = landing(spark, **rows)
    got = _summary(ingest_channels(spark, land, root, "b1"))
    assert {t: v[0] for t, v in got.items()} == dict.fromkeys(got, 0)
    # once the missing page lands, a later batch loads the channel
    rows["playlist_item_pages"].append(("UUbroken", "gone", True, at(9), page_body("UUbroken", "UCbroken", ["y"])))
    got = _summary(ingest_channels(spark, landing(spark, **rows), root, "b2"))
    assert got["channel_details"][0] == 1 and got["primary_table"][0] == 2


def test_video_listed_twice(spark, root):
    land = landing(spark, **simple_batch(spark, videos=("v1", "v1")))
    got = _summary(ingest_channels(spark, land, root, "b1"))
    assert got["primary_table"] == (2, 2) and got["video_table"] == (1, 1)


def test_named_channels(spark, root):
    a, b = simple_batch(spark, cid="UCa"), simple_batch(spark, cid="UCb", videos=("v9",))
    land = landing(spark, **{k: a[k] + b[k] for k in a})
    status = ingest_channel_ids(spark, land, root, "b1", [" UCa ", "UCa", "UCnone"])
    assert sorted(tuple(r) for r in status.collect()) == [("UCa", "loaded"), ("UCnone", "missing")]
    assert [r.channel_id for r in open_warehouse(spark, root).channel_details.collect()] == ["UCa"]
    again = ingest_channel_ids(spark, land, root, "b2", ["UCa"])
    assert [tuple(r) for r in again.collect()] == [("UCa", "known")]


def test_one_batch_id_with_other_channels_loads_them(spark, root):
    a, b = simple_batch(spark, cid="UCa"), simple_batch(spark, cid="UCb", videos=("v9",))
    land = landing(spark, **{k: a[k] + b[k] for k in a})
    for cid in ("UCa", "UCb", "UCb"):
        status = ingest_channel_ids(spark, land, root, "b1", [cid])
        assert [tuple(r) for r in status.collect()] == [(cid, "loaded")]
    assert sorted(r.channel_id for r in open_warehouse(spark, root).channel_details.collect()) == ["UCa", "UCb"]


def test_a_retry_without_rows_clears_its_batch(spark, root):
    rows = spark.createDataFrame([("UC1", "UU1", "v1")], "channel_id string, playlist_id string, video_id string")
    for batch in ("b1", "2026-01-01 10:00/é=%"):
        write_batch(rows, root, "primary_table", batch)
        assert open_warehouse(spark, root).primary_table.count() == 0
        commit(spark, root, batch, ["primary_table"])
        assert open_warehouse(spark, root).primary_table.count() == 1
        assert open_warehouse(spark, root, exclude_batch=batch).primary_table.count() == 0
        write_batch(rows.filter("false"), root, "primary_table", batch)
        assert open_warehouse(spark, root).primary_table.count() == 0


def test_audit_finds_planted_violations(spark):
    wh = make_warehouse(
        spark,
        channel_details=[dict(channel_id="UC1", channel_vc=3_000_000_000, channel_name="n"),
                         dict(channel_id="UC1", channel_vc=1), dict(channel_id=None)],
        playlist_table=[dict(playlist_id="UU1", channel_id="UCgone")],
        video_table=[dict(video_id="v1", video_desc="x" * 300, plid=None),
                     dict(video_id="v2", plid="UUnone")],
    )
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in audit_constraints(wh).collect()}
    assert len(got) == 27
    assert got[("channel_details", "channel_id", "primary_key")] == 3
    assert got[("channel_details", "channel_vc", "int32_range")] == 1
    assert got[("playlist_table", "channel_id", "foreign_key")] == 1
    assert got[("video_table", "plid", "foreign_key")] == 1
    assert got[("video_table", "video_desc", "max_255_chars")] == 1
    assert got[("video_table", "video_id", "primary_key")] == 0


def test_playlist_of_unknown_channel_is_refused(spark, root):
    from channelhouse.plans.ingest import load_playlists
    playlists = spark.createDataFrame([("UCghost", "UUghost")], "channel_id string, playlist_id string")
    assert load_playlists(spark, playlists, root, "b1").count() == 0


def test_long_text_and_large_counters_are_stored_in_full(spark, root):
    from channelhouse.operators import extract as ex
    from channelhouse.plans.ingest import load_channels
    long_title = "t" * 300  # made up for the test
    land = landing(spark, channel_responses=[
        ("UCbig", None, True, at(0), channel_body("UCbig", title=long_title, views="3000000000"))])
    loaded = load_channels(spark, ex.extract_channels(land.channel_responses), root, "b1").first()
    assert loaded.channel_name == long_title and loaded.channel_vc == 3_000_000_000
    again = load_channels(spark, ex.extract_channels(land.channel_responses), root, "b2")
    assert again.count() == 0
    got = {(r.column_name, r.rule): r.violations for r in audit_constraints(open_warehouse(spark, root)).collect()}
    assert got[("channel_name", "max_255_chars")] == 1 and got[("channel_vc", "int32_range")] == 1


def test_audit_of_an_empty_warehouse_lists_every_rule(spark, root):
    got = [tuple(r) for r in audit_constraints(open_warehouse(spark, root)).collect()]
    assert len(got) == 27 and all(v == 0 for *_, v in got)
    assert len({(t, c, r) for t, c, r, _ in got}) == 27
