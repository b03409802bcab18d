"""Approximate, sampled and learned results checked against exact ones on the shared tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from channelhouse.operators.joins import channel_video_set
from channelhouse.plans import comments as cm
from channelhouse.plans import models
from channelhouse.sources.warehouse import read_tables

from .conftest import make_warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, request.param))


def test_approx_commenters_within_five_percent(wh):
    exact = {r.channel_id: r.commenters for r in cm.distinct_commenters_per_channel(wh).collect()}
    approx = {r.channel_id: r.approx_commenters for r in cm.approx_distinct_commenters(wh).collect()}
    assert set(approx) == {c for c, n in exact.items() if n > 0}
    for c, est in approx.items():
        assert abs(est - exact[c]) <= 0.05 * exact[c]
        if exact[c] == 1:
            assert est == 1


def test_approx_commenters_of_many_small_channels(spark):
    ids = spark.range(20_000).select(F.col("id").cast("string"))
    empty = make_warehouse(spark)
    one = ids.select(F.col("id").alias("channel_id"), F.col("id").alias("playlist_id"), F.col("id").alias("video_id"))
    comments = ids.select(F.col("id").alias("video_id"), F.explode(F.sequence(F.lit(1), F.lit(10))).alias("n")).select(
        "video_id", F.concat_ws("-", "video_id", "n").alias("comment_id"), F.concat_ws("@", "n", "video_id").alias("comment_author"))
    wh = empty.replace(channel_details=one.withColumn("channel_name", F.lit("n")), playlist_table=one,
                       primary_table=one, video_table=one, comment_table=comments)
    got = cm.approx_distinct_commenters(wh)
    assert got.count() == 20_000
    assert got.filter("abs(approx_commenters - 10) > 0.5").count() == 0


def test_view_percentiles_rank_tolerance(wh):
    views = {}
    for r in channel_video_set(wh, ["video_vc"]).filter(F.col("video_vc").isNotNull()).collect():
        views.setdefault(r.channel_id, []).append(r.video_vc)
    got = {r.channel_id: r for r in cm.view_percentiles_by_channel(wh).collect()}
    assert set(got) == set(views)
    for c, vals in views.items():
        vals.sort()
        n = len(vals)
        assert got[c].videos == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_sampled_comments(wh):
    comments = wh.comment_table.distinct().filter(F.col("video_id").isNotNull())
    per_video = {r.video_id: r["count"] for r in comments.groupBy("video_id").count().collect()}
    sample = cm.sampled_comments(wh, k=5, seed=3)
    rows = [tuple(r) for r in sample.collect()]
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    assert counts == {v: min(5, n) for v, n in per_video.items()}
    assert set(rows) <= {tuple(r) for r in comments.collect()}
    assert sorted(rows, key=str) == sorted((tuple(r) for r in cm.sampled_comments(wh, 5, 3).collect()), key=str)


def test_channel_clusters_cover_channels(wh):
    got = models.channel_clusters(wh, k=3).collect()
    profiles = models.channel_profiles(wh).count()
    assert len(got) == profiles and len({r.channel_id for r in got}) == profiles
    assert {r.cluster for r in got} <= {0, 1, 2}


def test_views_model_beats_the_mean_on_held_out_videos(wh):
    scored = models.video_views_model(wh).collect()
    train = [math.log1p(r.video_vc) for r in scored if r.split == "train"]
    test = [r for r in scored if r.split == "test"]
    mean = sum(train) / len(train)
    rmse_model = math.sqrt(sum((math.log1p(r.predicted_vc) - math.log1p(r.video_vc)) ** 2 for r in test) / len(test))
    rmse_mean = math.sqrt(sum((mean - math.log1p(r.video_vc)) ** 2 for r in test) / len(test))
    assert rmse_model < rmse_mean
