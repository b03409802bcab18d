"""Per-channel statistics over the warehouse.

Unless a report says otherwise, a channel's videos are the distinct
``video_id`` values it reaches through the join path (a repeated bridge row
counts once): ``channel_video_set``.  Aggregates are grouped on
``channel_id`` (or finer) with map-side partial aggregation, so a channel
holding a large share of all videos is reduced in every task before the
shuffle.  Each ``*_SQL`` constant states the same result over the five
tables; the tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.timestamps import month_start
from channelhouse.operators.joins import CHANNEL_VIDEO_SET_CTE, channel_video_set
from channelhouse.operators.ranking import rank_within
from channelhouse.sources.warehouse import Warehouse

_SET_SQL = f"WITH {CHANNEL_VIDEO_SET_CTE}"

_TRUE = "true"


def _is_captioned(col: str = "video_captionsts"):
    return F.coalesce(F.col(col) == F.lit(_TRUE), F.lit(False))


def channel_scorecard(wh: Warehouse) -> DataFrame:
    """One summary row per stored channel: videos, views, duration, captions, latest upload."""
    vs = channel_video_set(wh, ["video_vc", "video_duration", "video_captionsts", "video_pubat"])
    top_key = F.struct(
        F.col("video_vc").isNull().alias("n"),
        (-F.col("video_vc").cast("decimal(20,0)")).alias("v"),
        F.col("video_id").alias("id"),
    )
    per = vs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum(F.coalesce("video_vc", F.lit(0))).alias("total_views"),
        F.avg("video_duration").cast("double").alias("avg_duration"),
        F.avg(_is_captioned().cast("double")).alias("captioned_share"),
        F.max("video_pubat").alias("latest_upload"),
        F.min(top_key).alias("_top"),
    )
    out = wh.channel_details.select("channel_id", "channel_name", "channel_vc").join(per, "channel_id", "left")
    return out.select(
        "channel_id", "channel_name", "channel_vc",
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
        F.coalesce("total_views", F.lit(0)).cast("bigint").alias("total_views"),
        "avg_duration", "captioned_share", "latest_upload",
        F.col("_top.id").alias("top_video_id"),
    )


CHANNEL_SCORECARD_SQL = _SET_SQL + """
, per AS (
  SELECT channel_id, count(*) AS videos, sum(coalesce(video_vc, 0)) AS total_views,
         avg(video_duration) AS avg_duration,
         avg(CASE WHEN video_captionsts = 'true' THEN 1.0 ELSE 0.0 END) AS captioned_share,
         max(video_pubat) AS latest_upload,
         arg_min(video_id, (video_vc IS NULL, -video_vc, video_id)) AS top_video_id
  FROM vs GROUP BY channel_id
)
SELECT cd.channel_id, cd.channel_name, cd.channel_vc, CAST(coalesce(p.videos, 0) AS BIGINT) AS videos,
       CAST(coalesce(p.total_views, 0) AS BIGINT) AS total_views, CAST(p.avg_duration AS DOUBLE) AS avg_duration,
       CAST(p.captioned_share AS DOUBLE) AS captioned_share, p.latest_upload, p.top_video_id
FROM channel_details cd LEFT JOIN per p ON p.channel_id = cd.channel_id
"""


def channel_view_reconciliation(wh: Warehouse) -> DataFrame:
    """Each channel's own view counter against the sum of its videos' views."""
    per = channel_video_set(wh, ["video_vc"]).groupBy("channel_id").agg(
        F.sum(F.coalesce("video_vc", F.lit(0))).alias("video_views")
    )
    out = wh.channel_details.select("channel_id", "channel_vc").join(per, "channel_id", "left")
    views = F.coalesce("video_views", F.lit(0)).cast("bigint")
    return out.select("channel_id", "channel_vc", views.alias("video_views"),
                      (F.col("channel_vc") - views).alias("gap"))


CHANNEL_VIEW_RECONCILIATION_SQL = _SET_SQL + """
, per AS (SELECT channel_id, sum(coalesce(video_vc, 0)) AS video_views FROM vs GROUP BY channel_id)
SELECT cd.channel_id, cd.channel_vc, CAST(coalesce(p.video_views, 0) AS BIGINT) AS video_views,
       CAST(cd.channel_vc - coalesce(p.video_views, 0) AS BIGINT) AS gap
FROM channel_details cd LEFT JOIN per p ON p.channel_id = cd.channel_id
"""


def uploads_per_year(wh: Warehouse) -> DataFrame:
    """Uploads per (channel, UTC year), per channel, and overall.

    One aggregate over the facts gives the (channel, year) counts; the channel
    and overall levels are sums over that small table.  The overall row is a
    global aggregate, so it exists (with 0) even when no channel has videos.
    """
    facts = channel_video_set(wh, ["video_pubat"]).withColumn("year", F.year("video_pubat"))
    per_year = facts.groupBy("channel_id", "year").agg(F.count(F.lit(1)).alias("videos"))
    per_channel = per_year.groupBy("channel_id").agg(F.sum("videos").alias("videos"))
    overall = per_channel.agg(F.coalesce(F.sum("videos"), F.lit(0)).alias("videos"))
    return (
        per_year.select(F.lit("year").alias("level"), "channel_id", "year", "videos")
        .unionByName(per_channel.select(F.lit("channel").alias("level"), "channel_id",
                                        F.lit(None).cast("int").alias("year"), "videos"))
        .unionByName(overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("channel_id"),
                                    F.lit(None).cast("int").alias("year"), "videos"))
        .select("level", "channel_id", F.col("year").cast("int").alias("year"),
                F.col("videos").cast("bigint").alias("videos"))
    )


UPLOADS_PER_YEAR_SQL = _SET_SQL + """
SELECT 'year' AS level, channel_id, CAST(year(video_pubat) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS videos
FROM vs GROUP BY channel_id, year(video_pubat)
UNION ALL
SELECT 'channel', channel_id, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM vs GROUP BY channel_id
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM vs
"""


def monthly_upload_trend(wh: Warehouse) -> DataFrame:
    """Uploads per channel per UTC month with a running total.

    The running total is a window over a channel's months, a group bounded
    by the calendar rather than by the channel's size.
    """
    facts = channel_video_set(wh, ["video_pubat"]).filter(F.col("video_pubat").isNotNull())
    months = facts.groupBy(
        "channel_id", month_start("video_pubat").alias("month")
    ).agg(F.count(F.lit(1)).alias("uploads"))
    w = Window.partitionBy("channel_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("channel_id", "month", "uploads", F.sum("uploads").over(w).cast("bigint").alias("cumulative"))


MONTHLY_UPLOAD_TREND_SQL = _SET_SQL + """
, m AS (
  SELECT channel_id, CAST(date_trunc('month', video_pubat) AS DATE) AS month, count(*) AS uploads
  FROM vs WHERE video_pubat IS NOT NULL GROUP BY 1, 2
)
SELECT channel_id, month, CAST(uploads AS BIGINT) AS uploads,
       CAST(sum(uploads) OVER (PARTITION BY channel_id ORDER BY month) AS BIGINT) AS cumulative
FROM m
"""


def top_videos_per_channel(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k most viewed videos of every channel, ties to the smaller video id.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each task sends at most k rows per channel.
    """
    vs = channel_video_set(wh, ["video_name", "video_vc"])
    w = Window.partitionBy("channel_id").orderBy(F.desc_nulls_last("video_vc"), F.asc("video_id"))
    ranked = vs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("channel_id", F.col("rank").cast("int"), "video_id", "video_name", "video_vc")


TOP_VIDEOS_PER_CHANNEL_SQL = _SET_SQL + """
SELECT channel_id, CAST(rank AS INTEGER) AS rank, video_id, video_name, video_vc FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY video_vc DESC NULLS LAST, video_id) AS rank
  FROM vs
) r WHERE rank <= 3
"""


def like_rate_ranking(wh: Warehouse) -> DataFrame:
    """Each channel's videos ranked by likes per view (equal rates share a rank)."""
    vs = channel_video_set(wh, ["video_vc", "video_likes"]).filter(
        (F.col("video_vc") > 0) & F.col("video_likes").isNotNull()
    )
    rates = vs.select("channel_id", "video_id",
                      (F.col("video_likes").cast("double") / F.col("video_vc").cast("double")).alias("like_rate"))
    return rank_within(rates, "channel_id", "like_rate", "channel_rank").select(
        "channel_id", "video_id", "like_rate", "channel_rank"
    )


LIKE_RATE_RANKING_SQL = _SET_SQL + """
SELECT channel_id, video_id, CAST(video_likes AS DOUBLE) / CAST(video_vc AS DOUBLE) AS like_rate,
       CAST(rank() OVER (PARTITION BY channel_id
                         ORDER BY CAST(video_likes AS DOUBLE) / CAST(video_vc AS DOUBLE) DESC) AS INTEGER)
         AS channel_rank
FROM vs WHERE video_vc > 0 AND video_likes IS NOT NULL
"""


def _band():
    d = F.col("video_duration")
    return (F.when(d.isNull(), "unknown").when(d < 60, "short").when(d < 1200, "medium").otherwise("long"))


def duration_bands(wh: Warehouse) -> DataFrame:
    """Videos per channel by length band: short (<60 s), medium (<1200 s), long, unknown."""
    vs = channel_video_set(wh, ["video_duration"])
    return vs.groupBy("channel_id", _band().alias("band")).agg(F.count(F.lit(1)).alias("videos"))


DURATION_BANDS_SQL = _SET_SQL + """
SELECT channel_id,
       CASE WHEN video_duration IS NULL THEN 'unknown' WHEN video_duration < 60 THEN 'short'
            WHEN video_duration < 1200 THEN 'medium' ELSE 'long' END AS band,
       CAST(count(*) AS BIGINT) AS videos
FROM vs GROUP BY 1, 2
"""


def caption_coverage(wh: Warehouse) -> DataFrame:
    """Share of each channel's videos whose caption status is exactly 'true'."""
    vs = channel_video_set(wh, ["video_captionsts"])
    per = vs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(_is_captioned()).alias("captioned")
    )
    return per.select("channel_id", "videos", "captioned",
                      (F.col("captioned") / F.col("videos")).cast("double").alias("share"))


CAPTION_COVERAGE_SQL = _SET_SQL + """
SELECT channel_id, CAST(count(*) AS BIGINT) AS videos,
       CAST(sum(CASE WHEN video_captionsts = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS captioned,
       CAST(sum(CASE WHEN video_captionsts = 'true' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM vs GROUP BY channel_id
"""


def upload_cube(wh: Warehouse) -> DataFrame:
    """Videos and views for every combination of channel, year and caption status.

    Videos are summed to the finest combinations first; only those are cubed.
    ``grouping_id`` has bit 4 for channel, 2 for year and 1 for captions when
    that dimension is rolled up.
    """
    facts = channel_video_set(wh, ["video_pubat", "video_vc", "video_captionsts"]).select(
        "channel_id", F.year("video_pubat").alias("year"),
        (F.col("video_captionsts") == F.lit(_TRUE)).alias("captioned"), "video_vc",
    )
    finest = facts.groupBy("channel_id", "year", "captioned").agg(
        F.count(F.lit(1)).alias("videos"), F.sum(F.coalesce("video_vc", F.lit(0))).alias("views")
    )
    cube = finest.cube("channel_id", "year", "captioned").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("videos").cast("bigint").alias("videos"), F.sum("views").cast("bigint").alias("views"),
    )
    return cube.select("channel_id", F.col("year").cast("int"), "captioned", "grouping_id", "videos", "views")


UPLOAD_CUBE_SQL = _SET_SQL + """
SELECT channel_id, CAST(year AS INTEGER) AS year, captioned,
       CAST(grouping(channel_id, year, captioned) AS INTEGER) AS grouping_id,
       CAST(count(*) AS BIGINT) AS videos, CAST(sum(coalesce(video_vc, 0)) AS BIGINT) AS views
FROM (SELECT channel_id, year(video_pubat) AS year, video_captionsts = 'true' AS captioned, video_vc FROM vs) f
GROUP BY CUBE (channel_id, year, captioned)
"""


def same_name_channels(wh: Warehouse) -> DataFrame:
    """Channel names held by two or more distinct channels, with their ids."""
    channels = wh.channel_details.select("channel_name", "channel_id").dropna()
    shared = channels.groupBy("channel_name").agg(
        F.min("channel_id").alias("least"), F.max("channel_id").alias("greatest")
    ).filter("least != greatest")
    groups = channels.join(shared.select("channel_name"), "channel_name", "left_semi").distinct().groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("channels"), F.sort_array(F.collect_list("channel_id")).alias("channel_ids")
    )
    return groups


SAME_NAME_CHANNELS_SQL = """
SELECT channel_name, CAST(count(DISTINCT channel_id) AS BIGINT) AS channels,
       list_sort(list(DISTINCT channel_id)) AS channel_ids
FROM channel_details WHERE channel_name IS NOT NULL AND channel_id IS NOT NULL
GROUP BY channel_name HAVING count(DISTINCT channel_id) >= 2
"""
