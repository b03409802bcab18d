"""Segmentation and prediction over channel and video profiles, with Spark ML.

Features are built with DataFrame aggregates over the warehouse; training
runs on Spark ML's distributed estimators (k-means, gradient-boosted trees),
so the data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.joins import channel_video_set
from channelhouse.sources.warehouse import Warehouse

CHANNEL_FEATURES = [
    "log_videos", "log_median_views", "avg_duration_min", "captioned_share",
    "like_rate", "comment_rate", "uploads_per_year",
]


def channel_profiles(wh: Warehouse) -> DataFrame:
    """Upload and engagement profile of every channel with at least one video."""
    vs = channel_video_set(wh, ["video_vc", "video_likes", "video_cmntc", "video_duration",
                                "video_captionsts", "video_pubat"])
    g = vs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx("video_vc", 0.5, 1000).alias("median_views"),
        F.avg("video_duration").alias("avg_duration"),
        F.avg(F.coalesce((F.col("video_captionsts") == "true").cast("double"), F.lit(0.0))).alias("captioned_share"),
        F.sum("video_likes").alias("likes"), F.sum("video_cmntc").alias("comments"),
        F.sum("video_vc").alias("views"),
        F.min("video_pubat").alias("first_upload"), F.max("video_pubat").alias("last_upload"),
    )
    span_years = F.greatest(
        F.expr("timestampdiff(DAY, first_upload, last_upload)") / 365.25, F.lit(1.0 / 12)
    )
    views = F.greatest(F.col("views"), F.lit(1)).cast("double")
    return g.select(
        "channel_id", "videos",
        F.log1p("videos").alias("log_videos"),
        F.log1p(F.coalesce("median_views", F.lit(0))).alias("log_median_views"),
        F.coalesce(F.col("avg_duration") / 60.0, F.lit(0.0)).alias("avg_duration_min"),
        F.coalesce("captioned_share", F.lit(0.0)).alias("captioned_share"),
        F.coalesce(F.col("likes") / views, F.lit(0.0)).alias("like_rate"),
        F.coalesce(F.col("comments") / views, F.lit(0.0)).alias("comment_rate"),
        F.coalesce(F.col("videos") / span_years, F.lit(0.0)).alias("uploads_per_year"),
    )


def channel_clusters(wh: Warehouse, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments of channels by standardised profile; one row per channel."""
    profiles = channel_profiles(wh)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CHANNEL_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(profiles)
    return model.transform(profiles).select("channel_id", F.col("cluster").cast("int"), *CHANNEL_FEATURES)


VIDEO_FEATURES = ["duration_min", "age_days", "captioned", "channel_log_views", "channel_videos"]


def video_features(wh: Warehouse) -> DataFrame:
    """Per joined video: its own traits and its channel's history without it.

    Age is measured from the newest publication date in the table, so the
    features do not depend on the day the job runs.  The channel history is
    the mean log views of the channel's *other* videos.
    """
    vs = channel_video_set(wh, ["video_vc", "video_duration", "video_captionsts", "video_pubat"]).filter(
        F.col("video_vc").isNotNull() & F.col("video_pubat").isNotNull()
    )
    newest = vs.agg(F.max("video_pubat")).first()[0]
    per_channel = vs.groupBy("channel_id").agg(
        F.sum(F.log1p("video_vc")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    newest_text = newest.isoformat(sep=" ") if newest is not None else None
    f = vs.join(per_channel, "channel_id").withColumn("newest", F.lit(newest_text).cast("timestamp_ntz"))
    others = F.col("_n") - 1
    return f.select(
        "channel_id", "video_id", "video_vc",
        F.log1p("video_vc").alias("label"),
        F.coalesce(F.col("video_duration") / 60.0, F.lit(-1.0)).alias("duration_min"),
        (F.expr("timestampdiff(HOUR, video_pubat, newest)").cast("double") / 24.0).alias("age_days"),
        F.coalesce((F.col("video_captionsts") == "true").cast("double"), F.lit(0.0)).alias("captioned"),
        F.when(others > 0, (F.col("_sum") - F.log1p("video_vc")) / others).otherwise(F.lit(-1.0))
        .alias("channel_log_views"),
        others.cast("double").alias("channel_videos"),
    )


def video_views_model(wh: Warehouse, seed: int = 11) -> DataFrame:
    """Predicted views per joined video from a gradient-boosted model on log views.

    Videos are split 80/20 by a hash of ``video_id`` (stable across runs);
    the model trains on the first part.  Output: ``channel_id, video_id,
    video_vc, predicted_vc, split``.
    """
    f = video_features(wh).withColumn(
        "split", F.when(F.abs(F.xxhash64("video_id")) % 5 == 0, "test").otherwise("train")
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=VIDEO_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(f.filter(F.col("split") == "train"))
    scored = model.transform(f)
    return scored.select(
        "channel_id", "video_id", "video_vc",
        F.round(F.expm1("prediction")).cast("bigint").alias("predicted_vc"), "split",
    )
