"""Comments per video per hour, counted continuously from landed comment pages.

Every top-level comment on any usable page counts once, by comment id, with the
values it first landed with, however late it lands.  Each micro-batch writes its
comments, each once, as an ``epoch`` partition, and the counts take every comment
from the earliest page that has it.  What was read and what was written both live
outside the stream's memory, which therefore does not grow with the comments seen.
Progress lives in the checkpoint, so a restarted stream neither loses nor repeats a
comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.timestamps import hour_start, utc_timestamp
from channelhouse.sources.landing import parse_body
from channelhouse.streaming.sources import write_epoch

COMMENT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("video_id", T.StringType()),
    ])),
    T.StructField("epoch", T.LongType()),
])


def comment_items(pages: DataFrame) -> DataFrame:
    """``(comment_id, video_id, hour, fetched_at)`` of every complete enough comment on usable pages."""
    p = parse_body(pages, "comment_thread_pages").filter("valid")
    top = F.col("it.snippet.topLevelComment")
    items = p.select("fetched_at", F.explode("j.items").alias("it")).select(
        "fetched_at",
        top["id"].alias("comment_id"),
        top["snippet"]["videoId"].alias("video_id"),
        utc_timestamp(top["snippet"]["publishedAt"]).alias("published"),
    )
    items = items.filter(F.col("comment_id").isNotNull() & F.col("video_id").isNotNull()
                         & F.col("published").isNotNull())
    return items.select("comment_id", "video_id", hour_start("published").alias("hour"), "fetched_at")


def first_landed(items: DataFrame) -> DataFrame:
    """``(comment_id, first)``: each comment with the values that it landed with first."""
    return items.groupBy("comment_id").agg(F.min(F.struct("fetched_at", "hour", "video_id")).alias("first"))


def count_by_hour(comments: DataFrame) -> DataFrame:
    """Comments per video and hour from ``(comment_id, first)`` rows, one for each comment."""
    return comments.groupBy("first.video_id", "first.hour").agg(F.count("*").alias("comments"))


def start_hourly_comment_counts(pages: DataFrame, out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Start the counting stream over a streaming DataFrame of comment pages."""
    writer = (
        comment_items(pages).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(first_landed(df), out, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_comment_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current counts of the comments written by the stream."""
    written = spark.read.schema(COMMENT_SCHEMA).parquet(out)
    return count_by_hour(written.groupBy("comment_id").agg(F.min("first").alias("first")))


# The final counts after every landed page, in SQL over comment_thread_pages.
HOURLY_COMMENT_COUNTS_STREAM_SQL = """
WITH items AS (
  SELECT fetched_at, unnest(json_extract(body, '$.items[*]')) AS it
  FROM comment_thread_pages WHERE ok AND json_valid(body)
), c AS (
  SELECT json_extract_string(it, '$.snippet.topLevelComment.id') AS comment_id,
         json_extract_string(it, '$.snippet.topLevelComment.snippet.videoId') AS video_id,
         try_cast(rtrim(json_extract_string(it, '$.snippet.topLevelComment.snippet.publishedAt'), 'Z') AS TIMESTAMP)
           AS published,
         fetched_at
  FROM items
), landed AS (
  SELECT video_id, date_trunc('hour', published) AS hour,
         row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at, date_trunc('hour', published), video_id) AS copy
  FROM c WHERE comment_id IS NOT NULL AND video_id IS NOT NULL AND published IS NOT NULL
)
SELECT video_id, hour, count(*) AS comments FROM landed WHERE copy = 1 GROUP BY 1, 2
"""
