"""Each day's videos with the largest view gain, from snapshots landed as a stream.

Each micro-batch writes, per ``(video_id, UTC day)``, the last valid snapshot
that it brings (latest ``fetched_at``, then greatest body) as an ``epoch``
partition, and the last of these is the day's, so a snapshot landing days late
still updates its day.  Bodies wait in files and not in the stream's memory.
The ranking is a batch step over the day rows: a video's gain on a day is
its last views that day minus its last views on its previous day with a
snapshot, and the k largest gains per day are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.operators import extract as ex
from channelhouse.streaming.sources import write_epoch

DAY_LAST = "struct<fetched_at:timestamp_ntz,body:string,video_vc:bigint>"


def day_last_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per (video_id, day): the struct of the day's last snapshot."""
    return snapshots.groupBy("video_id", F.to_date("fetched_at").alias("day")).agg(
        F.max(F.struct("fetched_at", "body", "video_vc")).alias("last")
    )


def start_trending_days(responses: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Start the stream that writes each video's last snapshot per day."""
    snaps = ex.video_snapshots(responses).select("video_id", "fetched_at", "body", "video_vc")
    writer = (
        snaps.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(day_last_snapshots(df), out, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rank_daily_gains(days: DataFrame, k: int = 10) -> DataFrame:
    """Top-k view gains per day from ``(video_id, day, last)`` rows.

    The gain needs the video's previous day, a window per video over its
    days (bounded by the calendar); the per-day top-k is limited per task
    before its shuffle.
    """
    per_video = Window.partitionBy("video_id").orderBy("day")
    gains = days.select(
        "video_id", "day", (F.col("last.video_vc") - F.lag("last.video_vc").over(per_video)).alias("gain"),
        F.lag("day").over(per_video).alias("_prev"),
    ).filter(F.col("_prev").isNotNull())
    per_day = Window.partitionBy("day").orderBy(F.desc("gain"), F.asc("video_id"))
    ranked = gains.withColumn("rank", F.row_number().over(per_day)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "video_id", F.col("gain").cast("bigint"))


def trending_videos_daily(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The current ranking from the day rows written by the stream."""
    written = spark.read.schema(f"video_id string, day date, last {DAY_LAST}, epoch bigint").parquet(out)
    days = written.groupBy("video_id", "day").agg(F.max("last").alias("last"))
    return rank_daily_gains(days, k)


# The final ranking after every landed row, in SQL over video_responses.
def _trending_sql() -> str:
    from channelhouse.operators.extract import _VIDEO_SNAPSHOTS_CTE
    return f"""WITH {_VIDEO_SNAPSHOTS_CTE}, days AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS day, video_vc FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, CAST(fetched_at AS DATE)
                                 ORDER BY fetched_at DESC, body DESC) AS rn FROM snap
  ) x WHERE rn = 1
), gains AS (
  SELECT video_id, day, video_vc - lag(video_vc) OVER w AS gain, lag(day) OVER w AS prev_day
  FROM days WINDOW w AS (PARTITION BY video_id ORDER BY day)
)
SELECT day, CAST(rank AS INTEGER) AS rank, video_id, CAST(gain AS BIGINT) AS gain FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, video_id) AS rank
  FROM gains WHERE prev_day IS NOT NULL
) r WHERE rank <= 10
"""


TRENDING_VIDEOS_DAILY_SQL = _trending_sql()
