"""Continuous loading of landing responses into the warehouse.

The four landing tables are read as streams and unioned (they share one
layout) with their table name.  Each micro-batch

1. folds its rows into a *reduced landing*: for each key the ingest reads
   (channel id, playlist page, video id, video's first comment page) only the
   latest usable row is kept, written as the ``epoch`` partition of a state
   folder; choosing the latest is associative, so this equals reducing
   everything landed so far, at a cost set by the number of keys rather than
   by the number of repeated fetches, and
2. plans the batch ingest over the reduced landing against the warehouse as it was
   before the stream, and writes all it gives as a new version of the stream's rows,
   warehouse batch ``epoch-<n>``.  Readers see the newest committed version only.

So the warehouse always holds what one batch ingest of everything landed so far gives:
a playlist whose last page is missing holds its channel back, and a later response
replaces what an earlier one gave.  Rows from before the stream never change.  A
replayed micro-batch folds the same rows into the same previous state and writes the
same version again, so a restart neither loses nor repeats rows.

A micro-batch costs in proportion to the keys landed so far, so give a busy stream a
long trigger interval.  Versions and states older than the last two are never read
again and may be removed by the storage's own retention rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from channelhouse.operators import extract as ex
from channelhouse.operators.latest import latest_per_key
from channelhouse.plans.ingest import BatchPlan, write_plan
from channelhouse.sources.landing import Landing
from channelhouse.sources.landing import parse_body
from channelhouse.sources.schemas import LANDING_SCHEMA, LANDING_TABLES, WAREHOUSE_TABLES
from channelhouse.sources.warehouse import (
    VERSION_PREFIX,
    commit,
    is_committed,
    open_warehouse,
    read_or_empty,
)
from channelhouse.streaming.sources import write_epoch

_ARCHIVE_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields + [T.StructField("source", T.StringType()), T.StructField("epoch", T.LongType())]
)
_ROW = LANDING_SCHEMA.fieldNames()


def _latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The landing row that is latest for each key (``fetched_at``, then body)."""
    return latest_per_key(df, keys, [c for c in _ROW if c not in keys]).select(*_ROW)


def reduce_landing(landing: Landing) -> Landing:
    """Only the landed rows the ingest can still use: one latest row per key.

    Channels: the latest valid record per channel id.  Playlist pages: the
    standing page per (playlist, token).  Videos: the rows holding the latest
    valid record of some video.  Comments: each video's latest usable first
    page.  The batch plan over this landing equals the plan over all of it.
    """
    ch = ex.channel_records(landing.channel_responses).filter(
        F.col("valid") & F.col("found") & F.col("complete") & F.col("numeric")
    )
    pages = parse_body(landing.playlist_item_pages, "playlist_item_pages").filter("valid")
    video_rows = parse_body(landing.video_responses, "video_responses").filter("valid").select(
        *_ROW, F.explode("j.items").alias("it")
    )
    videos = ex._video_fields(video_rows, F.col("it")).filter(F.col("complete") & F.col("numeric")).select(
        *_ROW, F.col("video_id").alias("_vid")
    )
    firsts = parse_body(landing.comment_thread_pages, "comment_thread_pages").filter(
        F.col("valid") & F.col("page_token").isNull()
    )
    return Landing(
        channel_responses=_latest_rows(ch, ["channel_id"]),
        playlist_item_pages=_latest_rows(pages.select(*_ROW), ["request_id", "page_token"]),
        video_responses=_latest_rows(videos, ["_vid"]).distinct(),
        comment_thread_pages=_latest_rows(firsts.select(*_ROW), ["request_id"]),
    )


def _tagged(landing: Landing) -> DataFrame:
    return reduce(DataFrame.unionByName, [landing.table(t).withColumn("source", F.lit(t)) for t in LANDING_TABLES])


def _untagged(rows: DataFrame) -> Landing:
    return Landing(**{t: rows.filter(F.col("source") == t).select(*_ROW) for t in LANDING_TABLES})


def fold_epoch(spark: SparkSession, batch: DataFrame, state: str, epoch: int) -> Landing:
    """Fold one micro-batch into the reduced landing of the previous epoch."""
    earlier = read_or_empty(spark, state, _ARCHIVE_SCHEMA)
    rows = batch.select(*_ROW, "source")
    last = earlier.filter(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
    if last is not None:
        rows = rows.unionByName(earlier.filter(F.col("epoch") == last).select(*_ROW, "source"))
    write_epoch(_tagged(reduce_landing(_untagged(rows))), state, epoch)
    return _untagged(spark.read.schema(_ARCHIVE_SCHEMA).parquet(state).filter(F.col("epoch") == epoch))


def start_stream_ingest(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    root: str,
    archive: str,
    checkpoint: str,
    base: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start loading four landing streams (keyed by table name) into the warehouse at ``root``.

    ``archive`` is the folder of the reduced landing, one partition per
    micro-batch.
    """
    tagged = [streams[t].withColumn("source", F.lit(t)) for t in LANDING_TABLES]
    landed = reduce(DataFrame.unionByName, tagged)

    def load(batch: DataFrame, epoch: int) -> None:
        reduced = fold_epoch(spark, batch, archive, epoch)
        load_epoch(spark, reduced, root, f"{VERSION_PREFIX}{epoch:09d}", base)

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def load_epoch(spark: SparkSession, landing: Landing, root: str, batch_id: str, base: str | None) -> None:
    """Write what the landing so far gives as the stream's newest version."""
    if is_committed(spark, root, batch_id):
        return
    before = open_warehouse(spark, root, base, keep_batches=lambda b: not b.startswith(VERSION_PREFIX))
    plan = BatchPlan(spark, landing, before)
    try:
        write_plan(plan, root, batch_id)
    finally:
        plan.release()
    commit(spark, root, batch_id)


def stream_summary(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per table: rows the stream appended in all and rows in the table now."""
    after = open_warehouse(spark, root, base)
    streamed = open_warehouse(spark, root, keep_batches=lambda b: b.startswith(VERSION_PREFIX))
    parts = []
    for t in WAREHOUSE_TABLES:
        loaded = streamed.table(t).agg(F.count(F.lit(1)).alias("loaded"))
        total = after.table(t).agg(F.count(F.lit(1)).alias("total"))
        parts.append(loaded.crossJoin(total).select(F.lit(t).alias("table_name"), "loaded", "total"))
    return reduce(DataFrame.unionByName, parts)
