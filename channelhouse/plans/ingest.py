"""Loading a landed batch into the warehouse.

``ingest_channels`` runs the whole load: extract channels, playlists, bridge
rows, videos and comments from the landing; keep only *accepted* channels
(new ``channel_id`` and a complete uploads playlist) and their children;
append the five tables as one ``batch_id``; then mark the batch committed.

Retry safety: readers, and every key test, see committed batches only, so a run
stopped midway recomputes the same rows and overwrites its own partitions, and a load
under another batch id brings its channels whole; a committed batch is not written
again.  Running the same landing under a new batch id appends nothing, since its
channels are known.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelhouse.operators import extract as ex
from channelhouse.operators import load
from channelhouse.sources.landing import Landing
from channelhouse.sources.schemas import WAREHOUSE_TABLES
from channelhouse.sources.warehouse import (
    Warehouse,
    commit,
    is_committed,
    open_warehouse,
    read_batch,
    write_batch,
)


def _append(spark: SparkSession, rows: DataFrame, root: str, table: str, batch_id: str) -> DataFrame:
    if not is_committed(spark, root, batch_id, [table]):
        write_batch(rows, root, table, batch_id)
        commit(spark, root, batch_id, [table])
    return read_batch(spark, root, table, batch_id)


def load_channels(spark: SparkSession, channels: DataFrame, root: str, batch_id: str,
                  base: str | None = None) -> DataFrame:
    """Append extracted channels with a new ``channel_id``; returns the rows appended."""
    stored = open_warehouse(spark, root, base, exclude_batch=batch_id)
    return _append(spark, load.new_channels(channels, stored), root, "channel_details", batch_id)


def load_playlists(spark: SparkSession, playlists: DataFrame, root: str, batch_id: str,
                   base: str | None = None) -> DataFrame:
    """Append uploads playlists with a new key whose channel is stored (after this
    batch's channel load); the name is NULL.  Returns the rows appended."""
    stored = open_warehouse(spark, root, base, exclude_batch=batch_id)
    channels_after = open_warehouse(spark, root, base).channel_details
    return _append(spark, load.new_playlists(playlists, stored, channels_after), root, "playlist_table", batch_id)


def load_playlist_videos(spark: SparkSession, bridge: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Append bridge rows as they are; a retry of the batch appends nothing."""
    return _append(spark, load.new_bridge_rows(bridge), root, "primary_table", batch_id)


def load_videos(spark: SparkSession, videos: DataFrame, root: str, batch_id: str,
                base: str | None = None) -> DataFrame:
    """Append extracted videos with a new ``video_id`` and a NULL ``plid``."""
    stored = open_warehouse(spark, root, base, exclude_batch=batch_id)
    return _append(spark, load.new_videos(videos, stored), root, "video_table", batch_id)


def load_comments(spark: SparkSession, comments: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Append extracted comments as they are; a retry of the batch appends nothing."""
    return _append(spark, load.new_comments(comments), root, "comment_table", batch_id)


class BatchPlan:
    """Everything one batch would append, computed against the stored state."""

    def __init__(self, spark: SparkSession, landing: Landing, stored: Warehouse,
                 channel_ids: DataFrame | None = None):
        self.spark = spark
        self._cached: list[DataFrame] = []
        self.channels = self._keep(ex.extract_channels(landing.channel_responses))
        self.pages = ex.usable_pages(landing.playlist_item_pages)
        self.assembled = self._keep(ex.assemble_playlist_pages(landing.playlist_item_pages, self.pages))
        complete = self.assembled.filter("complete").select(F.col("playlist_id").alias("channel_plid"))
        accepted = load.new_channels(self.channels, stored).join(complete, "channel_plid", "left_semi")
        if channel_ids is not None:
            accepted = accepted.join(channel_ids, "channel_id", "left_semi")
        self.accepted = self._keep(accepted)
        self.stored = stored
        playlists = ex.extract_playlists(self.accepted)
        bridge = ex.extract_playlist_videos(landing.playlist_item_pages, self.pages, self.assembled)
        self.bridge = load.new_bridge_rows(
            bridge.join(playlists.select("playlist_id"), "playlist_id", "left_semi")
        )
        self.listed = self._keep(ex.list_channel_videos(playlists, bridge).select("video_id").distinct())
        self.videos = load.new_videos(ex.extract_videos(landing.video_responses, self.listed), stored)
        self.comments = load.new_comments(ex.extract_comments(landing.comment_thread_pages, self.listed))
        self.playlists = playlists

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def _summary(spark: SparkSession, root: str, base: str | None, batch_id: str, appended: bool) -> DataFrame:
    after = open_warehouse(spark, root, base)
    parts = []
    for t in WAREHOUSE_TABLES:
        loaded = read_batch(spark, root, t, batch_id).agg(F.count(F.lit(1)).alias("loaded"))
        if not appended:
            loaded = loaded.select(F.lit(0).cast("bigint").alias("loaded"))
        total = after.table(t).agg(F.count(F.lit(1)).alias("total"))
        parts.append(loaded.crossJoin(total).select(F.lit(t).alias("table_name"), "loaded", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_plan(plan: BatchPlan, root: str, batch_id: str) -> None:
    """Write all that a plan appends as one batch of the five tables."""
    write_batch(plan.accepted, root, "channel_details", batch_id)
    channels_after = plan.stored.channel_details.select("channel_id").union(plan.accepted.select("channel_id"))
    write_batch(load.new_playlists(plan.playlists, plan.stored, channels_after), root, "playlist_table", batch_id)
    write_batch(plan.bridge, root, "primary_table", batch_id)
    write_batch(plan.videos, root, "video_table", batch_id)
    write_batch(plan.comments, root, "comment_table", batch_id)


def ingest_channels(
    spark: SparkSession,
    landing: Landing,
    root: str,
    batch_id: str,
    base: str | None = None,
    channel_ids: DataFrame | None = None,
) -> DataFrame:
    """Load a landed batch; returns ``table_name, loaded, total`` per table.

    ``root`` is the warehouse folder, ``base`` an optional read-only snapshot
    under it.  ``channel_ids`` (a one-column ``channel_id`` DataFrame)
    restricts the load to those channels.  A batch already committed is left
    as it is and reports ``loaded = 0``.
    """
    if is_committed(spark, root, batch_id):
        return _summary(spark, root, base, batch_id, appended=False)
    stored = open_warehouse(spark, root, base, exclude_batch=batch_id)
    plan = BatchPlan(spark, landing, stored, channel_ids)
    try:
        write_plan(plan, root, batch_id)
    finally:
        plan.release()
    commit(spark, root, batch_id)
    return _summary(spark, root, base, batch_id, appended=True)


def requested_ids(spark: SparkSession, channel_ids: Iterable[str] | DataFrame) -> DataFrame:
    """The requested ids trimmed of surrounding white space, case kept, once each.

    ``channel_ids`` is a list of texts or a one-column DataFrame of them.
    """
    if isinstance(channel_ids, DataFrame):
        raw = channel_ids.select(channel_ids.columns[0]).toDF("raw")
    else:
        schema = T.StructType([T.StructField("raw", T.StringType())])
        raw = spark.createDataFrame([(c,) for c in channel_ids], schema)
    return (
        raw
        .select(F.regexp_replace("raw", r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "").alias("channel_id"))
        .filter(F.col("channel_id").isNotNull())
        .distinct()
    )


def ingest_channel_ids(
    spark: SparkSession,
    landing: Landing,
    root: str,
    batch_id: str,
    channel_ids: Iterable[str] | DataFrame,
    base: str | None = None,
) -> DataFrame:
    """Load only the named channels; returns ``channel_id, status`` per requested id.

    Status: ``known`` (already stored), ``missing`` (no valid landed record),
    ``incomplete`` (valid record, playlist not complete) or ``loaded``.  The same
    ``batch_id`` with other ids is another batch, so ``loaded`` channels are stored.
    """
    ids = requested_ids(spark, channel_ids).persist(StorageLevel.MEMORY_AND_DISK)
    digest = ids.agg(F.expr("bit_xor(xxhash64(channel_id))")).first()[0] or 0
    batch_id = f"{batch_id}-{digest & (1 << 64) - 1:016x}"
    stored = open_warehouse(spark, root, base, exclude_batch=batch_id)
    channels = ex.extract_channels(landing.channel_responses)
    assembled = ex.assemble_playlist_pages(landing.playlist_item_pages)
    complete = assembled.filter("complete").select(F.col("playlist_id").alias("channel_plid"))
    valid = channels.select("channel_id", "channel_plid").join(
        complete.withColumn("is_complete", F.lit(True)), "channel_plid", "left"
    )
    known = stored.channel_details.select("channel_id").distinct().withColumn("is_known", F.lit(True))
    status = (
        ids.join(known, "channel_id", "left")
        .join(valid.select("channel_id", F.lit(True).alias("has_record"), "is_complete"), "channel_id", "left")
        .select(
            "channel_id",
            F.when(F.col("is_known"), "known")
            .when(F.col("has_record").isNull(), "missing")
            .when(F.col("is_complete").isNull(), "incomplete")
            .otherwise("loaded")
            .alias("status"),
        )
    )
    ingest_channels(spark, landing, root, batch_id, base, channel_ids=ids)
    ids.unpersist()
    return status


# The summary of one load of the landing on top of the stored tables, in SQL.
INGEST_CHANNELS_SQL = f"""WITH {ex._LISTED_CTE},
accepted AS (
  SELECT * FROM ch
  WHERE NOT EXISTS (SELECT 1 FROM channel_details d WHERE d.channel_id = ch.channel_id)
    AND channel_plid IN (SELECT playlist_id FROM assembled WHERE complete)
), accepted_listed AS (
  SELECT video_id FROM listed WHERE channel_id IN (SELECT channel_id FROM accepted)
), {ex._VIDEO_SNAPSHOTS_CTE}, {ex.comments_cte('accepted_listed')},
loaded AS (
  SELECT 'channel_details' AS table_name, count(*) AS loaded FROM accepted
  UNION ALL
  SELECT 'playlist_table', count(DISTINCT channel_plid) FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM playlist_table p WHERE p.playlist_id = a.channel_plid)
  UNION ALL
  SELECT 'primary_table', count(*) FROM bridge
  WHERE video_id IS NOT NULL AND playlist_id IN (SELECT channel_plid FROM accepted)
  UNION ALL
  SELECT 'video_table', count(*) FROM snap_latest s
  WHERE video_id IN (SELECT video_id FROM accepted_listed)
    AND NOT EXISTS (SELECT 1 FROM video_table v WHERE v.video_id = s.video_id)
  UNION ALL
  SELECT 'comment_table', count(*) FROM comments
), stored AS (
  SELECT 'channel_details' AS table_name, count(*) AS n FROM channel_details
  UNION ALL SELECT 'playlist_table', count(*) FROM playlist_table
  UNION ALL SELECT 'primary_table', count(*) FROM primary_table
  UNION ALL SELECT 'video_table', count(*) FROM video_table
  UNION ALL SELECT 'comment_table', count(*) FROM comment_table
)
SELECT l.table_name, CAST(l.loaded AS BIGINT) AS loaded, CAST(s.n + l.loaded AS BIGINT) AS total
FROM loaded l JOIN stored s ON s.table_name = l.table_name
"""
