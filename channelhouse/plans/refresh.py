"""Keeping stored tables up to date with later responses.

Loads only ever add new keys.  The jobs here also follow what changed since: comments
that were edited, videos that were removed, counters and texts of stored channels and
videos.  Each writes new versions of whole tables and commits them together, so a run
that stops midway changes nothing, and running it again changes nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.operators import extract as ex
from channelhouse.operators.latest import latest_per_key
from channelhouse.session import write_and_read
from channelhouse.sources.landing import Landing, parse_body
from channelhouse.sources.schemas import BODY_SCHEMAS, ITEM_TEXTS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from channelhouse.sources.warehouse import Warehouse, is_committed, open_warehouse, replace_tables

# Tables with rows of a video, and what a removal counts there.
VIDEO_ROWS = {"video_table": "video_rows", "primary_table": "bridge_rows", "comment_table": "comment_rows"}


# ---------------------------------------------------------------- comments

def landed_comments(comment_thread_pages: DataFrame) -> DataFrame:
    """The standing version of every landed comment, from all pages, in table columns.

    An item without one of the values that a comment needs is left out; the rest of its
    page counts.  The latest fetched version stands, at equal times the greatest.
    """
    pages = parse_body(comment_thread_pages, "comment_thread_pages", ITEM_TEXTS).filter("valid")
    schema = BODY_SCHEMAS["comment_thread_pages"]["items"].dataType.elementType
    items = pages.select("fetched_at", F.explode("j.items").alias("text"))
    items = items.select("fetched_at", F.explode(F.array(F.from_json("text", schema))).alias("it"))
    versions = items.filter(ex.comment_ok(F.col("it"))).select("fetched_at", *ex.comment_fields(F.col("it")))
    values = [c for c in ex.COMMENT_COLUMNS if c != "comment_id"]
    return latest_per_key(versions, ["comment_id"], values, ties=values).select(*ex.COMMENT_COLUMNS)


def merge_comments(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored comments, with all rows of a landed ``comment_id`` replaced by its landed version."""
    return stored.join(landed.select("comment_id"), "comment_id", "left_anti").select(
        *ex.COMMENT_COLUMNS
    ).unionByName(landed)


def upsert_comments(spark: SparkSession, landing: Landing, root: str, batch_id: str, base: str | None = None) -> DataFrame:
    """Bring ``comment_table`` up to date with whole comment threads; returns it."""
    if not is_committed(spark, root, batch_id, ["comment_table"]):
        landed = write_and_read(landed_comments(landing.comment_thread_pages), "landed-comments")
        merged = merge_comments(open_warehouse(spark, root, base).comment_table, landed)
        replace_tables(spark, root, batch_id, {"comment_table": merged})
    return open_warehouse(spark, root, base).comment_table


# ---------------------------------------------------------- removed videos

def gone_videos(video_responses: DataFrame) -> DataFrame:
    """``video_id, gone_at``: videos whose latest answers all came without items.

    Failed and unreadable responses, and bodies without an array of items, prove nothing.
    """
    answers = parse_body(video_responses, "video_responses", ITEM_TEXTS).filter("valid AND j.items IS NOT NULL")
    latest = answers.groupBy("request_id").agg(
        F.max(F.struct("fetched_at", (F.size("j.items") > 0).alias("found"))).alias("latest")
    )
    return latest.filter("NOT latest.found").select(
        F.col("request_id").alias("video_id"), F.col("latest.fetched_at").alias("gone_at")
    )


def without_videos(wh: Warehouse, gone: DataFrame) -> dict[str, DataFrame]:
    """The tables that hold rows of videos, without those of the given ones."""
    ids = gone.select("video_id")
    return {t: wh.table(t).join(ids, "video_id", "left_anti") for t in VIDEO_ROWS}


def removed_rows(wh: Warehouse, gone: DataFrame) -> DataFrame:
    """How many rows each table has of the given videos, for those with any."""
    counts = [
        wh.table(t).join(gone, "video_id").groupBy("video_id", "gone_at").agg(
            *[F.sum(F.lit(int(t == other))).alias(name) for other, name in VIDEO_ROWS.items()]
        )
        for t in VIDEO_ROWS
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("video_id", "gone_at").agg(
        *[F.sum(name).alias(name) for name in VIDEO_ROWS.values()]
    )


def prune_removed_videos(spark: SparkSession, landing: Landing, root: str, batch_id: str,
                         base: str | None = None) -> DataFrame:
    """Remove deleted and private videos from the three tables that know them.

    Returns ``video_id, gone_at, video_rows, bridge_rows, comment_rows`` for each video
    that had rows; a second run finds none and writes nothing.
    """
    wh = open_warehouse(spark, root, base)
    gone = write_and_read(gone_videos(landing.video_responses), "gone-videos")
    removed = write_and_read(removed_rows(wh, gone), "removed-videos")
    if not removed.isEmpty():
        replace_tables(spark, root, batch_id, without_videos(wh, removed))
    return removed


# ------------------------------------------------------------ whole refresh

def refreshed(wh: Warehouse, landing: Landing) -> Warehouse:
    """All five tables as the landed responses leave them.

    Channels and videos take their latest record in all columns.  A complete playlist's
    bridge rows give way to its landed items.  Comments are merged, and removed videos
    leave last.
    """
    channels = write_and_read(ex.extract_channels(landing.channel_responses), "landed-channels")
    videos = write_and_read(ex.extract_videos(landing.video_responses), "landed-videos")
    comments = write_and_read(landed_comments(landing.comment_thread_pages), "landed-comments")
    pages = ex.usable_pages(landing.playlist_item_pages)
    assembled = write_and_read(ex.assemble_playlist_pages(landing.playlist_item_pages, pages), "landed-playlists")
    bridge = ex.extract_playlist_videos(landing.playlist_item_pages, pages, assembled)
    complete = assembled.filter("complete").select("playlist_id")
    playlists = ex.extract_playlists(channels).groupBy("playlist_id").agg(F.min("channel_id").alias("channel_id"))
    null = F.lit(None).cast("string")

    def replaced(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
        return stored.join(new.select(key), key, "left_anti").select(*stored.columns).unionByName(new.select(*stored.columns))

    after = Warehouse(
        channel_details=replaced(wh.channel_details, channels, "channel_id"),
        playlist_table=wh.playlist_table.unionByName(
            playlists.join(wh.playlist_table, "playlist_id", "left_anti").withColumn("playlist_name", null)
        ),
        primary_table=wh.primary_table.join(complete, "playlist_id", "left_anti").select(
            *wh.primary_table.columns
        ).unionByName(bridge.join(complete, "playlist_id", "left_semi")),
        video_table=replaced(wh.video_table, videos.withColumn("plid", null), "video_id"),
        comment_table=merge_comments(wh.comment_table, comments),
    )
    gone = write_and_read(gone_videos(landing.video_responses), "gone-videos")
    return after.replace(**without_videos(after, gone))


def table_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """``table_name, before, removed, added, after``: rows compared whole, repeats counted."""
    columns = WAREHOUSE_SCHEMAS[table].fieldNames()
    both = before.select(*columns, F.lit(1).alias("_was"), F.lit(0).alias("_is")).unionByName(
        after.select(*columns, F.lit(0).alias("_was"), F.lit(1).alias("_is"))
    )
    rows = both.groupBy(*columns).agg(F.sum("_was").alias("_was"), F.sum("_is").alias("_is"))

    def total(of):
        return F.coalesce(F.sum(of), F.lit(0))

    none = F.lit(0)
    return rows.agg(
        F.lit(table).alias("table_name"), total(F.col("_was")).alias("before"),
        total(F.greatest(F.col("_was") - F.col("_is"), none)).alias("removed"),
        total(F.greatest(F.col("_is") - F.col("_was"), none)).alias("added"), total(F.col("_is")).alias("after"),
    )


def refresh_warehouse(spark: SparkSession, landing: Landing, root: str, batch_id: str,
                      base: str | None = None) -> DataFrame:
    """Bring all five tables up to date as one change; returns what changed in each."""
    before = open_warehouse(spark, root, base)
    if not is_committed(spark, root, batch_id):
        new = refreshed(before, landing)
        replace_tables(spark, root, batch_id, {t: new.table(t) for t in WAREHOUSE_TABLES})
    after = open_warehouse(spark, root, base)
    return reduce(DataFrame.unionByName, [table_changes(before.table(t), after.table(t), t) for t in WAREHOUSE_TABLES])


# ------------------------------------------------- the same results in SQL

_LANDED_COMMENTS_CTE = f"""landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, video_id DESC, comment_text DESC,
                                 comment_author DESC, comment_pubdate DESC NULLS LAST) AS rn
    FROM (
      SELECT fetched_at, json_extract_string(it, '$.id') AS comment_id, json_extract_string(it, '$.snippet.videoId') AS video_id,
             json_extract_string(it, '$.snippet.textDisplay') AS comment_text,
             json_extract_string(it, '$.snippet.authorDisplayName') AS comment_author,
             json_extract_string(it, '$.snippet.publishedAt') AS said,
             try_cast(rtrim(json_extract_string(it, '$.snippet.publishedAt'), 'Z') AS TIMESTAMP) AS comment_pubdate
      FROM (SELECT fetched_at, unnest(json_extract(body, '$.items[*].snippet.topLevelComment')) AS it
            FROM comment_thread_pages WHERE ok AND json_valid(body))
    ) WHERE comment_id IS NOT NULL AND video_id IS NOT NULL AND comment_text IS NOT NULL
        AND comment_author IS NOT NULL AND said IS NOT NULL
  ) WHERE rn = 1
)"""

UPSERT_COMMENTS_SQL = f"""WITH {_LANDED_COMMENTS_CTE}
SELECT comment_id, video_id, comment_text, comment_author, comment_pubdate FROM landed
UNION ALL
SELECT comment_id, video_id, comment_text, comment_author, comment_pubdate FROM comment_table c
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.comment_id = c.comment_id)
"""

_GONE_CTE = """gone AS (
  SELECT request_id AS video_id, max(fetched_at) AS gone_at FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY request_id) AS latest FROM video_responses
    WHERE ok AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
  ) WHERE fetched_at = latest GROUP BY request_id HAVING max(json_array_length(body, '$.items')) = 0
)"""

PRUNE_REMOVED_VIDEOS_SQL = f"""WITH {_GONE_CTE}, counts AS (
  SELECT video_id, gone_at,
         (SELECT count(*) FROM video_table t WHERE t.video_id = g.video_id) AS video_rows,
         (SELECT count(*) FROM primary_table t WHERE t.video_id = g.video_id) AS bridge_rows,
         (SELECT count(*) FROM comment_table t WHERE t.video_id = g.video_id) AS comment_rows
  FROM gone g
)
SELECT * FROM counts WHERE video_rows + bridge_rows + comment_rows > 0
"""
