"""Video and channel counters over time, from every landed snapshot.

A *snapshot* is a valid video record from any landed response (listed by a
playlist or not) with its ``fetched_at``; identical repeats count once and,
at equal ``fetched_at``, the greater body stands.  Ordered scans per video
use ``with_previous``, which spreads a video fetched all the time over one
task per minute of snapshots instead of one task for the video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from channelhouse.functions.timestamps import elapsed_micros
from channelhouse.operators import extract as ex
from channelhouse.operators.latest import one_per_time
from channelhouse.operators.sequence import with_previous
from channelhouse.session import write_and_read
from channelhouse.sources.landing import Landing
from channelhouse.sources.schemas import WAREHOUSE_SCHEMAS
from channelhouse.sources.warehouse import Warehouse

COUNTERS = ["video_vc", "video_likes", "video_favc", "video_cmntc"]


def video_snapshots(video_responses: DataFrame) -> DataFrame:
    """One snapshot per (video_id, fetched_at) with its counters."""
    snaps = ex.video_snapshots(video_responses)
    return one_per_time(snaps, "video_id", COUNTERS)


def video_view_velocity(landing: Landing) -> DataFrame:
    """Views gained, and gained per day, between consecutive snapshots of a video."""
    s = with_previous(video_snapshots(landing.video_responses), "video_id", "fetched_at", ["video_vc"])
    s = s.filter(F.col("prev_fetched_at").isNotNull())
    gained = (F.col("video_vc") - F.col("prev_video_vc")).alias("views_gained")
    micros = elapsed_micros("prev_fetched_at", "fetched_at")
    per_day = ((F.col("video_vc") - F.col("prev_video_vc")).cast("double") / (micros / F.lit(86400e6))).alias(
        "views_per_day"
    )
    return s.select("video_id", "fetched_at", gained, per_day)


def video_stats_history(landing: Landing) -> DataFrame:
    """Validity intervals of each video's counters: consecutive equal snapshots merge.

    A run starts at a snapshot whose counters differ from the one before (or
    at the first); it is valid until the next run starts.
    """
    s = with_previous(video_snapshots(landing.video_responses), "video_id", "fetched_at", COUNTERS)
    same = F.lit(True)
    for c in COUNTERS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = s.filter(F.col("prev_fetched_at").isNull() | ~same).select("video_id", "fetched_at", *COUNTERS)
    runs = with_previous(starts, "video_id", "fetched_at", [], descending=True)
    return runs.select(
        "video_id", F.col("fetched_at").alias("valid_from"), F.col("prev_fetched_at").alias("valid_to"),
        *COUNTERS, F.col("prev_fetched_at").isNull().alias("is_current"),
    )


def channel_snapshots(channel_responses: DataFrame) -> DataFrame:
    """One valid channel record per (channel_id, fetched_at), from every landed response."""
    recs = ex.channel_records(channel_responses).filter(
        F.col("valid") & F.col("found") & F.col("complete") & F.col("numeric")
    )
    return one_per_time(recs, "channel_id", ["channel_sub", "channel_vc"])


def channel_subscriber_growth(landing: Landing) -> DataFrame:
    """Subscribers and views gained between consecutive snapshots of each channel."""
    s = with_previous(channel_snapshots(landing.channel_responses), "channel_id", "fetched_at",
                      ["channel_sub", "channel_vc"])
    s = s.filter(F.col("prev_fetched_at").isNotNull())
    days = elapsed_micros("prev_fetched_at", "fetched_at") / F.lit(86400e6)
    gained = F.col("channel_sub") - F.col("prev_channel_sub")
    return s.select(
        "channel_id", "fetched_at", gained.alias("subscribers_gained"),
        (F.col("channel_vc") - F.col("prev_channel_vc")).alias("views_gained"),
        (gained.cast("double") / days).alias("subscribers_per_day"),
    )


# Subscriber counts whose first crossing is reported.
MILESTONES = (1_000, 10_000, 100_000, 1_000_000)


def subscriber_milestones(landing: Landing, milestones=MILESTONES) -> DataFrame:
    """When each channel's landed subscriber count first reached each milestone.

    Every snapshot is tagged with the milestones it meets and the earliest
    ``fetched_at`` per (channel, milestone) is kept: one grouped minimum with a
    map-side partial step, so a channel fetched constantly is reduced in each task.
    """
    snaps = channel_snapshots(landing.channel_responses)
    marks = F.array(*[F.lit(m).cast("bigint") for m in milestones])
    met = snaps.select("channel_id", "fetched_at",
                       F.explode(F.filter(marks, lambda m: F.col("channel_sub") >= m)).alias("milestone"))
    return met.groupBy("channel_id", "milestone").agg(F.min("fetched_at").alias("reached_at"))


def channel_views_daily(landing: Landing) -> DataFrame:
    """``channel_id, day, videos, views, gained``: each channel's total views, day by day.

    A video counts from its first snapshot on, with its last known views, for the channel
    of its latest snapshot.  Only days on which a video was seen are looked at; their
    changes are summed for the channel, and running sums then fill the days between.
    """
    snaps = write_and_read(
        one_per_time(ex.video_snapshots(landing.video_responses), "video_id", ["video_vc", "channel_id"]), "daily-snapshots"
    )
    last_day = snaps.agg(F.max(F.to_date("fetched_at"))).first()[0]
    owner = snaps.groupBy("video_id").agg(F.max_by("channel_id", "fetched_at").alias("channel_id")).filter(
        "channel_id IS NOT NULL"
    )
    seen = snaps.groupBy("video_id", F.to_date("fetched_at").alias("day")).agg(
        F.max_by("video_vc", "fetched_at").alias("views")
    )
    before = F.lag("views").over(Window.partitionBy("video_id").orderBy("day"))
    changes = seen.withColumn("before", before).join(owner, "video_id").groupBy("channel_id", "day").agg(
        F.count_if(F.col("before").isNull()).alias("videos"),
        F.sum(F.col("views") - F.coalesce("before", F.lit(0))).alias("views"),
        F.coalesce(F.sum(F.col("views") - F.col("before")), F.lit(0)).alias("gained"),
    )
    days = Window.partitionBy("channel_id").orderBy("day")
    upto = days.rowsBetween(Window.unboundedPreceding, 0)
    next_day = F.coalesce(F.lead("day").over(days), F.date_add(F.lit(last_day), 1))
    filled = changes.select(
        "channel_id", F.sum("videos").over(upto).alias("videos"), F.sum("views").over(upto).alias("views"), "gained",
        F.col("day").alias("changed"), F.sequence("day", F.date_sub(next_day, 1)).alias("days"),
    ).select("*", F.explode("days").alias("day"))
    return filled.select("channel_id", "day", "videos", "views",
                         F.when(F.col("day") == F.col("changed"), F.col("gained")).otherwise(0).alias("gained"))


def _as_text(df: DataFrame, column: str) -> Column:
    """A value as text; times to the second, since responses often omit fractions."""
    text = F.col(column).cast("string")
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("Z"))
    return text


def _changed_fields(stored: DataFrame, snapshots: DataFrame, table: str, key: str, skip: tuple[str, ...]) -> DataFrame:
    columns = [c for c in stored.columns if c not in (key, *skip)]
    old = stored.select(key, *[_as_text(stored, c).alias(f"old_{c}") for c in columns])
    new = snapshots.select(key, "fetched_at", *[_as_text(snapshots, c).alias(f"new_{c}") for c in columns])
    fields = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(f"new_{c}").alias("new_value"))
        for c in columns
    ])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return old.join(new, key).select(
        F.lit(table).alias("table_name"), F.col(key).alias("id"), "fetched_at", F.explode(changed).alias("of")
    ).select("table_name", "id", "of.*", "fetched_at")


def warehouse_changes(wh: Warehouse, landing: Landing) -> DataFrame:
    """``table_name, id, column_name, old_value, new_value, fetched_at`` for every field of a
    stored channel or video that differs from its latest snapshot."""
    channels = _changed_fields(wh.channel_details.dropDuplicates(["channel_id"]),
                               ex.extract_channels(landing.channel_responses), "channel_details", "channel_id", ())
    return channels.unionByName(_changed_fields(
        wh.video_table, ex.extract_videos(landing.video_responses), "video_table", "video_id", ("plid",)
    ))


def _merge(stored: DataFrame, snapshots: DataFrame, key: str, columns: list[str],
           refreshed: list[str], blank_on_insert: tuple[str, ...] = ()) -> DataFrame:
    """Full outer join of stored rows and snapshots on ``key``.

    Stored rows with a snapshot take the ``refreshed`` columns from it and
    keep the rest; stored rows without one are unchanged; snapshot-only keys
    are inserted from the snapshot, with ``blank_on_insert`` columns NULL.
    """
    snap = snapshots.select(key, F.lit(True).alias("_s"),
                            *[F.col(c).alias(f"s_{c}") for c in columns if c != key and c in snapshots.columns])
    j = stored.withColumn("_t", F.lit(True)).join(snap, key, "full")
    was_stored, has_snap = F.coalesce("_t", F.lit(False)), F.coalesce("_s", F.lit(False))
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(c))
        elif c in refreshed:
            out.append(F.when(has_snap, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c))
        elif c in blank_on_insert:
            out.append(F.when(was_stored, F.col(c)).alias(c))
        else:
            out.append(F.when(was_stored, F.col(c)).otherwise(F.col(f"s_{c}")).alias(c))
    return j.select(*out)


def merge_video_stats(videos: DataFrame, video_responses: DataFrame) -> DataFrame:
    """``video_table`` merged with the latest snapshot of every landed video.

    Stored videos take the snapshot's four counters and keep every other
    column; new videos are inserted whole with a NULL ``plid``.  Merging
    again with the same snapshots gives the same table.
    """
    return _merge(videos, ex.extract_videos(video_responses), "video_id",
                  WAREHOUSE_SCHEMAS["video_table"].fieldNames(), COUNTERS, ("plid",))


def merge_channel_stats(channels: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """``channel_details`` merged with the latest valid record of every landed channel.

    Stored channels take the snapshot's name, description, subscribers and
    views and keep creation time and playlist; new channels are inserted
    whole.  Copies of a stored row collapse to one row per ``channel_id``.
    """
    stored = channels.dropDuplicates(["channel_id"])
    return _merge(stored, ex.extract_channels(channel_responses), "channel_id",
                  WAREHOUSE_SCHEMAS["channel_details"].fieldNames(),
                  ["channel_name", "channel_des", "channel_sub", "channel_vc"])


# ------------------------------------------------- the same results in SQL

_SNAPSHOT_SERIES_CTE = f"""{ex._VIDEO_SNAPSHOTS_CTE}, series AS (
  SELECT video_id, fetched_at, video_vc, video_likes, video_favc, video_cmntc FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY body DESC) AS rn FROM snap
  ) x WHERE rn = 1
)"""

VIDEO_VIEW_VELOCITY_SQL = f"""WITH {_SNAPSHOT_SERIES_CTE}, l AS (
  SELECT *, lag(video_vc) OVER w AS prev_vc, lag(fetched_at) OVER w AS prev_at
  FROM series WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
)
SELECT video_id, fetched_at, CAST(video_vc - prev_vc AS BIGINT) AS views_gained,
       CAST(video_vc - prev_vc AS DOUBLE) / ((epoch_us(fetched_at) - epoch_us(prev_at)) / 86400e6) AS views_per_day
FROM l WHERE prev_at IS NOT NULL
"""

VIDEO_STATS_HISTORY_SQL = f"""WITH {_SNAPSHOT_SERIES_CTE}, l AS (
  SELECT *, lag(fetched_at) OVER w AS prev_at,
         lag(struct_pack(video_vc, video_likes, video_favc, video_cmntc)) OVER w AS prev
  FROM series WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
), starts AS (
  SELECT * FROM l
  WHERE prev_at IS NULL OR prev IS DISTINCT FROM struct_pack(video_vc, video_likes, video_favc, video_cmntc)
)
SELECT video_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at) AS valid_to,
       video_vc, video_likes, video_favc, video_cmntc,
       lead(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at) IS NULL AS is_current
FROM starts
"""

UPSERT_VIDEO_STATS_SQL = f"""WITH {ex._VIDEO_SNAPSHOTS_CTE}
SELECT coalesce(v.video_id, s.video_id) AS video_id, v.plid,
       CASE WHEN v.video_id IS NOT NULL THEN v.video_name ELSE s.video_name END AS video_name,
       CASE WHEN v.video_id IS NOT NULL THEN v.video_desc ELSE s.video_desc END AS video_desc,
       CASE WHEN v.video_id IS NOT NULL THEN v.video_pubat ELSE s.video_pubat END AS video_pubat,
       CASE WHEN s.video_id IS NOT NULL THEN s.video_vc ELSE v.video_vc END AS video_vc,
       CASE WHEN s.video_id IS NOT NULL THEN s.video_likes ELSE v.video_likes END AS video_likes,
       CASE WHEN s.video_id IS NOT NULL THEN s.video_favc ELSE v.video_favc END AS video_favc,
       CASE WHEN s.video_id IS NOT NULL THEN s.video_cmntc ELSE v.video_cmntc END AS video_cmntc,
       CASE WHEN v.video_id IS NOT NULL THEN v.video_duration ELSE s.video_duration END AS video_duration,
       CASE WHEN v.video_id IS NOT NULL THEN v.video_captionsts ELSE s.video_captionsts END AS video_captionsts
FROM video_table v FULL JOIN snap_latest s ON s.video_id = v.video_id
"""

UPSERT_CHANNEL_STATS_SQL = f"""WITH {ex._CHANNELS_CTE}, stored AS (SELECT DISTINCT * FROM channel_details)
SELECT CASE WHEN c.channel_id IS NOT NULL THEN c.channel_name ELSE d.channel_name END AS channel_name,
       CASE WHEN c.channel_id IS NOT NULL THEN c.channel_des ELSE d.channel_des END AS channel_des,
       CASE WHEN d.channel_id IS NOT NULL THEN d.channel_pat ELSE c.channel_pat END AS channel_pat,
       CASE WHEN d.channel_id IS NOT NULL THEN d.channel_plid ELSE c.channel_plid END AS channel_plid,
       CASE WHEN c.channel_id IS NOT NULL THEN c.channel_sub ELSE d.channel_sub END AS channel_sub,
       CASE WHEN c.channel_id IS NOT NULL THEN c.channel_vc ELSE d.channel_vc END AS channel_vc,
       coalesce(d.channel_id, c.channel_id) AS channel_id
FROM stored d FULL JOIN ch c ON c.channel_id = d.channel_id
"""

CHANNEL_SUBSCRIBER_GROWTH_SQL = f"""WITH {ex._CHANNELS_CTE}, series AS (
  SELECT channel_id, fetched_at, CAST(sub AS BIGINT) AS channel_sub, CAST(vc AS BIGINT) AS channel_vc FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, fetched_at ORDER BY body DESC) AS r FROM ch_valid
  ) x WHERE r = 1
), l AS (
  SELECT *, lag(channel_sub) OVER w AS prev_sub, lag(channel_vc) OVER w AS prev_vc, lag(fetched_at) OVER w AS prev_at
  FROM series WINDOW w AS (PARTITION BY channel_id ORDER BY fetched_at)
)
SELECT channel_id, fetched_at, CAST(channel_sub - prev_sub AS BIGINT) AS subscribers_gained,
       CAST(channel_vc - prev_vc AS BIGINT) AS views_gained,
       CAST(channel_sub - prev_sub AS DOUBLE) / ((epoch_us(fetched_at) - epoch_us(prev_at)) / 86400e6)
         AS subscribers_per_day
FROM l WHERE prev_at IS NOT NULL
"""

SUBSCRIBER_MILESTONES_SQL = f"""WITH {ex._CHANNELS_CTE}, m(milestone) AS (VALUES (1000), (10000), (100000), (1000000))
SELECT v.channel_id, CAST(m.milestone AS BIGINT) AS milestone, min(v.fetched_at) AS reached_at
FROM ch_valid v JOIN m ON CAST(v.sub AS BIGINT) >= m.milestone
GROUP BY v.channel_id, m.milestone
"""

# Every day is computed on its own, from the last snapshot of each video by then.
CHANNEL_VIEWS_DAILY_SQL = f"""WITH {ex._VIDEO_SNAPSHOTS_CTE}, series AS (
  SELECT * FROM (
    SELECT video_id, fetched_at, video_vc, row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY body DESC) AS rn
    FROM snap) WHERE rn = 1
), owner AS (
  SELECT video_id, channel_id FROM (
    SELECT json_extract_string(it, '$.id') AS video_id, json_extract_string(it, '$.snippet.channelId') AS channel_id,
           row_number() OVER (PARTITION BY json_extract_string(it, '$.id') ORDER BY fetched_at DESC, body DESC) AS rn
    FROM vr WHERE (json_extract_string(it, '$.id'), fetched_at, body) IN (SELECT (video_id, fetched_at, body) FROM snap)
  ) WHERE rn = 1 AND channel_id IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST(max(fetched_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM series
), daily AS (
  SELECT o.channel_id, d.day, s.video_id, arg_max(s.video_vc, s.fetched_at) AS views
  FROM days d JOIN series s ON CAST(s.fetched_at AS DATE) <= d.day JOIN owner o ON o.video_id = s.video_id GROUP BY ALL
)
SELECT a.channel_id, a.day, count(*) AS videos, CAST(sum(a.views) AS BIGINT) AS views,
       CAST(coalesce(sum(a.views - b.views), 0) AS BIGINT) AS gained
FROM daily a LEFT JOIN daily b ON b.video_id = a.video_id AND b.day = a.day - 1 GROUP BY a.channel_id, a.day
"""


def _changes_sql(table: str, key: str, columns: list[str], stored: str, snapshots: str) -> str:
    def text(column: str) -> str:
        return f"strftime({column}, '%Y-%m-%dT%H:%M:%SZ')" if column.endswith(("_pat", "_pubat")) else f"CAST({column} AS VARCHAR)"

    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, s.{key} AS id, '{c}' AS column_name, {text(f's.{c}')} AS old_value, "
        f"{text(f'n.{c}')} AS new_value, n.fetched_at FROM {stored} s JOIN {snapshots} n ON n.{key} = s.{key} "
        f"WHERE {text(f's.{c}')} IS DISTINCT FROM {text(f'n.{c}')}" for c in columns
    )


WAREHOUSE_CHANGES_SQL = f"""WITH {ex._CHANNELS_CTE}, {ex._VIDEO_SNAPSHOTS_CTE}, stored AS (SELECT DISTINCT * FROM channel_details)
{_changes_sql("channel_details", "channel_id", [c for c in ex.CHANNEL_COLUMNS if c not in ("channel_id", "fetched_at")],
              "stored", "ch")}
UNION ALL
{_changes_sql("video_table", "video_id", [c for c in ex.VIDEO_COLUMNS if c not in ("video_id", "fetched_at")],
              "video_table", "snap_latest")}
"""
