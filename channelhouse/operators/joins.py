"""The join path shared by the reports: channel -> uploads playlist -> bridge -> video.

All joins are inner equi-joins on text keys, so NULL never matches.  The
bridge's own ``channel_id`` is dropped before joining and ``plid`` is never
used: videos link to channels only through the keyless bridge, and a
repeated bridge row repeats the joined row.  No join is hinted: every table
grows with the number of channels, and adaptive execution picks broadcast or
sort-merge from measured sizes and splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from channelhouse.sources.warehouse import Warehouse

CHANNEL_VIDEO_COLUMNS = [
    "channel_id", "channel_name", "playlist_id", "video_id", "video_name",
    "video_pubat", "video_vc", "video_likes", "video_cmntc", "video_duration",
]


# The join path in SQL, as common tables that other statements select from: every
# joined row, and each video once for each channel that reaches it.
CHANNEL_VIDEOS_CTE = """channel_videos AS (
  SELECT channel_id, channel_name, playlist_id, video_id, video_name, video_pubat, video_vc, video_likes,
         video_cmntc, video_duration, video_captionsts
  FROM channel_details
  JOIN (SELECT channel_id, playlist_id FROM playlist_table) USING (channel_id)
  JOIN (SELECT playlist_id, video_id FROM primary_table) USING (playlist_id)
  JOIN video_table USING (video_id)
)"""
CHANNEL_VIDEO_SET_CTE = CHANNEL_VIDEOS_CTE + """,
vs AS (SELECT DISTINCT * EXCLUDE (channel_name, playlist_id) FROM channel_videos)"""


def joined_videos(
    wh: Warehouse,
    video_columns: Sequence[str] = ("video_name", "video_pubat", "video_vc", "video_likes",
                                    "video_cmntc", "video_duration"),
    videos: DataFrame | None = None,
) -> DataFrame:
    """The four-table join with a chosen set of video columns.

    ``videos`` replaces ``video_table`` (already filtered, say); only the
    named columns are read from it, so the scan prunes the rest.
    """
    videos = wh.video_table if videos is None else videos
    channels = wh.channel_details.select("channel_id", "channel_name")
    playlists = wh.playlist_table.select("playlist_id", "channel_id")
    bridge = wh.primary_table.select("playlist_id", "video_id")
    return (
        channels.join(playlists, "channel_id")
        .join(bridge, "playlist_id")
        .join(videos.select("video_id", *video_columns), "video_id")
    )


def channel_videos(wh: Warehouse) -> DataFrame:
    """One row per joined (channel, playlist, bridge row, video)."""
    return joined_videos(wh).select(*CHANNEL_VIDEO_COLUMNS)


def channel_video_set(wh: Warehouse, video_columns: Sequence[str] = ()) -> DataFrame:
    """The distinct ``(channel_id, video_id)`` pairs a channel reaches, with video columns.

    A repeated bridge row counts once.  The de-duplication shuffles on both
    keys, so a channel with a third of all videos still spreads over many
    tasks.
    """
    cols = list(dict.fromkeys(video_columns))
    joined = joined_videos(wh, cols)
    return joined.select("channel_id", "video_id", *cols).dropDuplicates(["channel_id", "video_id"])
