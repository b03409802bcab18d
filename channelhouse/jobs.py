"""Runnable jobs: one function per query, taking ``(spark, tables_dir)``.

``tables_dir`` holds one ``<table>.parquet`` per warehouse and landing
table.  Each job reads what it needs and returns a lazy DataFrame; jobs that
load or rewrite tables write under a fresh folder in the session's
``spark.checkpoint.dir`` and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelhouse.operators import extract as ex
from channelhouse.plans import channel_stats, comments, quality, refresh, reports, requests, snapshots
from channelhouse.session import write_and_read
from channelhouse.sources.landing import read_landing
from channelhouse.sources.warehouse import read_tables


# ------------------------------------------------------------------ reports

def channel_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.operators.joins import channel_videos as join
    return join(read_tables(spark, tables_dir))


def videos_with_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.videos_with_channels(read_tables(spark, tables_dir))


def channel_with_most_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_with_most_videos(read_tables(spark, tables_dir))


def most_viewed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_viewed_videos(read_tables(spark, tables_dir))


def comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.comment_counts(read_tables(spark, tables_dir))


def most_liked_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_liked_video(read_tables(spark, tables_dir))


def video_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_likes(read_tables(spark, tables_dir))


def channel_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_views(read_tables(spark, tables_dir))


def videos_published_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.videos_published_in_year(read_tables(spark, tables_dir))


def average_duration_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_duration_by_channel(read_tables(spark, tables_dir))


def most_commented_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_commented_videos(read_tables(spark, tables_dir))


# --------------------------------------------------------------- extraction

def extract_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extract_channels(read_landing(spark, tables_dir).channel_responses)


def extract_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = read_landing(spark, tables_dir)
    return ex.extract_playlists(ex.extract_channels(landing.channel_responses))


def assemble_playlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.assemble_playlist_pages(read_landing(spark, tables_dir).playlist_item_pages)


def extract_playlist_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extract_playlist_videos(read_landing(spark, tables_dir).playlist_item_pages)


def _listed(landing) -> DataFrame:
    playlists = ex.extract_playlists(ex.extract_channels(landing.channel_responses))
    return ex.list_channel_videos(playlists, ex.extract_playlist_videos(landing.playlist_item_pages))


def list_channel_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _listed(read_landing(spark, tables_dir))


def extract_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = read_landing(spark, tables_dir)
    return ex.extract_videos(landing.video_responses, _listed(landing))


def extract_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = read_landing(spark, tables_dir)
    return ex.extract_comments(landing.comment_thread_pages, _listed(landing))


def normalize_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.normalize_durations(read_landing(spark, tables_dir).video_responses)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected landed rows to a quarantine table and read it back."""
    rejects = ex.landing_rejects(read_landing(spark, tables_dir))
    return write_and_read(rejects, "landing_rejects")


# ---------------------------------------------------------------- loading

BATCH_ID = "batch-0001"


def _fresh_root(spark: SparkSession, name: str) -> str:
    from channelhouse.session import work_dir
    return work_dir(spark, name)


def load_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed channels on top of the given tables; return the rows appended."""
    from channelhouse.plans import ingest
    channels = ex.extract_channels(read_landing(spark, tables_dir).channel_responses)
    return ingest.load_channels(spark, channels, _fresh_root(spark, "channels"), BATCH_ID, tables_dir)


def load_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed channels, then append their uploads playlists."""
    from channelhouse.plans import ingest
    root = _fresh_root(spark, "playlists")
    channels = ex.extract_channels(read_landing(spark, tables_dir).channel_responses)
    ingest.load_channels(spark, channels, root, BATCH_ID, tables_dir)
    return ingest.load_playlists(spark, ex.extract_playlists(channels), root, BATCH_ID, tables_dir)


def load_playlist_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.plans import ingest
    bridge = ex.extract_playlist_videos(read_landing(spark, tables_dir).playlist_item_pages)
    return ingest.load_playlist_videos(spark, bridge, _fresh_root(spark, "bridge"), BATCH_ID)


def load_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.plans import ingest
    landing = read_landing(spark, tables_dir)
    videos = ex.extract_videos(landing.video_responses, _listed(landing))
    return ingest.load_videos(spark, videos, _fresh_root(spark, "videos"), BATCH_ID, tables_dir)


def load_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.plans import ingest
    landing = read_landing(spark, tables_dir)
    comments = ex.extract_comments(landing.comment_thread_pages, _listed(landing))
    return ingest.load_comments(spark, comments, _fresh_root(spark, "comments"), BATCH_ID)


def ingest_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed batch on top of the given warehouse tables."""
    from channelhouse.plans.ingest import ingest_channels as ingest
    root = _fresh_root(spark, "warehouse")
    return ingest(spark, read_landing(spark, tables_dir), root, BATCH_ID, base=tables_dir)


def load_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed batch, then answer all ten reports from the tables as they stand then."""
    from channelhouse.plans.ingest import ingest_channels as ingest
    from channelhouse.sources.warehouse import open_warehouse
    root = _fresh_root(spark, "warehouse")
    ingest(spark, read_landing(spark, tables_dir), root, BATCH_ID, base=tables_dir)
    return reports.all_reports(open_warehouse(spark, root, tables_dir))


# -------------------------------------------------------------- refreshing

def upsert_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge whole landed comment threads into the given comments; return the table."""
    return refresh.upsert_comments(spark, read_landing(spark, tables_dir), _fresh_root(spark, "comments"), BATCH_ID,
                                   tables_dir)


def prune_removed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove videos that are gone from three tables; return what was removed."""
    return refresh.prune_removed_videos(spark, read_landing(spark, tables_dir), _fresh_root(spark, "pruned"), BATCH_ID,
                                        tables_dir)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring all five tables up to date with the landed batch; return what changed."""
    return refresh.refresh_warehouse(spark, read_landing(spark, tables_dir), _fresh_root(spark, "refreshed"), BATCH_ID,
                                     tables_dir)


def warehouse_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.warehouse_changes(read_tables(spark, tables_dir), read_landing(spark, tables_dir))


def next_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.next_requests(read_landing(spark, tables_dir))


def channel_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.channel_views_daily(read_landing(spark, tables_dir))


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.operators.audit import audit_constraints as audit
    return audit(read_tables(spark, tables_dir))


# --------------------------------------------------------- channel statistics

def channel_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.channel_scorecard(read_tables(spark, tables_dir))


def channel_view_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.channel_view_reconciliation(read_tables(spark, tables_dir))


def uploads_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.uploads_per_year(read_tables(spark, tables_dir))


def monthly_upload_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.monthly_upload_trend(read_tables(spark, tables_dir))


def top_videos_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.top_videos_per_channel(read_tables(spark, tables_dir))


def like_rate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.like_rate_ranking(read_tables(spark, tables_dir))


def duration_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.duration_bands(read_tables(spark, tables_dir))


def caption_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.caption_coverage(read_tables(spark, tables_dir))


def upload_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.upload_cube(read_tables(spark, tables_dir))


def same_name_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_stats.same_name_channels(read_tables(spark, tables_dir))


# ------------------------------------------------------------ data quality

def orphan_bridge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_bridge_rows(read_tables(spark, tables_dir))


def videos_without_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.videos_without_bridge(read_tables(spark, tables_dir))


def channels_without_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.channels_without_videos(read_tables(spark, tables_dir))


def duplicate_bridge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_bridge_rows(read_tables(spark, tables_dir))


def bridge_owner_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bridge_owner_mismatch(read_tables(spark, tables_dir))


def comment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comment_coverage(read_tables(spark, tables_dir))


def dedupe_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite comment_table without repeats into a new folder and read it back."""
    out = _fresh_root(spark, "comment_table")
    quality.dedupe_comments(read_tables(spark, tables_dir)).write.parquet(out)
    from channelhouse.sources.schemas import WAREHOUSE_SCHEMAS
    return spark.read.schema(WAREHOUSE_SCHEMAS["comment_table"]).parquet(out)


def comments_on_missing_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comments_on_missing_videos(read_tables(spark, tables_dir))


def first_comment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.first_comment_latency(read_tables(spark, tables_dir))


def requests_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.requests_per_channel(read_landing(spark, tables_dir))


# --------------------------------------------------------------- comments


def clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.clean_comment_text(read_tables(spark, tables_dir))


def comment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_word_counts(read_tables(spark, tables_dir))


def comment_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_search(read_tables(spark, tables_dir))


def repeated_comment_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.repeated_comment_texts(read_tables(spark, tables_dir))


def distinct_commenters_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.distinct_commenters_per_channel(read_tables(spark, tables_dir))


def top_commenters_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.top_commenters_per_channel(read_tables(spark, tables_dir))


def comment_activity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_activity_by_hour(read_tables(spark, tables_dir))


def commenter_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.commenter_cohorts(read_tables(spark, tables_dir))


def comment_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.comment_sessions(read_tables(spark, tables_dir))


def rolling_comment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.rolling_comment_rate(read_tables(spark, tables_dir))


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.approx_distinct_commenters(read_tables(spark, tables_dir))


def view_percentiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.view_percentiles_by_channel(read_tables(spark, tables_dir))


def sampled_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.sampled_comments(read_tables(spark, tables_dir))


def commenter_channel_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.commenter_channel_components(read_tables(spark, tables_dir))


# -------------------------------------------------------------- snapshots

def video_view_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.video_view_velocity(read_landing(spark, tables_dir))


def channel_subscriber_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.channel_subscriber_growth(read_landing(spark, tables_dir))


def subscriber_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.subscriber_milestones(read_landing(spark, tables_dir))


def video_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table and read it back."""
    history = snapshots.video_stats_history(read_landing(spark, tables_dir))
    return write_and_read(history, "video_stats_history")


def upsert_video_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite video_table with the latest landed counters and new videos."""
    merged = snapshots.merge_video_stats(read_tables(spark, tables_dir).video_table,
                                         read_landing(spark, tables_dir).video_responses)
    return write_and_read(merged, "video_table")


def upsert_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite channel_details with the latest landed names and counters."""
    merged = snapshots.merge_channel_stats(read_tables(spark, tables_dir).channel_details,
                                           read_landing(spark, tables_dir).channel_responses)
    return write_and_read(merged, "channel_details")


# -------------------------------------------------------------- streaming

def _stream_of(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A landed table as a stream, whether it is one file or a folder of files."""
    from channelhouse.streaming.sources import landing_stream
    return landing_stream(spark, f"{tables_dir}/{{{table}.parquet}}")  # a pattern may stand for a file, a plain path may not


def hourly_comment_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the comment-count stream over the landed pages until caught up; read its result."""
    from channelhouse.streaming import comment_counts as cc
    work = _fresh_root(spark, "hourly-comments")
    query = cc.start_hourly_comment_counts(
        _stream_of(spark, tables_dir, "comment_thread_pages"), f"{work}/out", f"{work}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return cc.hourly_comment_counts(spark, f"{work}/out")


def trending_videos_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily-snapshot stream over the landed video responses; rank the gains."""
    from channelhouse.streaming import trending
    work = _fresh_root(spark, "trending")
    query = trending.start_trending_days(
        _stream_of(spark, tables_dir, "video_responses"), f"{work}/out", f"{work}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return trending.trending_videos_daily(spark, f"{work}/out")


def stream_ingest_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the four landing tables into a warehouse on top of the given tables."""
    from channelhouse.sources.schemas import LANDING_TABLES
    from channelhouse.streaming import ingest as si
    work = _fresh_root(spark, "stream-ingest")
    streams = {t: _stream_of(spark, tables_dir, t) for t in LANDING_TABLES}
    query = si.start_stream_ingest(spark, streams, f"{work}/warehouse", f"{work}/archive",
                                   f"{work}/checkpoint", base=tables_dir, available_now=True)
    query.awaitTermination()
    return si.stream_summary(spark, f"{work}/warehouse", tables_dir)


# ------------------------------------------------------------ page chains

def page_chain_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.operators.chains import chain_positions
    return chain_positions(ex.usable_pages(read_landing(spark, tables_dir).playlist_item_pages))


# ------------------------------------------------------------------ models

def channel_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.plans.models import channel_clusters as clusters
    return clusters(read_tables(spark, tables_dir))


def video_views_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from channelhouse.plans.models import video_views_model as model
    return model(read_tables(spark, tables_dir))
