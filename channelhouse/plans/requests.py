"""What is still to be fetched to complete a landed batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators import extract as ex
from channelhouse.operators.latest import latest_per_key
from channelhouse.session import write_and_read
from channelhouse.sources.landing import Landing, parse_body
from channelhouse.sources.schemas import LANDING_TABLES

REQUEST = ["source", "request_id", "page_token"]
COMMENTS_DISABLED = "403"


def _requests(rows: DataFrame, source: str, request_id: str, page_token: str | None = None) -> DataFrame:
    token = F.lit(None).cast("string") if page_token is None else F.col(page_token)
    return rows.select(F.lit(source).alias("source"), F.col(request_id).alias("request_id"), token.alias("page_token"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def next_requests(landing: Landing) -> DataFrame:
    """``source, request_id, page_token, failures`` of each request that is wanted and not answered.

    Wanted is what was asked for before, the first page of each channel's uploads, the
    pages that landed ones name as next, and details and comments of listed videos,
    unless comments are disabled.  Answered means a successful, readable response, also
    one without items.  Bodies are compared only among those that answer nothing.
    """
    parsed = {t: parse_body(landing.table(t), t) for t in LANDING_TABLES}
    landed = write_and_read(_union([
        p.select(F.lit(t).alias("source"), "request_id", "page_token", "valid").distinct() for t, p in parsed.items()
    ]), "landed-requests")
    pages = ex.usable_pages(landing.playlist_item_pages)
    comments = parsed["comment_thread_pages"].filter("valid").select(
        "request_id", "page_token", "fetched_at", "body", F.col("j.nextPageToken").alias("next_token")
    )
    comment_pages = latest_per_key(comments, ["request_id", "page_token"], ["next_token"])
    listed = pages.select(F.explode("items.snippet.resourceId.videoId").alias("video_id"))
    playlists = ex.extract_playlists(ex.extract_channels(landing.channel_responses))
    wanted = _union([
        landed.select(*REQUEST),
        _requests(playlists, "playlist_item_pages", "playlist_id"),
        _requests(pages.filter("next_token IS NOT NULL"), "playlist_item_pages", "request_id", "next_token"),
        _requests(comment_pages.filter("next_token IS NOT NULL"), "comment_thread_pages", "request_id", "next_token"),
        _requests(listed, "video_responses", "video_id"),
        _requests(listed, "comment_thread_pages", "video_id"),
    ]).filter("request_id IS NOT NULL").distinct()
    code = F.from_json("body", "error struct<code:string>")["error"]["code"]
    disabled = landing.comment_thread_pages.filter(~F.col("ok") & (code == COMMENTS_DISABLED)).select(
        F.lit("comment_thread_pages").alias("source"), "request_id"
    )

    def same(a: DataFrame, b: DataFrame):
        return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in REQUEST])

    answered = landed.filter("valid").select(*REQUEST).toDF(*REQUEST)
    open_ = wanted.join(disabled, ["source", "request_id"], "left_anti")
    open_ = open_.join(answered, same(open_, answered), "left_anti")
    failed = _union([
        p.filter(~F.col("valid")).select(F.lit(t).alias("source"), "request_id", "page_token", "ok", "fetched_at", "body")
        for t, p in parsed.items()
    ]).distinct().groupBy(*REQUEST).count()
    return open_.join(failed, same(open_, failed), "left").select(
        *[open_[c] for c in REQUEST], F.coalesce("count", F.lit(0)).alias("failures")
    )


# The same result in SQL, over the landing tables.
NEXT_REQUESTS_SQL = f"""WITH {ex._CHANNELS_CTE}, {ex._PAGES_CTE}, landed AS (
  {' UNION ALL '.join(f"SELECT '{t}' AS source, request_id, page_token, ok, fetched_at, body FROM {t}" for t in LANDING_TABLES)}
), comment_pages AS (
  SELECT request_id, json_extract_string(body, '$.nextPageToken') AS next_token FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_token ORDER BY fetched_at DESC, body DESC) AS rn
    FROM comment_thread_pages WHERE ok AND json_valid(body)) WHERE rn = 1
), listed AS (
  SELECT unnest(json_extract_string(body, '$.items[*].snippet.resourceId.videoId')) AS video_id FROM pg
), wanted AS (
  SELECT source, request_id, page_token FROM landed
  UNION SELECT 'playlist_item_pages', channel_plid, NULL FROM ch
  UNION SELECT 'playlist_item_pages', request_id, next_token FROM pg WHERE next_token IS NOT NULL
  UNION SELECT 'comment_thread_pages', request_id, next_token FROM comment_pages WHERE next_token IS NOT NULL
  UNION SELECT 'video_responses', video_id, NULL FROM listed WHERE video_id IS NOT NULL
  UNION SELECT 'comment_thread_pages', video_id, NULL FROM listed WHERE video_id IS NOT NULL
)
SELECT w.source, w.request_id, w.page_token,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM landed) l WHERE l.source = w.source AND l.request_id = w.request_id
          AND l.page_token IS NOT DISTINCT FROM w.page_token) AS failures
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.source = w.source AND l.request_id = w.request_id
                    AND l.page_token IS NOT DISTINCT FROM w.page_token AND l.ok AND json_valid(l.body))
  AND NOT (w.source = 'comment_thread_pages' AND w.request_id IN (
    SELECT request_id FROM comment_thread_pages
    WHERE NOT ok AND json_valid(body) AND json_extract_string(body, '$.error.code') = '403'))
"""
