"""Landed API responses turned into validated warehouse records.

Every extractor is a batch job over all landed responses of every channel at
once.  Invalid responses are rejected row by row (see ``landing_rejects``)
instead of failing the batch.  A repeated or re-fetched response resolves to
its latest valid version: latest ``fetched_at``, then greatest ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.durations import duration_seconds
from channelhouse.functions.numbers import whole_number
from channelhouse.functions.timestamps import utc_timestamp
from channelhouse.operators.latest import latest_per_key
from channelhouse.session import write_and_read
from channelhouse.sources.landing import parse_body

CHANNEL_COLUMNS = [
    "channel_id", "channel_name", "channel_des", "channel_pat",
    "channel_plid", "channel_sub", "channel_vc", "fetched_at",
]
VIDEO_COLUMNS = [
    "video_id", "video_name", "video_desc", "video_pubat", "video_vc", "video_likes",
    "video_favc", "video_cmntc", "video_duration", "video_captionsts", "fetched_at",
]
COMMENT_COLUMNS = ["comment_id", "video_id", "comment_text", "comment_author", "comment_pubdate"]
VIDEO_COUNTERS = {
    "video_vc": "viewCount",
    "video_likes": "likeCount",
    "video_favc": "favoriteCount",
    "video_cmntc": "commentCount",
}


def _items_size(items: Column) -> Column:
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))


def _all_present(*cols: Column) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c.isNotNull()
    return out


# ---------------------------------------------------------------- channels

def channel_records(channel_responses: DataFrame) -> DataFrame:
    """Every landed channel row with its first item checked.

    Columns: the landing columns, ``valid`` (ok, parseable), ``found``
    (a first item exists), ``complete`` (required fields present),
    ``numeric`` (counters are whole-number text) and the projected fields.
    """
    p = parse_body(channel_responses, "channel_responses")
    it = F.get(F.col("j.items"), 0)
    sub, views = it["statistics"]["subscriberCount"], it["statistics"]["viewCount"]
    required = _all_present(
        it["id"], it["snippet"]["title"], it["snippet"]["description"],
        it["snippet"]["publishedAt"], it["contentDetails"]["relatedPlaylists"]["uploads"],
        sub, views,
    )
    return p.select(
        "request_id", "page_token", "ok", "fetched_at", "body", "valid",
        (_items_size(F.col("j.items")) > 0).alias("found"),
        required.alias("complete"),
        (whole_number(sub).isNotNull() & whole_number(views).isNotNull()).alias("numeric"),
        it["id"].alias("channel_id"),
        it["snippet"]["title"].alias("channel_name"),
        it["snippet"]["description"].alias("channel_des"),
        utc_timestamp(it["snippet"]["publishedAt"]).alias("channel_pat"),
        it["contentDetails"]["relatedPlaylists"]["uploads"].alias("channel_plid"),
        whole_number(sub).alias("channel_sub"),
        whole_number(views).alias("channel_vc"),
    )


def extract_channels(channel_responses: DataFrame) -> DataFrame:
    """One validated record per channel id: the latest valid response's first item."""
    recs = channel_records(channel_responses).filter(
        F.col("valid") & F.col("found") & F.col("complete") & F.col("numeric")
    )
    values = [c for c in CHANNEL_COLUMNS if c != "channel_id"]
    return latest_per_key(recs, ["channel_id"], values).select(*CHANNEL_COLUMNS)


def extract_playlists(channels: DataFrame) -> DataFrame:
    """``(channel_id, playlist_id)``: each extracted channel's uploads playlist."""
    return channels.select("channel_id", F.col("channel_plid").alias("playlist_id"))


# ----------------------------------------------------------- playlist pages

def usable_pages(playlist_item_pages: DataFrame) -> DataFrame:
    """One standing page per ``(request_id, page_token)``: the latest usable row.

    A failed row never stands, so a failed page followed by a successful retry
    resolves to the retry.  Columns: ``request_id, page_token, next_token,
    items``.
    """
    p = parse_body(playlist_item_pages, "playlist_item_pages").filter("valid")
    p = p.select(
        "request_id", "page_token", "fetched_at", "body",
        F.col("j.nextPageToken").alias("next_token"), F.col("j.items").alias("items"),
    )
    # Stored, since completeness and items are both read from it, each more than once.
    return write_and_read(latest_per_key(p, ["request_id", "page_token"], ["next_token", "items"]), "usable-pages")


def assemble_playlist_pages(playlist_item_pages: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per landed playlist: usable pages, items, and whether the chain is complete.

    Complete means a usable first page exists and every ``nextPageToken`` on a
    usable page names a usable page of the same playlist.  The check is one
    anti-join of tokens against pages, not a page-by-page walk, so its cost
    does not grow with chain length.
    """
    pages = usable_pages(playlist_item_pages) if pages is None else pages
    stats = pages.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(_items_size(F.col("items"))).cast("bigint").alias("items"),
        F.max(F.col("page_token").isNull()).alias("has_first"),
    )
    tokens = pages.filter(F.col("next_token").isNotNull()).select(
        "request_id", F.col("next_token").alias("page_token")
    )
    dangling = (
        tokens.join(pages.select("request_id", "page_token"), ["request_id", "page_token"], "left_anti")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("dangling"))
    )
    landed = playlist_item_pages.select("request_id").distinct()
    return (
        landed.join(stats, "request_id", "left")
        .join(dangling, "request_id", "left")
        .select(
            F.col("request_id").alias("playlist_id"),
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            (F.coalesce("has_first", F.lit(False)) & F.col("dangling").isNull()).alias("complete"),
        )
    )


def extract_playlist_videos(
    playlist_item_pages: DataFrame,
    pages: DataFrame | None = None,
    assembled: DataFrame | None = None,
) -> DataFrame:
    """Bridge rows ``(channel_id, playlist_id, video_id)`` of complete playlists.

    One row per item with a video id on the standing pages; a video listed
    twice gives two rows, a page landed twice gives its items once.
    """
    pages = usable_pages(playlist_item_pages) if pages is None else pages
    if assembled is None:
        assembled = assemble_playlist_pages(playlist_item_pages, pages)
    complete = assembled.filter("complete").select(F.col("playlist_id").alias("request_id"))
    items = pages.join(complete, "request_id", "left_semi").select(F.explode("items").alias("it"))
    return items.select(
        F.col("it.snippet.channelId").alias("channel_id"),
        F.col("it.snippet.playlistId").alias("playlist_id"),
        F.col("it.snippet.resourceId.videoId").alias("video_id"),
    ).filter(F.col("video_id").isNotNull())


def list_channel_videos(playlists: DataFrame, bridge: DataFrame) -> DataFrame:
    """``(channel_id, video_id)`` per listed item of each channel's complete playlist.

    ``playlists`` is ``extract_playlists`` output; ``bridge`` is
    ``extract_playlist_videos`` output.  The channel id comes from the channel
    record, not the item.  Repeats are kept.
    """
    return playlists.join(bridge.select("playlist_id", "video_id"), "playlist_id").select(
        "channel_id", "video_id"
    )


# ------------------------------------------------------------------ videos

def video_items(video_responses: DataFrame) -> DataFrame:
    """Every item of every ok, parseable video response, checked and projected."""
    p = parse_body(video_responses, "video_responses").filter("valid")
    p = p.select("request_id", "fetched_at", "body", F.explode("j.items").alias("it"))
    return _video_fields(p, F.col("it"))


def _video_fields(p: DataFrame, it: Column) -> DataFrame:
    stats = it["statistics"]
    required = _all_present(
        it["id"], it["snippet"]["title"], it["snippet"]["description"],
        it["snippet"]["publishedAt"], it["contentDetails"]["duration"],
        it["contentDetails"]["caption"], stats,
    )
    numeric = F.lit(True)
    counters = []
    for name, field in VIDEO_COUNTERS.items():
        text = stats[field]
        numeric = numeric & (text.isNull() | whole_number(text).isNotNull())
        counters.append(F.coalesce(whole_number(text), F.lit(0).cast("bigint")).alias(name))
    return p.select(
        *[c for c in p.columns if c != "it"],
        required.alias("complete"),
        numeric.alias("numeric"),
        it["id"].alias("video_id"),
        it["snippet"]["channelId"].alias("channel_id"),
        it["snippet"]["title"].alias("video_name"),
        it["snippet"]["description"].alias("video_desc"),
        utc_timestamp(it["snippet"]["publishedAt"]).alias("video_pubat"),
        *counters,
        duration_seconds(it["contentDetails"]["duration"]).alias("video_duration"),
        it["contentDetails"]["caption"].alias("video_captionsts"),
    )


def video_snapshots(video_responses: DataFrame) -> DataFrame:
    """Every valid video record with its ``fetched_at`` and ``body``, listed or not."""
    return video_items(video_responses).filter(F.col("complete") & F.col("numeric"))


def extract_videos(video_responses: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One validated record per listed video: its latest valid snapshot.

    ``listed`` holds a ``video_id`` column (``list_channel_videos`` output);
    responses for other videos are ignored.  ``None`` keeps every video.
    """
    snaps = video_snapshots(video_responses)
    # Latest first, then the listed filter: the filter is on the key, so the order does
    # not change the result, and few rows are left of a video fetched all the time.
    latest = latest_per_key(snaps, ["video_id"], [c for c in VIDEO_COLUMNS if c != "video_id"]).select(*VIDEO_COLUMNS)
    if listed is not None:
        latest = latest.join(listed.select("video_id"), "video_id", "left_semi")
    return latest


def normalize_durations(video_responses: DataFrame) -> DataFrame:
    """Each distinct duration text of landed video items, with its seconds."""
    p = parse_body(video_responses, "video_responses").filter("valid")
    texts = (
        p.select(F.explode("j.items.contentDetails.duration").alias("duration_text"))
        .filter(F.col("duration_text").isNotNull())
        .distinct()
    )
    return texts.select("duration_text", duration_seconds("duration_text").alias("seconds"))


# ---------------------------------------------------------------- comments

def comment_ok(item: Column) -> Column:
    top = item["snippet"]["topLevelComment"]
    s = top["snippet"]
    return _all_present(top["id"], s["videoId"], s["textDisplay"], s["authorDisplayName"], s["publishedAt"])


def first_comment_pages(comment_thread_pages: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Per video, its standing first page: the latest ok, parseable one."""
    p = parse_body(comment_thread_pages, "comment_thread_pages").filter(
        F.col("valid") & F.col("page_token").isNull()
    )
    p = p.select("request_id", "fetched_at", "body", F.col("j.items").alias("items"))
    latest = latest_per_key(p, ["request_id"], ["items"])
    if listed is not None:
        ids = listed.select(F.col("video_id").alias("request_id"))
        latest = latest.join(ids, "request_id", "left_semi")
    return latest


def extract_comments(
    comment_thread_pages: DataFrame, listed: DataFrame | None = None, limit: int = 50
) -> DataFrame:
    """Top-level comments of each listed video's first page, at most ``limit``.

    Items are kept in page order up to, not including, the first malformed
    one; later pages and replies are never read.
    """
    pages = first_comment_pages(comment_thread_pages, listed)
    bad_at = F.array_position(F.transform("items", lambda x: ~comment_ok(x)), True)
    keep = F.least(
        F.when(bad_at > 0, bad_at - 1).otherwise(_items_size(F.col("items"))), F.lit(limit)
    )
    kept = pages.filter(F.col("items").isNotNull()).select(
        F.explode(F.slice("items", 1, keep)).alias("it")
    )
    return kept.select(*comment_fields(F.col("it")))


def comment_fields(item: Column) -> list[Column]:
    """The columns of ``comment_table`` from an item of a comment page."""
    top = item["snippet"]["topLevelComment"]
    return [
        top["id"].alias("comment_id"),
        top["snippet"]["videoId"].alias("video_id"),
        top["snippet"]["textDisplay"].alias("comment_text"),
        top["snippet"]["authorDisplayName"].alias("comment_author"),
        utc_timestamp(top["snippet"]["publishedAt"]).alias("comment_pubdate"),
    ]


# ----------------------------------------------------------------- rejects

def landing_rejects(landing) -> DataFrame:
    """Every distinct landed row the ingest cannot use, with the first reason.

    Reasons in order: ``failed``, ``invalid_json``, ``not_found`` (channel
    response without items), ``missing_field``, ``bad_number``.  Playlist
    pages and video responses with empty items are rejected only as failed
    or invalid JSON.
    """
    base_cols = ["request_id", "page_token", "fetched_at", "ok", "body"]

    def reason(ok: Column, valid: Column, *rest: tuple[Column, str]) -> Column:
        r = F.when(~ok, "failed").when(~valid, "invalid_json")
        for cond, name in rest:
            r = r.when(cond, name)
        return r

    ch = channel_records(landing.channel_responses)
    ch = ch.select(
        F.lit("channel_responses").alias("source"), *base_cols,
        reason(F.col("ok"), F.col("valid"), (~F.col("found"), "not_found"),
               (~F.col("complete"), "missing_field"), (~F.col("numeric"), "bad_number")).alias("reason"),
    )

    pl = parse_body(landing.playlist_item_pages, "playlist_item_pages").select(
        F.lit("playlist_item_pages").alias("source"), *base_cols,
        reason(F.col("ok"), F.col("valid")).alias("reason"),
    )

    vp = parse_body(landing.video_responses, "video_responses")
    first = F.get(F.col("j.items"), 0)
    vf = _video_rejects(vp, first, base_cols, reason)

    cp = parse_body(landing.comment_thread_pages, "comment_thread_pages")
    any_bad = F.exists(F.coalesce(F.col("j.items"), F.array()), lambda x: ~comment_ok(x))
    cp = cp.select(
        F.lit("comment_thread_pages").alias("source"), *base_cols,
        reason(F.col("ok"), F.col("valid"), (any_bad, "missing_field")).alias("reason"),
    )
    # The reason is a function of the row, so identical repeats are removed
    # after the filter, shuffling only the rejected rows.
    out = ch.unionByName(pl).unionByName(vf).unionByName(cp).filter(F.col("reason").isNotNull())
    return out.distinct().select("source", "request_id", "page_token", "fetched_at", "reason")


def _video_rejects(vp: DataFrame, first: Column, base_cols, reason) -> DataFrame:
    vf = _video_fields(vp.withColumn("it", first), F.col("it"))
    has_item = _items_size(F.col("j.items")) > 0
    return vf.select(
        F.lit("video_responses").alias("source"), *base_cols,
        reason(F.col("ok"), F.col("valid"),
               (has_item & ~F.col("complete"), "missing_field"),
               (has_item & ~F.col("numeric"), "bad_number")).alias("reason"),
    )


# ------------------------------------------------- the same results in SQL
# Each statement runs over the landing tables registered as views under their
# own names; the tests run them in DuckDB, whose JSON functions share no
# parsing code with Spark's.

_DURATION_SQL = (
    "CASE WHEN regexp_matches({t}, '^P(?:\\d+Y)?(?:\\d+M)?(?:\\d+D)?T') THEN "
    + " + ".join(
        f"coalesce(try_cast(nullif(regexp_extract({{t}}, "
        f"'^P(?:\\d+Y)?(?:\\d+M)?(?:\\d+D)?T(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+)S)?', {g}), '') AS BIGINT), 0) * {m}"
        for g, m in ((1, 3600), (2, 60), (3, 1))
    )
    + " END"
)


def _whole(x: str) -> str:
    return f"(regexp_full_match({x}, '[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


NORMALIZE_DURATIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT unnest(json_extract_string(body, '$.items[*].contentDetails.duration')) AS duration_text
  FROM video_responses WHERE ok AND json_valid(body)
)
SELECT duration_text, CAST({_DURATION_SQL.format(t='duration_text')} AS BIGINT) AS seconds
FROM d WHERE duration_text IS NOT NULL
"""

_CHANNELS_CTE = f"""
ch_first AS (
  SELECT fetched_at, body, json_extract(body, '$.items[0]') AS it
  FROM channel_responses WHERE ok AND json_valid(body)
), ch_fields AS (
  SELECT fetched_at, body,
         json_extract_string(it, '$.id') AS channel_id,
         json_extract_string(it, '$.snippet.title') AS channel_name,
         json_extract_string(it, '$.snippet.description') AS channel_des,
         json_extract_string(it, '$.snippet.publishedAt') AS pat,
         json_extract_string(it, '$.contentDetails.relatedPlaylists.uploads') AS channel_plid,
         json_extract_string(it, '$.statistics.subscriberCount') AS sub,
         json_extract_string(it, '$.statistics.viewCount') AS vc
  FROM ch_first WHERE it IS NOT NULL
), ch_valid AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, body DESC) AS rn
  FROM ch_fields
  WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL AND channel_des IS NOT NULL
    AND pat IS NOT NULL AND channel_plid IS NOT NULL AND {_whole('sub')} AND {_whole('vc')}
), ch AS (
  SELECT channel_id, channel_name, channel_des, try_cast(rtrim(pat, 'Z') AS TIMESTAMP) AS channel_pat,
         channel_plid, CAST(sub AS BIGINT) AS channel_sub, CAST(vc AS BIGINT) AS channel_vc, fetched_at
  FROM ch_valid WHERE rn = 1
)"""

EXTRACT_CHANNELS_SQL = f"WITH {_CHANNELS_CTE}\nSELECT * FROM ch"

EXTRACT_PLAYLISTS_SQL = f"WITH {_CHANNELS_CTE}\nSELECT channel_id, channel_plid AS playlist_id FROM ch"

_PAGES_CTE = """
pg_usable AS (
  SELECT request_id, page_token, fetched_at, body FROM playlist_item_pages WHERE ok AND json_valid(body)
), pg AS (
  SELECT request_id, page_token, body, json_extract_string(body, '$.nextPageToken') AS next_token,
         coalesce(json_array_length(body, '$.items'), 0) AS n_items
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, page_token ORDER BY fetched_at DESC, body DESC) AS rn
        FROM pg_usable) x
  WHERE rn = 1
), pg_stats AS (
  SELECT request_id, count(*) AS pages, sum(n_items) AS items, bool_or(page_token IS NULL) AS has_first
  FROM pg GROUP BY request_id
), pg_dangling AS (
  SELECT DISTINCT a.request_id FROM pg a
  WHERE a.next_token IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM pg b WHERE b.request_id = a.request_id AND b.page_token = a.next_token)
), assembled AS (
  SELECT l.request_id AS playlist_id, CAST(coalesce(s.pages, 0) AS BIGINT) AS pages,
         CAST(coalesce(s.items, 0) AS BIGINT) AS items,
         coalesce(s.has_first, false) AND d.request_id IS NULL AS complete
  FROM (SELECT DISTINCT request_id FROM playlist_item_pages) l
  LEFT JOIN pg_stats s ON s.request_id = l.request_id
  LEFT JOIN pg_dangling d ON d.request_id = l.request_id
), bridge AS (
  SELECT json_extract_string(it, '$.snippet.channelId') AS channel_id,
         json_extract_string(it, '$.snippet.playlistId') AS playlist_id,
         json_extract_string(it, '$.snippet.resourceId.videoId') AS video_id
  FROM (SELECT unnest(json_extract(body, '$.items[*]')) AS it FROM pg
        WHERE request_id IN (SELECT playlist_id FROM assembled WHERE complete)) i
)"""

ASSEMBLE_PLAYLIST_PAGES_SQL = f"WITH {_PAGES_CTE}\nSELECT * FROM assembled"

EXTRACT_PLAYLIST_VIDEOS_SQL = f"WITH {_PAGES_CTE}\nSELECT * FROM bridge WHERE video_id IS NOT NULL"

_LISTED_CTE = f"""{_CHANNELS_CTE}, {_PAGES_CTE}, listed AS (
  SELECT ch.channel_id, b.video_id FROM ch JOIN bridge b ON b.playlist_id = ch.channel_plid
  WHERE b.video_id IS NOT NULL
)"""

LIST_CHANNEL_VIDEOS_SQL = f"WITH {_LISTED_CTE}\nSELECT channel_id, video_id FROM listed"

_COUNTERS_SQL = {"video_vc": "vc", "video_likes": "lk", "video_favc": "fv", "video_cmntc": "cm"}

# Every valid video record of every landed response, listed or not.
_VIDEO_SNAPSHOTS_CTE = f"""vr AS (
  SELECT fetched_at, body, unnest(json_extract(body, '$.items[*]')) AS it
  FROM video_responses WHERE ok AND json_valid(body)
), vf AS (
  SELECT fetched_at, body,
         json_extract_string(it, '$.id') AS video_id,
         json_extract_string(it, '$.snippet.title') AS title,
         json_extract_string(it, '$.snippet.description') AS description,
         json_extract_string(it, '$.snippet.publishedAt') AS pat,
         json_extract_string(it, '$.contentDetails.duration') AS duration,
         json_extract_string(it, '$.contentDetails.caption') AS caption,
         json_type(it, '$.statistics') AS stats,
         json_extract_string(it, '$.statistics.viewCount') AS vc,
         json_extract_string(it, '$.statistics.likeCount') AS lk,
         json_extract_string(it, '$.statistics.favoriteCount') AS fv,
         json_extract_string(it, '$.statistics.commentCount') AS cm
  FROM vr
), snap AS (
  SELECT video_id, title AS video_name, description AS video_desc,
         try_cast(rtrim(pat, 'Z') AS TIMESTAMP) AS video_pubat,
         {', '.join(f"coalesce(try_cast({x} AS BIGINT), 0) AS {c}" for c, x in _COUNTERS_SQL.items())},
         CAST({_DURATION_SQL.format(t='duration')} AS BIGINT) AS video_duration,
         caption AS video_captionsts, fetched_at, body
  FROM vf
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL AND pat IS NOT NULL
    AND duration IS NOT NULL AND caption IS NOT NULL AND stats = 'OBJECT'
    AND {' AND '.join(f"({x} IS NULL OR {_whole(x)})" for x in _COUNTERS_SQL.values())}
), snap_latest AS (
  SELECT * EXCLUDE (rn, body) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, body DESC) AS rn FROM snap
  ) x WHERE rn = 1
)"""

EXTRACT_VIDEOS_SQL = f"""WITH {_LISTED_CTE}, {_VIDEO_SNAPSHOTS_CTE}
SELECT * FROM snap_latest WHERE video_id IN (SELECT video_id FROM listed)
"""


_COMMENT_FIELDS = ["id", "snippet.videoId", "snippet.textDisplay", "snippet.authorDisplayName", "snippet.publishedAt"]


def _comment_bad_sql(x: str) -> str:
    return " OR ".join(
        f"json_extract_string({x}, '$.snippet.topLevelComment.{f}') IS NULL" for f in _COMMENT_FIELDS
    )


def comments_cte(listed: str) -> str:
    """SQL common table expressions ending in ``comments``: the first-page
    comments of the videos in the relation named ``listed`` (column ``video_id``)."""
    return f"""cp AS (
  SELECT request_id, fetched_at, body FROM comment_thread_pages
  WHERE ok AND json_valid(body) AND page_token IS NULL
), first_page AS (
  SELECT request_id, json_extract(body, '$.items[*]') AS items
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, body DESC) AS rn FROM cp) x
  WHERE rn = 1 AND request_id IN (SELECT video_id FROM {listed})
), cut AS (
  SELECT items, coalesce(list_position(list_transform(items, lambda x: {_comment_bad_sql('x')}), true), 0) AS bad_at
  FROM first_page WHERE items IS NOT NULL
), kept AS (
  SELECT unnest(items[1:least(CASE WHEN bad_at > 0 THEN bad_at - 1 ELSE len(items) END, 50)]) AS it FROM cut
), comments AS (
  SELECT json_extract_string(it, '$.snippet.topLevelComment.id') AS comment_id,
         json_extract_string(it, '$.snippet.topLevelComment.snippet.videoId') AS video_id,
         json_extract_string(it, '$.snippet.topLevelComment.snippet.textDisplay') AS comment_text,
         json_extract_string(it, '$.snippet.topLevelComment.snippet.authorDisplayName') AS comment_author,
         try_cast(rtrim(json_extract_string(it, '$.snippet.topLevelComment.snippet.publishedAt'), 'Z') AS TIMESTAMP)
           AS comment_pubdate
  FROM kept
)"""


EXTRACT_COMMENTS_SQL = f"WITH {_LISTED_CTE}, {comments_cte('listed')}\nSELECT * FROM comments"


def _first_item_sql(table: str) -> str:
    return (
        f"SELECT DISTINCT request_id, page_token, ok, fetched_at, body, coalesce(json_valid(body), false) AS valid, "
        f"CASE WHEN json_valid(body) THEN json_extract(body, '$.items[0]') END AS it FROM {table}"
    )


def _missing_sql(paths: list[str]) -> str:
    return " OR ".join(f"json_extract_string(it, '$.{p}') IS NULL" for p in paths)


def _bad_number_sql(paths: list[str]) -> str:
    parts = []
    for p in paths:
        value = f"json_extract_string(it, '$.{p}')"
        parts.append(f"({value} IS NOT NULL AND NOT {_whole(value)})")
    return " OR ".join(parts)


_CHANNEL_REQUIRED = ["id", "snippet.title", "snippet.description", "snippet.publishedAt",
                     "contentDetails.relatedPlaylists.uploads", "statistics.subscriberCount", "statistics.viewCount"]
_VIDEO_REQUIRED = ["id", "snippet.title", "snippet.description", "snippet.publishedAt",
                   "contentDetails.duration", "contentDetails.caption"]
_VIDEO_COUNTERS = ["statistics.viewCount", "statistics.likeCount", "statistics.favoriteCount",
                   "statistics.commentCount"]

LANDING_REJECTS_SQL = f"""
WITH ch AS ({_first_item_sql('channel_responses')}),
pl AS (SELECT DISTINCT request_id, page_token, ok, fetched_at, body, coalesce(json_valid(body), false) AS valid
       FROM playlist_item_pages),
vi AS ({_first_item_sql('video_responses')}),
co AS (
  SELECT DISTINCT request_id, page_token, ok, fetched_at, body, coalesce(json_valid(body), false) AS valid,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS items
  FROM comment_thread_pages
), reasons AS (
  SELECT 'channel_responses' AS source, request_id, page_token, fetched_at,
         CASE WHEN NOT ok THEN 'failed' WHEN NOT valid THEN 'invalid_json' WHEN it IS NULL THEN 'not_found'
              WHEN {_missing_sql(_CHANNEL_REQUIRED)} THEN 'missing_field'
              WHEN NOT ({_whole("json_extract_string(it, '$.statistics.subscriberCount')")}
                        AND {_whole("json_extract_string(it, '$.statistics.viewCount')")}) THEN 'bad_number'
         END AS reason
  FROM ch
  UNION ALL
  SELECT 'playlist_item_pages', request_id, page_token, fetched_at,
         CASE WHEN NOT ok THEN 'failed' WHEN NOT valid THEN 'invalid_json' END FROM pl
  UNION ALL
  SELECT 'video_responses', request_id, page_token, fetched_at,
         CASE WHEN NOT ok THEN 'failed' WHEN NOT valid THEN 'invalid_json' WHEN it IS NULL THEN NULL
              WHEN {_missing_sql(_VIDEO_REQUIRED)} OR coalesce(json_type(it, '$.statistics'), '') <> 'OBJECT'
                THEN 'missing_field'
              WHEN {_bad_number_sql(_VIDEO_COUNTERS)} THEN 'bad_number'
         END
  FROM vi
  UNION ALL
  SELECT 'comment_thread_pages', request_id, page_token, fetched_at,
         CASE WHEN NOT ok THEN 'failed' WHEN NOT valid THEN 'invalid_json'
              WHEN list_bool_or(list_transform(coalesce(items, []), lambda x: {_comment_bad_sql('x')}))
                THEN 'missing_field'
         END
  FROM co
)
SELECT source, request_id, page_token, fetched_at, reason FROM reasons WHERE reason IS NOT NULL
"""
