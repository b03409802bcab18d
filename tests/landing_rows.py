"""Builders of landed API responses for tests; every id, title and text in
them is made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from channelhouse.sources.landing import Landing
from channelhouse.sources.schemas import LANDING_SCHEMA, LANDING_TABLES

T0 = dt.datetime(2026, 10, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def channel_body(cid, title="Chan", uploads=None, subs="10", views="100", extra_item=None, **drop):
    stats = {"viewCount": views, "subscriberCount": subs}
    stats = {k: v for k, v in stats.items() if v is not None}
    item = {
        "id": cid,
        "snippet": {"title": title, "description": f"about {title}", "publishedAt": "2015-05-05T10:00:00Z"},
        "contentDetails": {"relatedPlaylists": {"uploads": uploads or "UU" + cid[2:]}},
        "statistics": stats,
    }
    items = [item] + ([extra_item] if extra_item else [])
    return json.dumps({"items": items})


def page_body(pid, cid, videos, next_token=None):
    items = [
        {"snippet": {"channelId": cid, "playlistId": pid, "resourceId": {"videoId": v}}} for v in videos
    ]
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def video_body(vid, title="Vid", duration="PT1M", stats=None, caption="false"):
    item = {
        "id": vid,
        "snippet": {"title": title, "description": "d", "publishedAt": "2022-03-04T05:06:07.123456Z"},
        "contentDetails": {"duration": duration, "caption": caption},
    }
    if stats is not None:
        item["statistics"] = stats
    return json.dumps({"items": [item]})


def comment(cid, vid, text="nice", author="@someone", when="2023-01-02T03:04:05Z"):
    s = {"videoId": vid, "textDisplay": text, "authorDisplayName": author, "publishedAt": when}
    s = {k: v for k, v in s.items() if v is not None}
    return {"snippet": {"topLevelComment": {"id": cid, "snippet": s}}}


def comment_body(items, next_token=None):
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def landing(spark, **tables):
    """A Landing from lists of (request_id, page_token, ok, fetched_at, body)."""
    frames = {t: spark.createDataFrame(tables.get(t, []), LANDING_SCHEMA) for t in LANDING_TABLES}
    return Landing(**frames)


def simple_batch(spark, cid="UCaaaa", videos=("v1", "v2"), t=0):
    """One channel with a one-page playlist, its videos and a comment page each."""
    pid = "UU" + cid[2:]
    return dict(
        channel_responses=[(cid, None, True, at(t), channel_body(cid))],
        playlist_item_pages=[(pid, None, True, at(t + 1), page_body(pid, cid, list(videos)))],
        video_responses=[(v, None, True, at(t + 2), video_body(v, stats={"viewCount": "5"})) for v in videos],
        comment_thread_pages=[
            (v, None, True, at(t + 3), comment_body([comment(f"c-{v}", v)])) for v in videos
        ],
    )


def collect_sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def lit_null():
    return F.lit(None)
