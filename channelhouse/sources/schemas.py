"""Fixed schemas of the warehouse tables and of the landed response bodies.

Body schemas are deliberately narrow (only the paths the extractors read), so
``from_json`` skips everything else.  Every leaf is a string, counters
included: the API quotes its counts, and a numeric field would turn ``"12"``
into NULL.  ``_corrupt`` receives the raw text of a body that does not parse.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def _schema(text: str) -> T.StructType:
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, {"string": S, "bigint": L, "timestamp_ntz": TS}[kind]))
    return T.StructType(fields)


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "channel_details": _schema(
        "channel_name string, channel_des string, channel_pat timestamp_ntz, "
        "channel_plid string, channel_sub bigint, channel_vc bigint, channel_id string"
    ),
    "playlist_table": _schema("playlist_id string, channel_id string, playlist_name string"),
    "primary_table": _schema("channel_id string, playlist_id string, video_id string"),
    "video_table": _schema(
        "video_id string, plid string, video_name string, video_desc string, "
        "video_pubat timestamp_ntz, video_vc bigint, video_likes bigint, video_favc bigint, "
        "video_cmntc bigint, video_duration bigint, video_captionsts string"
    ),
    "comment_table": _schema(
        "comment_id string, video_id string, comment_text string, comment_author string, "
        "comment_pubdate timestamp_ntz"
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", S),
        T.StructField("page_token", S),
        T.StructField("ok", T.BooleanType()),
        T.StructField("fetched_at", TS),
        T.StructField("body", S),
    ]
)

LANDING_TABLES = ("channel_responses", "playlist_item_pages", "video_responses", "comment_thread_pages")

_CORRUPT = T.StructField("_corrupt", S)

CHANNEL_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                _struct(
                    id=S,
                    snippet=_struct(title=S, description=S, publishedAt=S),
                    contentDetails=_struct(relatedPlaylists=_struct(uploads=S)),
                    statistics=_struct(subscriberCount=S, viewCount=S),
                )
            ),
        ),
        _CORRUPT,
    ]
)

PLAYLIST_BODY = T.StructType(
    [
        T.StructField("nextPageToken", S),
        T.StructField(
            "items",
            T.ArrayType(
                _struct(snippet=_struct(channelId=S, playlistId=S, resourceId=_struct(videoId=S)))
            ),
        ),
        _CORRUPT,
    ]
)

VIDEO_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                _struct(
                    id=S,
                    snippet=_struct(channelId=S, title=S, description=S, publishedAt=S),
                    contentDetails=_struct(duration=S, caption=S),
                    statistics=_struct(
                        viewCount=S, likeCount=S, favoriteCount=S, commentCount=S
                    ),
                )
            ),
        ),
        _CORRUPT,
    ]
)

COMMENT_BODY = T.StructType(
    [
        T.StructField("nextPageToken", S),
        T.StructField(
            "items",
            T.ArrayType(
                _struct(
                    snippet=_struct(
                        topLevelComment=_struct(
                            id=S,
                            snippet=_struct(
                                videoId=S, textDisplay=S, authorDisplayName=S, publishedAt=S
                            ),
                        )
                    )
                )
            ),
        ),
        _CORRUPT,
    ]
)

# A body whose items are kept as the texts they are, whatever they hold.
ITEM_TEXTS = T.StructType([T.StructField("items", T.ArrayType(S)), _CORRUPT])

BODY_SCHEMAS: dict[str, T.StructType] = {
    "channel_responses": CHANNEL_BODY,
    "playlist_item_pages": PLAYLIST_BODY,
    "video_responses": VIDEO_BODY,
    "comment_thread_pages": COMMENT_BODY,
}
