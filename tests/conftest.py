import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from channelhouse.sources.schemas import WAREHOUSE_SCHEMAS
from channelhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def make_warehouse(spark, **rows):
    """A warehouse from lists of row dicts; columns not given are NULL."""
    frames = {}
    for table, schema in WAREHOUSE_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(table, [])]
        frames[table] = spark.createDataFrame(data, schema)
    return Warehouse(**frames)


@pytest.fixture(scope="session")
def golden(spark):
    """A hand-sized warehouse: a shared channel name, a channel without videos,
    a repeated bridge row (v3), a bridge row without a video (v9), a video
    without a bridge row (v7), year boundaries and an all-NULL average."""
    channels = [
        ("UCa", "Alpha", 3000000000, "UUa"), ("UCb", "Beta", 900, "UUb"),
        ("UCc", "Alpha", 10, "UUc"), ("UCd", "Delta", 0, "UUd"), ("UCe", "Echo", 5, "UUe"),
    ]
    bridge = {"UCa": ["v1", "v2"], "UCb": ["v3", "v3", "v4", "v9"], "UCc": ["v5"], "UCd": [], "UCe": ["v6"]}
    videos = [
        ("v1", "Intro", "2022-01-01 00:00:00", 500, 40, 7, 60, "true"),
        ("v2", "Outro", "2021-12-31 23:59:59", 300, 0, 0, 120, "false"),
        ("v3", "Demo", "2022-12-31 23:59:59", 900, 40, 9, 30, "true"),
        ("v4", "Live", "2023-01-01 00:00:00", 100, 5, 2, 90, "false"),
        ("v5", "Intro", "2020-06-01 00:00:00", 500, 1, 7, None, "true"),
        ("v6", "Soon", "2022-06-15 00:00:00", 0, 0, 0, None, "false"),
        ("v7", "Orphan", "2022-03-01 00:00:00", 9999, 99, 50, 10, "true"),
    ]
    return make_warehouse(
        spark,
        channel_details=[
            dict(channel_id=c, channel_name=n, channel_vc=vc, channel_plid=p) for c, n, vc, p in channels
        ],
        playlist_table=[dict(playlist_id=p, channel_id=c) for c, _, _, p in channels],
        primary_table=[
            dict(channel_id=c, playlist_id="UU" + c[2:], video_id=v) for c, vs in bridge.items() for v in vs
        ],
        video_table=[
            dict(video_id=v, video_name=n, video_pubat=ts(p), video_vc=vc, video_likes=lk, video_favc=0,
                 video_cmntc=cm, video_duration=d, video_captionsts=cap)
            for v, n, p, vc, lk, cm, d, cap in videos
        ],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]
