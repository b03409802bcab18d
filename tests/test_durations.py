import pytest
from pyspark.sql import functions as F

from channelhouse.functions import duration_seconds

CASES = [
    ("PT1H2M3S", 3723), ("PT15M", 900), ("PT1H5S", 3605), ("PT90M", 5400), ("PT", 0),
    ("P1DT2H", 7200), ("P1Y2M3DT4M", 240), ("P0D", None), ("P1WT1H", None), ("PT1.5S", 0),
    ("PT1M1.5S", 60), ("PT5Sjunk", 5), ("xPT5S", None), ("pt5s", None), ("", None), (None, None),
]


def test_duration_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    assert got == [s for _, s in CASES]


@pytest.mark.parametrize("hours, minutes, seconds", [(1, 2, 3), (0, 59, 59), (27, 0, 8), (0, 0, 0)])
def test_durations_made_from_known_parts(spark, hours, minutes, seconds):
    total = hours * 3600 + minutes * 60 + seconds
    texts = [f"PT{hours}H{minutes}M{seconds}S", f"PT{hours * 60 + minutes}M{seconds}S", f"PT{total}S", f"P3DT{total}S"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0] for r in df.select(duration_seconds("t")).collect()} == {total}


def test_a_duration_too_large_to_store_is_null(spark):
    texts = ["PT9999999999999999H", "PT99999999999999999999H", "PT9223372036854775807S", "PT1M9223372036854775807S"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_seconds(F.col("t")))
    assert [r[0] for r in df.collect()] == [None, None, 2**63 - 1, None]
