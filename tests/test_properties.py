"""Randomised checks of the column functions against plain Python rules."""

import random
import re

from pyspark.sql import functions as F

from channelhouse.functions import clean_text, duration_seconds, whole_number


def _strings(alphabet, n, seed, max_len=12):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))),) for _ in range(n)]


def test_durations_are_the_sum_of_their_parts(spark):
    rnd, rows = random.Random(1), []
    for _ in range(1000):
        parts = [(unit, size, rnd.randint(0, 999)) for unit, size in (("H", 3600), ("M", 60), ("S", 1)) if rnd.random() < 0.7]
        rows.append(("PT" + "".join(f"{n}{unit}" for unit, _, n in parts), sum(size * n for _, size, n in parts)))
    df = spark.createDataFrame(rows, "t string, want long")
    assert df.filter(~duration_seconds("t").eqNullSafe(F.col("want"))).isEmpty()


def test_whole_numbers_match_python(spark):
    rows = _strings("0123456789 -+.e\n", 3000, 2, max_len=22) + [("9223372036854775807",), ("9223372036854775808",)]
    got = spark.createDataFrame(rows, "t string").select("t", whole_number("t").alias("n")).collect()
    for r in got:
        ok = re.fullmatch("[0-9]+", r.t) is not None and int(r.t) < 2**63
        assert r.n == (int(r.t) if ok else None), repr(r.t)


def test_clean_text_is_idempotent_without_decoded_markup(spark):
    rows = _strings("ab <>/&;#x39ampltq \t é\U0001F600", 3000, 3, max_len=30)
    df = spark.createDataFrame(rows, "t string").select("t", clean_text("t").alias("c"))
    twice = df.select("t", "c", clean_text("c").alias("cc")).collect()
    checked = 0
    for r in twice:
        if "<" in r.c or "&" in r.c:
            continue  # decoded text can itself look like markup
        checked += 1
        assert r.cc == r.c, repr(r.t)
        assert r.c == r.c.strip() and "  " not in r.c
    assert checked > 1000


def test_clean_text_null(spark):
    assert spark.createDataFrame([(None,)], "t string").select(clean_text(F.col("t"))).first()[0] is None


def test_hour_and_month_starts_ignore_session_zone(spark):
    import datetime as dt

    from channelhouse.functions.timestamps import hour_start, month_start
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 10, 45, 12, 5),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", z)
            got = df.select(hour_start("t"), month_start("t")).first()
            assert tuple(got) == (dt.datetime(2024, 3, 31, 10, 0), dt.date(2024, 3, 1)), z
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
