"""Ordered scans within a key, spread over time buckets.

A window partitioned by key alone sends every row of a key to one task; a
video fetched all the time, or an author posting around the clock, would
then be scanned by one core.  These operators partition by ``(key, time
bucket)`` instead and carry state across buckets through a small table with
one row per non-empty bucket.  A bucket task holds one key's rows of one
bucket (one minute by default), and the carry table's per-key windows hold
at most one row per minute of the key's time span, however many rows the
key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.timestamps import elapsed_micros


def _micros(ts: str) -> Column:
    return elapsed_micros("TIMESTAMP_NTZ'1970-01-01 00:00:00'", f"`{ts}`")


def with_previous(
    df: DataFrame,
    key: str,
    time: str,
    carry: Sequence[str],
    bucket_seconds: int = 60,
    descending: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for ``time`` and each carried column: the row before in time.

    Rows must be unique per ``(key, time)``.  With ``descending`` the
    neighbour is the next row instead.  The first row of a key gets NULLs.
    """
    cols = [time] + [c for c in carry if c != time]
    bucket = F.floor(_micros(time) / F.lit(bucket_seconds * 1_000_000)).alias("_b")
    b = df.withColumn("_b", bucket)
    order = F.col(time).desc() if descending else F.col(time).asc()
    w = Window.partitionBy(key, "_b").orderBy(order)
    local = b
    for c in cols:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    local = local.withColumn("_first", F.row_number().over(w) == 1)
    # the row each bucket hands on: its last in scan order
    edge = F.max if not descending else F.min
    ends = b.groupBy(key, "_b").agg(edge(F.struct(*[F.col(c) for c in cols])).alias("_end"))
    wb = Window.partitionBy(key).orderBy(F.col("_b").desc() if descending else F.col("_b").asc())
    carried = ends.withColumn("_in", F.lag("_end").over(wb)).select(key, "_b", "_in")
    out = local.join(carried, [key, "_b"], "left")
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_in.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_b", "_first", "_in")


def sessionize(df: DataFrame, key: str, time: str, gap_seconds: int, bucket_seconds: int = 60) -> DataFrame:
    """Add ``session_start``: the start of the row's session within its key.

    Rows of a key sorted by time belong to one session while each next row
    comes at most ``gap_seconds`` after the previous one.  A session starts at
    a time with no earlier row of the key within the gap; the session of a
    row is the latest start at or before it, found within the row's bucket or
    carried from the key's earlier buckets.
    """
    times = df.select(key, time).distinct()
    prev = with_previous(times, key, time, [], bucket_seconds)
    gap_micros = F.lit(gap_seconds * 1_000_000)
    elapsed = elapsed_micros(f"prev_{time}", f"`{time}`")
    starts = prev.select(
        key, time,
        (F.col(f"prev_{time}").isNull() | (elapsed > gap_micros)).alias("_start"),
        F.floor(_micros(time) / F.lit(bucket_seconds * 1_000_000)).alias("_b"),
    )
    within = Window.partitionBy(key, "_b").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    local = starts.withColumn("_ls", F.max(F.when(F.col("_start"), F.col(time))).over(within))
    bucket_start = starts.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col(time))).alias("_bs"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_start.withColumn("_prior", F.max("_bs").over(earlier)).select(key, "_b", "_prior")
    resolved = local.join(prior, [key, "_b"], "left").select(
        key, time, F.coalesce("_ls", "_prior").alias("session_start")
    )
    return df.join(resolved, [key, time])
