"""Pick one landed row per key: the latest, with a deterministic tie-break.

Landed rows carry whole response bodies, and most of them are not the latest of
their key.  So the latest times are found first, from keys and times alone, and
stored as a table whose size Spark knows.  Only the rows that stand at these times go
on: while the table is small enough to broadcast, no other body leaves its task, and
beyond that one join on (key, time) drops them, in which a key fetched all the time is
spread over its times.  Bodies are compared only where several stand at one time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.session import write_and_read


def _matching(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def _greatest(rows: DataFrame, keys: Sequence[str], values: Sequence[str], ties: Sequence[str] = ("body",)) -> DataFrame:
    """The values of the row with the greatest ``ties`` for each key, in binary order."""
    greatest = F.max(F.struct(*ties, F.struct(*values).alias("values"))).alias("_greatest")
    return rows.groupBy(*keys).agg(greatest).select(*keys, "_greatest.values.*")


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                   ties: Sequence[str] = ("body",)) -> DataFrame:
    """One row per key: the values of its row with the greatest ``fetched_at``, then ``ties``.

    Identical repeats count once.  Keys may be NULL.
    """
    times = rows.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    at = [*keys, "fetched_at"]
    newest = write_and_read(times.select(*[F.col(c).alias(f"_{c}") for c in at]), "latest-times")
    return _greatest(rows.join(newest, _matching(at), "left_semi"), keys, values, ties)


def one_per_time(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per key and ``fetched_at``, for values that several bodies rarely differ in.

    Bodies are read again only where the values at one time differ; the greatest stands.
    """
    at = [key, "fetched_at"]
    distinct = write_and_read(rows.select(*at, *values).distinct(), "snapshots")
    differing = distinct.groupBy(*at).count().filter("count > 1").select(*[F.col(c).alias(f"_{c}") for c in at])
    differing = write_and_read(differing, "differing-times")
    if differing.isEmpty():
        return distinct
    settled = _greatest(rows.join(differing, _matching(at), "left_semi"), at, values)
    return distinct.join(differing, _matching(at), "left_anti").unionByName(settled)
