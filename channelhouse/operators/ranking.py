"""Ranking within groups without holding a whole group in one task.

A window partitioned by channel puts every video of a channel in one task;
a channel with a third of all videos would then be ranked by one core.
``rank_within`` instead ranks through a global range partitioning, which
splits a large group over many partitions, plus a small table of offsets.

1. Count rows per distinct ``(group, value)`` (map-side partial aggregate).
2. Range-partition those counts by ``(group, value)`` and checkpoint them, so
   every later step sees the same partition of each row.
3. Inside each partition, a window over ``(partition, group)`` counts the
   rows before each value; ``(partition, group)`` pieces are bounded by the
   partition size.
4. Per ``(partition, group)`` totals give, by a window over the few
   partitions a group spans, the rows in earlier partitions of the group.
5. ``rank = 1 + earlier partitions + earlier in the partition``; rows with
   equal values share a rank, gaps follow (SQL ``RANK``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, value: str, rank_col: str = "rank",
                descending: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows of the group ordered before the value.

    ``value`` must be non-NULL.  Descending ranks the largest value first.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = (
        counts.repartitionByRange(F.col(group).asc(), order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = placed.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    pieces = placed.groupBy("_pid", group).agg(F.sum("_n").alias("_piece"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_piece").over(earlier), F.lit(0)))
    ranks = local.join(offsets.select("_pid", group, "_offset"), ["_pid", group]).select(
        group, value, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(rank_col)
    )
    return df.join(ranks, [group, value])
