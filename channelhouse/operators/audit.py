"""Audit of the constraints the warehouse schema declares but Parquet cannot enforce.

Rules: ``primary_key`` (NULL or shared key; every row of a shared key
counts), ``foreign_key`` (non-NULL value without a match), ``max_255_chars``
(text longer than 255 code points) and ``int32_range`` (outside the 32-bit
signed range).  NULL never breaks the last two.  Each table is scanned once
for its length and range rules; keys and references cost one aggregate or
anti-join each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.sources.warehouse import Warehouse

PRIMARY_KEYS = [("channel_details", "channel_id"), ("playlist_table", "playlist_id"), ("video_table", "video_id")]
FOREIGN_KEYS = [
    ("playlist_table", "channel_id", "channel_details", "channel_id"),
    ("video_table", "plid", "playlist_table", "playlist_id"),
]
# Columns declared VARCHAR(255), per table.
VARCHAR_255 = {
    "channel_details": ["channel_name", "channel_plid", "channel_id"],
    "playlist_table": ["playlist_id", "channel_id", "playlist_name"],
    "primary_table": ["channel_id", "playlist_id", "video_id"],
    "video_table": ["video_id", "plid", "video_name", "video_desc", "video_captionsts"],
    "comment_table": ["comment_id", "video_id", "comment_author"],
}
# Columns declared as 32-bit integers, per table.
INT32 = {
    "channel_details": ["channel_vc"],
    "video_table": ["video_likes", "video_favc", "video_cmntc", "video_duration"],
}
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _row(table: str, column: str, rule: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
    )


def audit_constraints(wh: Warehouse) -> DataFrame:
    """One row per (table_name, column_name, rule), 27 in all, with violation counts."""
    parts = []
    for table, key in PRIMARY_KEYS:
        groups = wh.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = groups.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))).alias("v"))
        parts.append(_row(table, key, "primary_key", bad))
    for table, column, parent, parent_key in FOREIGN_KEYS:
        refs = wh.table(table).filter(F.col(column).isNotNull())
        keys = wh.table(parent).select(F.col(parent_key).alias(column))
        bad = refs.join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("v"))
        parts.append(_row(table, column, "foreign_key", bad))
    for table in VARCHAR_255:
        checks = [(c, "max_255_chars", F.length(c) > 255) for c in VARCHAR_255[table]]
        checks += [
            (c, "int32_range", (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)) for c in INT32.get(table, [])
        ]
        counts = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(broken).alias("violations"))
            for column, rule, broken in checks
        ])
        rows = wh.table(table).agg(counts.alias("counts"))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.inline("counts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _audit_sql() -> str:
    """The audit in SQL: one SELECT per rule, unioned."""
    parts = []
    for table, key in PRIMARY_KEYS:
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'primary_key' AS rule, "
            f"CAST(coalesce(sum(CASE WHEN {key} IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}) g"
        )
    for table, column, parent, parent_key in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{table}', '{column}', 'foreign_key', CAST(count(*) AS BIGINT) FROM {table} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
        )
    for table, columns in VARCHAR_255.items():
        for column in columns:
            parts.append(
                f"SELECT '{table}', '{column}', 'max_255_chars', "
                f"CAST(coalesce(sum(CASE WHEN length({column}) > 255 THEN 1 ELSE 0 END), 0) AS BIGINT) "
                f"FROM {table}"
            )
        for column in INT32.get(table, []):
            parts.append(
                f"SELECT '{table}', '{column}', 'int32_range', "
                f"CAST(coalesce(sum(CASE WHEN {column} < {INT32_MIN} OR {column} > {INT32_MAX} "
                f"THEN 1 ELSE 0 END), 0) AS BIGINT) FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


AUDIT_CONSTRAINTS_SQL = _audit_sql()
