"""Landed API responses: one row per request, four endpoint tables.

Each row is ``request_id, page_token, ok, fetched_at, body``.  ``parse_body``
adds ``j``, the body parsed with the endpoint's fixed schema, and ``valid``,
true for an ``ok`` row whose body is well-formed JSON.  The parser is content with
a well-formed beginning, so syntax is judged on an array of the body and a mark that
follows it: only a body that ends where its text ends leaves exactly these two.  A
well-formed body with a field of an unexpected type is valid, and that field is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelhouse.sources.schemas import BODY_SCHEMAS, LANDING_SCHEMA, LANDING_TABLES


@dataclass(frozen=True)
class Landing:
    """The four landing tables of one batch."""

    channel_responses: DataFrame
    playlist_item_pages: DataFrame
    video_responses: DataFrame
    comment_thread_pages: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_landing(spark: SparkSession, paths: dict[str, str] | str) -> Landing:
    """Read the four landing tables.

    ``paths`` maps each table name to a Parquet path, or is a directory that
    holds ``<table>.parquet`` for each.
    """
    if isinstance(paths, str):
        paths = {t: f"{paths.rstrip('/')}/{t}.parquet" for t in LANDING_TABLES}
    frames = {
        t: spark.read.schema(LANDING_SCHEMA).parquet(paths[t]) for t in LANDING_TABLES
    }
    return Landing(**frames)


def parse_body(rows: DataFrame, endpoint: str, schema: T.StructType | None = None) -> DataFrame:
    """Add ``j`` (body parsed with the endpoint's schema or another) and ``valid`` (ok and well-formed JSON)."""
    schema = schema or BODY_SCHEMAS[endpoint]
    strict = {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
    }
    parsed = F.from_json("body", schema, strict)
    mark = F.xxhash64("body").cast("string")  # no text holds its own hash
    marked = F.from_json(F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    # The parse is the output of a one-element generator.  A filter on ``j``
    # can then not be pushed beneath it, where the optimizer would inline a
    # copy of ``from_json`` for every reference and parse each body many times.
    ends = F.coalesce(F.slice(marked, 2, 2) == F.array(mark), F.lit(False))
    both = F.struct(parsed.alias("j"), ends.alias("well_formed"))
    out = rows.select("*", F.explode(F.array(both)).alias("_parsed")).select(*rows.columns, "_parsed.*")
    valid = F.coalesce(F.col("ok"), F.lit(False)) & F.col("j").isNotNull() & F.col("well_formed")
    return out.withColumn("valid", valid).drop("well_formed")
