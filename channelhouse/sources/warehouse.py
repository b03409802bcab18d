"""The five-table warehouse on plain Parquet.

Layout under a root directory: ``<root>/<table>/batch_id=<id>/part-*.parquet``.
Each load writes only its own ``batch_id`` partition, so retrying a batch replaces
its own output and nothing else, also when the retry has no rows.  ``<root>/_commits``
is the log: one file for each commit, which names a batch and the tables that it wrote.
Readers see committed batches only, so a load that stopped between two tables shows
nothing, and all that one commit names appears at once.  A commit may also *replace* its
tables: their earlier batches, and the base, are then no longer read.  One writer
commits at a time.

A warehouse may sit on a read-only *base*: a directory with one ``<table>.parquet``
per table, such as an export from an earlier system.  The tables seen by readers are
the base rows plus every committed batch.  A stream writes all it has loaded as a new
*version* (``epoch-<n>``) each time; readers see the newest committed version only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelhouse.sources.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

BATCH = "batch_id"
VERSION_PREFIX = "epoch-"
_COMMITS = "_commits"
_LOG_SCHEMA = "number bigint, batch_id string, tables array<string>, replaces boolean, committed_at timestamp_ntz"


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames in their fixed schemas."""

    channel_details: DataFrame
    playlist_table: DataFrame
    primary_table: DataFrame
    video_table: DataFrame
    comment_table: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Warehouse":
        current = {t: self.table(t) for t in WAREHOUSE_TABLES}
        current.update(tables)
        return Warehouse(**current)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The partitioned table at ``path``, or a typed empty one when there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty(spark, schema)
        raise


def read_tables(spark: SparkSession, directory: str) -> Warehouse:
    """Read a directory holding ``<table>.parquet`` for each of the five tables."""
    base = directory.rstrip("/")
    return Warehouse(
        **{
            t: spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(f"{base}/{t}.parquet")
            for t in WAREHOUSE_TABLES
        }
    )


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All batches of one table, with their ``batch_id`` column."""
    schema = T.StructType(WAREHOUSE_SCHEMAS[table].fields + [T.StructField(BATCH, T.StringType())])
    return read_or_empty(spark, table_path(root, table), schema)


def _log(spark: SparkSession, root: str) -> list[Row]:
    """All commits, oldest first: a row for each load, however large."""
    try:
        marks = spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(table_path(root, _COMMITS))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return marks.orderBy("number").collect()


def _visible(log: list[Row], table: str) -> tuple[list[str], bool]:
    """The batches to read of a table, and whether the base belongs to it too."""
    batches: list[str] = []
    on_base = True
    for commit in log:
        if table in commit.tables:
            if commit.replaces:
                batches, on_base = [], False
            batches.append(commit.batch_id)
    versions = [b for b in batches if b.startswith(VERSION_PREFIX)]
    return [b for b in dict.fromkeys(batches) if b not in versions or b == max(versions)], on_base


def open_warehouse(
    spark: SparkSession,
    root: str | None,
    base: str | None = None,
    exclude_batch: str | None = None,
    keep_batches: Callable[[str], bool] | None = None,
) -> Warehouse:
    """Declare-if-absent and scan: the tables as base rows plus committed batches.

    A missing table is a typed empty DataFrame, so every report runs on an
    empty warehouse.  The result stays at the state of this call, also while other
    batches are committed.  ``exclude_batch`` hides one batch; loads use it to test
    keys against *other* batches only, which keeps a retry identical to the
    first attempt.  ``keep_batches`` optionally chooses which batches to read, by id.
    """
    tables = {}
    log = _log(spark, root) if root is not None else []
    for t in WAREHOUSE_TABLES:
        batches, on_base = _visible(log, t)
        batches = [b for b in batches if b != exclude_batch and (keep_batches is None or keep_batches(b))]
        frame = None
        if base is not None and on_base:
            frame = spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(f"{base.rstrip('/')}/{t}.parquet")
        if batches:
            stored = read_batches(spark, root, t).filter(F.col(BATCH).isin(batches)).drop(BATCH)
            frame = stored if frame is None else frame.unionByName(stored)
        tables[t] = _empty(spark, WAREHOUSE_SCHEMAS[t]) if frame is None else frame
    return Warehouse(**tables)


def write_batch(rows: DataFrame, root: str, table: str, batch_id: str) -> None:
    """Write ``rows`` as the ``batch_id`` partition of a table, replacing only it."""
    cols = WAREHOUSE_SCHEMAS[table].fieldNames()
    # Characters that a partition's folder name can't hold are written as %XX.
    name = re.sub(r"(?![\w.-])[\x00-\x7F]", lambda c: f"%{ord(c[0]):02X}", batch_id)
    rows.select(*cols).write.mode("overwrite").parquet(f"{table_path(root, table)}/{BATCH}={name}")


def read_batch(spark: SparkSession, root: str, table: str, batch_id: str) -> DataFrame:
    """The rows one batch wrote to a table."""
    cols = WAREHOUSE_SCHEMAS[table].fieldNames()
    return read_batches(spark, root, table).filter(F.col(BATCH) == F.lit(batch_id)).select(*cols)


def is_committed(spark: SparkSession, root: str, batch_id: str, tables: Iterable[str] = WAREHOUSE_TABLES) -> bool:
    """Whether the batch is committed in all of the given tables."""
    done = {t for commit in _log(spark, root) if commit.batch_id == batch_id for t in commit.tables}
    return done.issuperset(tables)


def commit(spark: SparkSession, root: str, batch_id: str, tables: Iterable[str] = WAREHOUSE_TABLES,
           replaces: bool = False) -> None:
    """Show readers what the batch wrote to the given tables, all at once."""
    number = 1 + max((c.number for c in _log(spark, root)), default=0)
    names = F.array(*[F.lit(t) for t in tables])
    mark = spark.range(1).select(
        F.lit(number).cast("bigint").alias("number"), F.lit(batch_id).alias("batch_id"), names.alias("tables"),
        F.lit(replaces).alias("replaces"), F.localtimestamp().alias("committed_at"),
    )
    mark.write.mode("overwrite").parquet(f"{table_path(root, _COMMITS)}/{number:09d}")


def replace_tables(spark: SparkSession, root: str, batch_id: str, tables: dict[str, DataFrame]) -> None:
    """Put new contents in the place of whole tables, as one change.

    The old files stay for readers that opened the warehouse before.  A batch that is
    committed already is left as it is.  Not for a warehouse that a stream loads, whose
    next version would bring its rows back.
    """
    if any(c.batch_id.startswith(VERSION_PREFIX) for c in _log(spark, root)):
        raise ValueError(f"{root} is loaded by a stream; its tables can't be replaced")
    if not is_committed(spark, root, batch_id, tables):
        for name, rows in tables.items():
            write_batch(rows, root, name, batch_id)
        commit(spark, root, batch_id, tables, replaces=True)
