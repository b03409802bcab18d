"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code holds the signs of its 64 values.  Codes are cut into segments,
and an index lists the codes under each segment's value.  A search looks up a query's
segment values at distance 0, segment by segment, then at distance 1, and so on, and
verifies the codes it meets by their full distance.  With ``a`` of ``n`` segments
searched at distance ``r`` and the others at ``r - 1``, every code that differs in fewer
than ``n * r + a`` bits has been met.  Once the k-th best distance is below that, the
query is done, so the answer is exact without comparing every pair.

Tasks take their codes in chunks, index each and search it for a block of the queries.
Distances from earlier chunks let a search stop sooner.  Each task returns at most ``k``
neighbours a chunk for a query, and the best of all are ranked.

Of the rows with equal codes only the ``k`` smallest ids are kept in the index, as no
more can be in an answer; a vector that a third of all rows share costs no more than any
other.  Equal queries are searched once.  Neighbours are ranked by distance, then id, and
a query row is its own neighbour.  Vectors that are NULL or have a NULL, and rows without
an id, are neither queries nor neighbours; repeated ids count once.  With fewer than ``k``
rows all of them are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 64
NEIGHBOURS = 10
QUERY_EVERY = 50
# Codes that a task indexes at a time, and queries that it is given at a time.
CHUNK_CODES = 1_000_000
BLOCK_QUERIES = 200_000


def with_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``code``: bit i is set where value i is positive (up to 64 values)."""
    code = F.expr(
        f"aggregate(transform({column}, (x, i) -> if(x > 0, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)"
    )
    whole = F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull())
    return vectors.withColumn("code", F.when(whole, code))


@lru_cache(maxsize=64)
def _flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with ``radius`` of them set."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)], np.uint64)


class Index:
    """Some codes, listed under the values of their segments."""

    def __init__(self, codes: np.ndarray) -> None:
        # A segment value has a few codes, so that looking it up is worth the while.
        n = max(4, min(16, round(BITS / max(4, log2(max(2, len(codes))) - 2))))
        cuts = [BITS * i // n for i in range(n + 1)]
        self.codes, self.segments = codes, []
        for first, end in zip(cuts, cuts[1:]):
            values = self._value(codes, first, end - first)
            starts = np.concatenate([[0], np.cumsum(np.bincount(values.astype(np.int64), minlength=1 << (end - first)))])
            self.segments.append((first, end - first, np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _value(codes: np.ndarray, first: int, width: int) -> np.ndarray:
        return (codes >> np.uint64(first)) & np.uint64((1 << width) - 1)

    def search(self, query: np.uint64, k: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the ``k`` nearest codes, equal distances by number, as
        far as they differ in at most ``bound`` bits."""
        near, distance = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(max(width for _, width, _, _ in self.segments) + 1):
            for done, (first, width, order, starts) in enumerate(self.segments, 1):
                values = (self._value(query, first, width) ^ _flips(width, radius)).astype(np.int64)
                begin, size = starts[values], starts[values + 1] - starts[values]
                places = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
                met = order[places]
                apart = np.bitwise_count(self.codes[met] ^ query).astype(np.int64)
                close = apart <= bound
                if close.any():
                    near, at = np.unique(np.concatenate([near, met[close]]), return_index=True)
                    distance = np.concatenate([distance, apart[close]])[at]
                    best = np.argsort(distance, kind="stable")[:k]
                    near, distance = near[best], distance[best]
                    if len(near) == k:
                        bound = min(bound, int(distance[-1]))
                if bound < len(self.segments) * radius + done:
                    return near, distance
        return near, distance


def _search(queries: np.ndarray, k: int, schema: pa.Schema) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.full((len(queries), k), BITS, np.int64)  # the best distances so far
        held: list[pa.RecordBatch] = []

        def found() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).sort_by("id").combine_chunks()  # equal distances go by id
            held.clear()
            index = Index(rows["code"].to_numpy().view(np.uint64))
            for i, query in enumerate(queries.view(np.uint64)):
                near, distance = index.search(query, k, int(reached[i, -1]))
                reached[i] = np.sort(np.concatenate([reached[i], distance]))[:k]
                if len(near):
                    asked = np.full(len(near), queries[i])
                    yield pa.record_batch([asked, rows["id"].take(pa.array(near)).combine_chunks(), distance], schema=schema)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_CODES:
                yield from _together(found())
        if held:
            yield from _together(found())

    return search


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = list(batches)
    if whole:
        yield from pa.Table.from_batches(whole).combine_chunks().to_batches()


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes(id, code)`` nearest to each row of ``queries(id, code)``:
    (query_id, rank, neighbour_id, distance)."""
    smallest = Window.partitionBy("code").orderBy("id")
    known = codes.select("id", "code").dropna().distinct().withColumn("n", F.row_number().over(smallest))
    known = known.filter(F.col("n") <= k).drop("n").checkpoint()
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct().checkpoint()
    distinct = asked.select("query").distinct()
    result = T.StructType([T.StructField("query", T.LongType()), known.schema["id"], T.StructField("distance", T.LongType())])
    schema = codes.sparkSession.createDataFrame([], result).toArrow().schema
    blocks = 1 + distinct.count() // BLOCK_QUERIES
    found = None
    for block in range(blocks):
        here = distinct.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()["query"].to_numpy()
        near = known.mapInArrow(_search(here, k, schema), result)
        found = near if found is None else found.union(near)
    place = Window.partitionBy("query").orderBy("distance", "id")
    ranked = found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
    return asked.join(ranked, "query").select(
        "query_id", "rank", F.col("id").alias("neighbour_id"), F.col("distance").cast("int").alias("distance")
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest vectors of every fiftieth vector, among all of them.

    Columns: query_id, rank, neighbour_id, distance (bits that differ).
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    codes = with_codes(vectors).select("id", "code").checkpoint()
    return nearest(codes, codes.filter(F.col("id") % QUERY_EVERY == 0))
