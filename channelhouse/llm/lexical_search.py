"""The documents that score highest for each item of a query set, by the words they share.

The search reads lists of impacts, one for each term, from the highest impact down, and
never looks a document up (the NRA algorithm).  For each document it knows a lower score,
from the lists in which it was seen, and an upper one, with the next impact of each list
where it wasn't.  It reads on until no other document can reach the best ``k``, ties
included, and until both scores of those agree.

1. Each text is split once, with Arrow; what is stored of it is its length and its counts
   of the query set's terms.
2. Totals and each term's number of documents come from that table, over all documents.
3. Each task takes its documents in chunks, sorts a chunk's impacts, and searches it for
   every item.  Scores found in earlier chunks let later searches stop sooner.
4. The best of all chunks are ranked.

A query set of more than ``BLOCK_BYTES`` is taken in blocks of that size, one after the
other, so a task never holds more than one.

Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.  NULL and
empty texts have none and are found by no item.  Equal items count once; items of one id
with different texts are ranked on their own.  Each row of a repeated document has a rank.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelhouse.llm.terms import count_terms, text_blocks
from channelhouse.session import work_dir

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 10
BLOCK_BYTES = 16_000_000
# Impacts in a chunk, and how many are read of each list before scores are compared.
CHUNK_IMPACTS = 3_000_000
FIRST_READ = 512
# Impacts stay below this number.
IMPACT_LIMIT = 1 << 20


class Items:
    """Some items of the query set, each as its terms' numbers and how often they occur."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items["item_id"]
        counts, dictionary = count_terms(pc.fill_null(items["text"], "").combine_chunks(), BETWEEN_TERMS)
        self.terms = dictionary
        self.counts: list[dict[int, int]] = [{} for _ in range(len(items))]
        for row in counts.to_pylist():
            self.counts[row["doc"]][row["term"]] = row["n"]


def _index(terms: pa.Array, schema: pa.Schema) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.set_column(1, "text", pc.fill_null(table["text"], ""))
            for block in text_blocks(table):
                counts, dictionary = count_terms(block["text"].combine_chunks(), BETWEEN_TERMS)
                length = np.bincount(counts["doc"], weights=counts["n"], minlength=len(block)).astype(np.int64)
                number = pc.index_in(dictionary, terms).take(counts["term"].combine_chunks())
                known = pa.table({"doc": counts["doc"], "term": number, "n": counts["n"]}).filter(pc.is_valid(number))
                known = known.sort_by("doc").combine_chunks()
                first = pa.array(np.searchsorted(known["doc"], np.arange(len(block) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(first, known[c].combine_chunks().cast(pa.int32())) for c in ("term", "n")]
                yield from pa.table([block["doc_id"], length, *lists], schema=schema).to_batches()

    return index


class Chunk:
    """Impacts of some documents, sorted by term and from the highest down."""

    def __init__(self, rows: pa.Table, totals: tuple[int, int]) -> None:
        rows = rows.sort_by("doc_id").combine_chunks()  # a document's number then also breaks ties
        self.ids, n_docs, n_terms = rows["doc_id"], *totals
        lengths, which = np.unique(rows["length"], return_inverse=True)
        norms = np.array([25 + 75 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
        doc = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]))
        tf = pc.list_flatten(rows["counts"]).to_numpy().astype(np.int64)
        impact = 10**9 * tf // (1000 * tf + 8 * norms[which][doc])
        key = pc.list_flatten(rows["terms"]).to_numpy().astype(np.int64) * IMPACT_LIMIT + (IMPACT_LIMIT - 1 - impact)
        order = np.argsort(key)
        self.key, self.doc, self.impact = key[order], doc[order].astype(np.int32), impact[order]

    def search(self, weights: dict[int, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of all documents that may be among the best ``k``, where
        others have reached ``floor`` already.  ``weights``: what each term's impact counts."""
        lists = [(w, *np.searchsorted(self.key, [t * IMPACT_LIMIT, (t + 1) * IMPACT_LIMIT])) for t, w in weights.items()]
        lists = [(w, first, end) for w, first, end in lists if w > 0 and end > first]
        lower = np.zeros(len(self.ids), np.int64)
        # The next impacts of all lists, and for each document those of the lists it was seen in.
        next_ = [w * int(self.impact[first]) for w, first, _ in lists]
        seen = np.zeros(len(self.ids), np.int64)
        depth, size, alive = 0, FIRST_READ, None
        while any(next_):
            for i, (w, first, end) in enumerate(lists):
                at, upto = first + depth, min(first + depth + size, end)
                if at >= end:
                    continue
                docs, impacts = self.doc[at:upto], self.impact[at:upto]
                if alive is not None:
                    mine = alive[docs]
                    docs, impacts = docs[mine], impacts[mine]
                lower[docs] += w * impacts
                seen[docs] += next_[i]
                after = w * int(self.impact[upto]) if upto < end else 0
                seen[self.doc[first:upto]] -= next_[i] - after
                next_[i] = after
            depth, size = depth + size, depth + size
            if len(lower) > k:
                floor = max(floor, int(np.partition(lower, -k)[-k]))
            unseen = sum(next_)
            upper = lower + unseen - seen
            if unseen < floor:  # no new document can come in
                alive = upper >= floor
                if (upper == lower)[alive].all():
                    break
        found = np.flatnonzero(lower >= max(floor, 1))
        best = found[np.argsort(-lower[found], kind="stable")[:k]]
        return best, lower[best]


def _search(items: list[dict[int, int]], weights: list[int], totals: tuple[int, int], k: int, schema: pa.Schema) -> Callable:
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) + len(batch.column("terms").flatten())
            if size > CHUNK_IMPACTS:
                yield Chunk(pa.Table.from_batches(held), totals)
                held, size = [], 0
        if held:
            yield Chunk(pa.Table.from_batches(held), totals)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(k, np.int64) for _ in items]
        for chunk in chunks(batches):
            for i, counts in enumerate(items):
                own = {term: n * weights[term] for term, n in counts.items()}
                docs, found = chunk.search(own, k, int(scores[i][0]))
                scores[i] = np.sort(np.concatenate([scores[i], found]))[-k:]
                if len(docs):
                    rows = [np.full(len(docs), i), chunk.ids.take(pa.array(docs)), found]
                    yield from pa.table(rows, schema=schema).to_batches()

    return search


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item`` (its number), ``doc_id, score`` of the best documents of each task."""
    spark, doc_id = docs.sparkSession, docs.select("doc_id").schema[0]
    stored = T.StructType([doc_id, *T.StructType.fromDDL("length long, terms array<int>, counts array<int>")])
    folder = work_dir(spark, "impacts")
    example = spark.createDataFrame([], stored).toArrow().schema
    docs.select("doc_id", "text").mapInArrow(_index(items.terms, example), stored).write.parquet(folder)
    index = spark.read.parquet(folder)
    n_docs, n_terms = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    found_in = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in.get(term, 0) + 1))) for term in range(len(items.terms))
    ]
    result = T.StructType().add("item", "long").add(doc_id).add("score", "long")
    schema = spark.createDataFrame([], result).toArrow().schema
    return index.filter(F.size("terms") > 0).mapInArrow(
        _search(items.counts, weights, (n_docs, n_terms), k, schema), result
    )


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (fewer if no more share a
    telling term) that score highest for each item, equal scores by ``doc_id``."""
    items = items.select("item_id", "text").distinct()
    n = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    ranked = []
    for block in range(n):
        here = Items(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).toArrow())
        found = _search_block(docs, here, k)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame(pa.table({"item": np.arange(len(here.ids)), "item_id": here.ids}))
        ranked.append(best.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return best_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


# The same result in SQL, over views ``documents`` and ``benchmark``.
BENCHMARK_SEARCH_SQL = r"""WITH words AS (
  SELECT nr, doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS nr, doc_id, text FROM documents)
), counts AS (
  SELECT nr, doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
  SELECT nr, count(*) AS n FROM words GROUP BY nr
), totals AS (
  SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths
), weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counts, totals GROUP BY term
), asked AS (
  SELECT item_id, text, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
  SELECT a.item_id, a.text, c.nr, c.doc_id, CAST(sum(
    w.w * ((1000000000 * c.tf) // (1000 * c.tf + 8 * (25 + (75 * l.n * t.n_docs) // t.n_terms)))) AS BIGINT) AS score
  FROM asked a JOIN counts c USING (term) JOIN weights w USING (term) JOIN lengths l USING (nr), totals t GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id, text ORDER BY score DESC, doc_id) QUALIFY row_number() OVER best <= 10
"""
