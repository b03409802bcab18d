"""How far the sources of each language stand apart in their words.

Texts are counted with Arrow inside ``mapInArrow``: lower-cased, split, turned into
dictionary codes and grouped, so a task sends on one row for each source and term it
has seen.  The merged counts of terms that enough documents hold are then cut into
shards by term.  A shard is a table of counts, terms by sources; it gives the
divergences of its terms, and their sums over all shards are the result.

Terms are runs of letters and of characters beyond ASCII; only A-Z are lower-cased.
With ``V`` kept terms in a language and ``N`` occurrences of them in a group, a term
with ``count`` occurrences has the share ``1 + floor(10**9 * (count + 2) / (N + 2V))``,
and two shares p and q diverge by ``floor((p - q)**2 / (p + q))``.  All of it is done in
whole numbers, exact for fewer than 9 * 10**15 occurrences in a language.

NULL texts, languages and sources count as ''.  A source without terms takes part with
counts of 0; a language without kept terms has divergences of 0.  Every row counts,
repeated ones too.  Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelhouse.llm.terms import count_terms, text_blocks

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE_STEPS = 3  # shares are in units of 1000 ** -3
# Rows of counts that a task holds, and counts in a shard's table.
HELD_ROWS = 400_000
SHARD_CELLS = 1_000_000

COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])
DIVERGED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                      ("item", pa.string()), ("value", pa.int64())])


def _count(texts: pa.Table) -> pa.Table:
    """Occurrences and documents for each language, source and term, and a row with the
    term '' for each language and source."""
    groups = texts.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
    seen = groups.append_column("term", pa.repeat("", len(groups)))
    for name in ("n", "docs"):
        seen = seen.append_column(name, pa.repeat(pa.scalar(0, pa.int64()), len(groups)))
    by_doc, dictionary = count_terms(texts["text"].chunk(0), BETWEEN_TERMS)
    owner = {name: texts[name].chunk(0).dictionary_encode() for name in ("lang", "source")}
    counts = pa.table({
        **{name: codes.indices.take(by_doc["doc"]) for name, codes in owner.items()},
        "term": by_doc["term"], "n": by_doc["n"],
    }).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])
    named = pa.table({
        **{name: codes.dictionary.take(counts[name]) for name, codes in owner.items()},
        "term": dictionary.take(counts["term"]), "n": counts["n_sum"], "docs": counts["count_all"],
    })
    return pa.concat_tables([seen.select(COUNTED.names).cast(COUNTED), named.cast(COUNTED)])


def _merged(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    sums = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(COUNTED.names)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.table({name: pc.fill_null(batch.column(name), "") for name in ("lang", "source", "text")})
        for block in text_blocks(table):
            held.append(_count(block))
            if sum(map(len, held)) > HELD_ROWS:
                held = [_merged(held)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, found`` for each term in enough documents of a language: ``found`` are
    its sources, each with its number of occurrences.  The term '' stands for no term and
    lists all sources of the language."""
    counts = docs.select("lang", "source", "text").mapInArrow(
        _partial_counts, "lang string, source string, term string, n long, docs long"
    )
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found")
    ).filter((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs")


def shares(counts: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """Shares of counts in a total, by long division in steps of 1000 that can't overflow."""
    whole = np.asarray(total, np.int64) + 2 * kept
    rest, share = counts + 2, np.zeros(counts.shape, np.int64)
    share += rest // whole
    for _ in range(SCALE_STEPS):
        rest = rest % whole * 1000
        share = share * 1000 + rest // whole
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_divergences(key: tuple[pa.Scalar, ...], terms: pa.Table, language: pa.Table) -> pa.Table:
    """Divergences of one shard: between each two sources, summed over its terms, and of
    its most telling terms between each source and the language."""
    (sizes,), kept = language["sizes"].to_pylist(), language["kept"][0].as_py()
    names, totals = [s["source"] for s in sizes], np.array([s["total"] for s in sizes], np.int64)
    terms = terms.sort_by("term").combine_chunks()
    counts = np.zeros((len(names), len(terms)), np.int64)
    if len(terms):
        found = terms["found"].chunk(0)
        source, n = found.flatten().flatten()
        counts[pc.index_in(source, pa.array(names)), pc.list_parent_indices(found)] = n
    rows: list[tuple[str, str, str, int]] = []
    if kept:
        p, q = shares(counts, totals[:, None], kept), shares(counts.sum(axis=0), totals.sum(), kept)
    else:
        p, q = counts + 1, counts.sum(axis=0) + 1
    for i, name in enumerate(names):
        sums = divergence(p[i + 1 :], p[i]).sum(axis=1)
        for other, value in zip(names[i + 1 :], sums.tolist()):
            rows += [(name, "pair", other, value), (other, "pair", name, value)]
        telling = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = divergence(p[i, telling], q[telling])
        top = np.argsort(-value, kind="stable")[:TOP_TERMS]
        found_terms = terms["term"].take(pa.array(telling[top])).to_pylist()
        rows += [(name, "term", term, v) for term, v in zip(found_terms, value[top].tolist())]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array([key[0].as_py()] * len(rows), pa.string()), *columns], schema=DIVERGED)


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source.

    Part ``pair`` has the divergence from every other source of the language, over all
    kept terms; part ``term`` has the ``TOP_TERMS`` terms that are most over-represented
    against the language.  Ranks begin at 1 with the largest value, equal values by item.
    """
    terms = term_counts(docs, min_documents).checkpoint()
    sources = terms.select("lang", F.explode("found").alias("of")).groupBy("lang", "of.source").agg(
        F.sum("of.n").alias("total")
    )
    # One row for each language; its sources are listed in it, since each is held against each.
    sizes = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sizes"))
    kept = terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"))
    shards = F.floor(F.col("kept") * F.size("sizes") / SHARD_CELLS) + 1
    languages = sizes.join(kept, "lang").withColumn("shards", shards).checkpoint()
    sharded = terms.filter("term != ''").join(languages.select("lang", "shards"), "lang").withColumn(
        "shard", F.pmod(F.xxhash64("term"), F.col("shards"))
    ).drop("shards")
    copies = languages.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    copies = copies.toDF(*copies.columns)  # new columns: both sides of the cogroup come from ``terms``
    parts = sharded.groupBy("lang", "shard").cogroup(copies.groupBy("lang", "shard")).applyInArrow(
        _shard_divergences, "lang string, source string, part string, item string, value long"
    )
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, and each source's telling terms."""
    return source_divergences(spark.read.parquet(f"{tables_dir}/documents.parquet"))


# The same result in SQL, over a view ``documents``.
SOURCE_DIVERGENCES_SQL = r"""WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 10
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
  SELECT g.lang, g.source, (SELECT count(*) FROM kept k WHERE k.lang = g.lang) AS v,
         (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.lang = g.lang AND c.source = g.source) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g
), shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (s.total + 2 * s.v) AS p
  FROM sources s JOIN kept k ON k.lang = s.lang
  LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), language AS (
  SELECT c.lang, c.term, 1 + (1000000000::HUGEINT * (sum(c.n) + 2)) // (any_value(t.total) + 2 * any_value(t.v)) AS q
  FROM counts c JOIN (SELECT lang, sum(total) AS total, any_value(v) AS v FROM sources GROUP BY lang) t ON t.lang = c.lang
  GROUP BY c.lang, c.term
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS other, sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) f ON f.lang = a.lang AND f.source = a.source AND f.other = b.source
  UNION ALL
  SELECT s.lang, s.source, 'term', s.term, ((s.p - l.q) * (s.p - l.q)) // (s.p + l.q)
  FROM shares s JOIN language l ON l.lang = s.lang AND l.term = s.term WHERE s.n > 0 AND s.p > l.q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""
