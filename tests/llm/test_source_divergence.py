"""Divergences of sources, against the same result in SQL."""

import duckdb
import numpy as np
import pytest

from channelhouse.llm import source_divergence as sd

ODD = [
    ("Straße und STRASSE, ÉCOLE école", "de", "a"), ("alpha beta", "de", "b"), (None, "de", "c"), ("1 2 3", None, None),
    ("", "fr", "a"), ("seul", "fr", "b"), ("\x00nul\x00 zero", "de", "a"), ("x " * 30_000, "de", "b"), ("alpha", None, "a"),
]


def compared(spark, docs, view):
    db = duckdb.connect()
    db.register("documents", view)
    want = sorted(db.sql(sd.SOURCE_DIVERGENCES_SQL).fetchall())
    assert sorted(tuple(r) for r in sd.source_divergences(docs).collect()) == want
    return want


def test_odd_rows_match_sql(spark):
    docs = spark.createDataFrame(ODD * 11, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS n")
    rows = compared(spark, docs, docs.toPandas())
    assert ("fr", "a", "pair", "b") in {r[:4] for r in rows} and ("", "", "pair", "a") in {r[:4] for r in rows}


@pytest.mark.parametrize("cells", [sd.SHARD_CELLS, 700])
def test_stored_documents_match_sql(spark, data_dir, monkeypatch, cells):
    monkeypatch.setattr(sd, "SHARD_CELLS", cells)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert len(compared(spark, docs, docs.toPandas())) > 1000


def test_counts_are_merged_within_a_task(spark, monkeypatch):
    docs = spark.createDataFrame(ODD * 11, "text string, lang string, source string").coalesce(1)
    want = {(r.lang, r.term, *sorted(map(tuple, r.found))) for r in sd.term_counts(docs).collect()}
    batches = [b for b in docs.toArrow().to_batches(max_chunksize=7)]
    for held in (1, 30, 10_000):
        monkeypatch.setattr(sd, "HELD_ROWS", held)
        parts = [sd.pa.Table.from_batches([b]) for b in sd._partial_counts(iter(batches))]
        sums = {(r["lang"], r["source"], r["term"]): r["n"] for r in sd._merged(parts).to_pylist()}
        assert {(lang, term, *((s, sums[lang, s, term]) for s, _ in found)) for lang, term, *found in want} == want


def test_shares_are_exact_for_large_counts():
    total, kept = 8 * 10**15, 12_345
    counts = np.array([0, 1, 10**10, 3 * 10**15 + 7, total], np.int64)
    assert sd.shares(counts, total, kept).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * kept) for c in counts]


def test_empty_table(spark):
    assert sd.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
