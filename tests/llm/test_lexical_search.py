"""Ranked search, against the same result in SQL."""

import random

import duckdb
import pytest

from channelhouse.llm import lexical_search as ls


def nulls_first(row):
    return tuple((value is not None, value) for value in row)


def compared(spark, docs, items, **options):
    db = duckdb.connect()
    db.register("documents", docs.toArrow())
    db.register("benchmark", items.toArrow())
    want = sorted(db.sql(ls.BENCHMARK_SEARCH_SQL).fetchall(), key=nulls_first)
    assert sorted((tuple(r) for r in ls.best_documents(docs, items, **options).collect()), key=nulls_first) == want
    return want


@pytest.mark.parametrize("chunk, first", [(ls.CHUNK_IMPACTS, ls.FIRST_READ), (5000, 3)])
def test_stored_tables_match_sql(spark, data_dir, monkeypatch, chunk, first):
    monkeypatch.setattr(ls, "CHUNK_IMPACTS", chunk)
    monkeypatch.setattr(ls, "FIRST_READ", first)
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark")]
    assert len(compared(spark, *tables)) == 10 * tables[1].count()


@pytest.mark.parametrize("block_bytes", [ls.BLOCK_BYTES, 60])
def test_odd_rows_match_sql(spark, block_bytes):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice("aabcdefghij") for _ in range(rnd.randint(1, 12))) for _ in range(300)]
    texts += [None, "", "!?", "Ünï Ünï ÜNÏ", "same words here"] + ["same words here"] * 40 + ["a " * 50_000 + "zebra"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, score string")
    items = [(1, "A b c"), (1, "A b c"), (2, "zebra zebra a"), (3, None), (4, "..."), (5, "unheard"), (None, "same here"),
             (7, "ünï"), (1, "j j j i"), (8, "ÜNÏ ünï same")]
    compared(spark, docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.best_documents(docs.limit(0), items).count() == 0
    assert ls.best_documents(docs, items.limit(0)).count() == 0
