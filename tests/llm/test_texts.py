"""Operators on single texts, against plain versions and the tokenizers library."""

import hashlib
import os
import random
import re
import tracemalloc

import pandas as pd
import pytest
from tokenizers import Tokenizer

from channelhouse.llm import bpe, credentials, decontamination, importance, languages, token_counts

PIECES = ["'re", "'LL", " ", "  ", "\n", "a", "The", "é", "漢字", "🙂", "!!", "12", "<|endoftext|>", "<|endo", "Σ", "\x1c", "ing"]
ODD = [None, "", " ", "x", "a" * 50_000, "word " * 20_000, "it's", "it's"]


def texts(n, seed=3):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 9))) for _ in range(n)]


def table(spark, rows):
    """Documents with an extra column that has the name of an added one."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(rows)], "doc_id long, text string, found string")


def test_token_counts_of_all_prefixes(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    docs, vocabulary = table(spark, texts(150)), token_counts.read_vocabulary()

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    counted = token_counts.with_token_counts(token_counts.with_prefix_counts(docs, vocabulary), vocabulary)
    cut = counted.select("text", "prefix_counts", "n_tokens", token_counts.characters_within(3).alias("cut"))
    for row in cut.collect():
        want = [count(row.text[:i]) for i in range(len(row.text) + 1)]
        assert row.prefix_counts == want and row.n_tokens == want[-1], repr(row.text)
        assert row.cut == max(i for i, n in enumerate(want) if n <= 3)


def test_encoding_and_decoding_match_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    vocabulary = bpe.read_vocabulary(name=bpe.TOKENIZER_FILE)
    rows = bpe.decode_ids(bpe.encode_texts(table(spark, texts(400) + ODD), vocabulary), vocabulary).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False), repr(row.text)


def test_ids_of_few_texts_are_held_at_once():
    """5,000 texts of 2,000 ids each would take 40 MB together, and far more as Python numbers."""
    coder = bpe.WordPairs(bpe.read_vocabulary(name=bpe.TOKENIZER_FILE))
    text = "a b " * 1000
    want, n = coder.encode(text).tolist(), 0
    tracemalloc.start()
    for part in bpe.encoded(coder, pd.Series([text] * 5000)):
        n += len(part)
        assert part.iloc[0].tolist() == want
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 5000 and peak < 10_000_000


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = languages.document_languages(spark, os.path.join(data_dir, "sf0.01")).join(docs, "doc_id").filter("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    model = languages.fit(docs)
    odd = languages.with_language(table(spark, [None, "", "12 !!", "der und die"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    untaught = languages.fit(docs.limit(0))
    assert {r.lang_pred for r in languages.with_language(table(spark, ODD), untaught).collect()} == {"und"}


def test_quality_keeps_good_and_drops_bad_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).filter("pmod(xxhash64(doc_id), 5) != 0")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = importance.keep_quality(docs, labels).select("doc_id").collect()
    kept = {r.doc_id for r in kept}
    held_out = spark.read.parquet(os.path.join(folder, "labels.parquet")).filter("pmod(xxhash64(doc_id), 5) = 0").collect()
    good = [r.doc_id in kept for r in held_out if r.quality == 1 and r.toxic == 0]
    bad = [r.doc_id in kept for r in held_out if r.quality == 0 or r.toxic == 1]
    assert sum(good) / len(good) > 0.93 and sum(bad) / len(bad) < 0.15
    assert importance.keep_quality(table(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_quality_drops_common_junk_of_an_unlabelled_kind(spark):
    rnd = random.Random(9)

    def made_up(letter):
        return " ".join(f"{letter}{rnd.choice('abcdefghij')}{rnd.choice('abcdefghij')}" for _ in range(80))

    kinds = ["g"] * 400 + ["l"] * 60 + ["j"] * 150  # good, low quality, and junk without labels
    docs = spark.createDataFrame([(i, made_up(k)) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = [(i, int(k == "g"), 0) for i, k in enumerate(kinds) if k != "j" and i % 2]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.keep_quality(docs, labels).collect()}
    assert kept == set(range(400))


def test_kth_largest(spark):
    values = [1.5, 1.5, -3.0, 1e9, 0.0, 7.25] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert importance.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages(spark, block_bytes):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([("7", item), ("10", "Short Item"), ("3", None), ("4", "..."), ("5", item[4:]), (None, "before")], "item_id string, text string")
    docs = table(spark, [f"before. {item.upper()}, after", "a short-item here", "one two three", None, "", "short\titem short item"])
    rows = decontamination.with_benchmark_hits(docs, bench, block_bytes).orderBy("doc_id").collect()
    assert [(r.found.n_words, r.found.runs, r.found.items) for r in rows] == [
        (13, [1, 12], ["5", "7"]), (4, [1, 3], ["10"]), (3, [], []), (0, [], []), (0, [], []), (4, [0, 4], ["10"]),
    ]
    left = decontamination.remove_documents(docs, bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.found) for r in left] == [(2, "own"), (3, "own"), (4, "own")]
    first = decontamination.remove_passages(docs, bench).orderBy("doc_id").first()
    assert (first.text, first.found) == ("before. , after", "own")


def test_credentials_and_their_links(spark):
    # All keys, passwords and hosts here are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    rows = [
        f'password = "{"x1" * 8}" and token:short',
        f"id {access} with {key}",
        f"id {access} {'far away ' * 60} {key}",
        f"{key} alone, see http://host.example/x",
        f"secret: {'z9' * 7} at 10.1.2.3", None, "", "é" * 9 + " api_key=" + "k" * 12,
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    got = credentials.with_credentials(docs).select("doc_id", credentials.listed(credentials.F.concat("telling", "linked")).alias("s"))
    spans = {r.doc_id: re.findall(r"([a-z]+):(\d+):(\d+)", r.s) for r in got.collect()}
    assert {i: [k for k, _, _ in s] for i, s in spans.items()} == {
        0: ["assign"], 1: ["access", "key"], 2: ["access"], 3: [], 4: ["assign", "endpoint"], 5: [], 6: [], 7: ["assign"],
    }
    assert spans[7] == [("assign", "10", "30")]
    assert rows[1][int(spans[1][1][1]) : int(spans[1][1][2])] == key
    assert access not in credentials.redact(docs).filter("doc_id = 1").first().text


def test_redaction_cuts_linked_parts(spark):
    # All keys, passwords and hosts here are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    rows = [
        (f"é {access} with {key}, end", "é [removed] with [removed], end"),
        (f"{key} alone", f"{key} alone"),
        (f"Secret: {'z9' * 7} at 10.1.2.3", "Secret=[removed] at [removed]"),
        (f"token=ab-{key} {access}", "token=[removed] [removed]"),
        (f"token={'k' * 12}!", "token=[removed]!"), (None, None), ("", ""),
    ]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, (t, _) in enumerate(rows)] * 2,
                                 "doc_id long, text string, spans string, part_of int")
    got = credentials.redact(docs).orderBy("doc_id").collect()
    assert {(r.spans, r.part_of) for r in got} == {("own", 1)}
    assert [r.text for r in got] == [want for _, want in rows for _ in range(2)]


def test_digests_are_of_little_endian_ids():
    assert hashlib.sha256(bpe.little_endian(bpe.array("I", [1, 258]))).digest() == hashlib.sha256(b"\1\0\0\0\2\1\0\0").digest()
