"""Finding and removing benchmark passages in training text.

Benchmark items are cut into windows of ten words (an item with fewer words is
one window).  The hashes of all windows form a small set that is broadcast; every
text is scanned once for windows in the set, and each hit is verified by comparing
its words.  A benchmark larger than ``BLOCK_BYTES`` is taken in blocks of that
size, one after the other, with the hits so far stored in between, so a worker
never holds more than one block.

Words are letters, digits and all characters beyond ASCII, in lower case (A-Z
only).  A text that is NULL or empty has no words; items without words and items
that are NULL, or have no id, are never found.  Several items may share a window, and each then
counts as found.  Repeated rows get the same answer each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.hashing import LETTERS_AND_DIGITS, Words, blocks, hash_words

WINDOW_WORDS = 10
BLOCK_BYTES = 32_000_000
# Low hash bits that a first, cheap test looks at.
SIEVE = (1 << 20) - 1
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FOUND = "struct<n_words:bigint,runs:array<int>,items:array<string>>"


def _said(text: bytes, words: Words, first: int, size: int) -> bytes:
    """The given words in lower case, one space between two."""
    spans = zip(words.start[first : first + size], words.end[first : first + size])
    return b" ".join(text[s:e] for s, e in spans).translate(LOWER)


class Windows:
    """Windows of some benchmark items, by size and hash."""

    def __init__(self, items: pd.DataFrame) -> None:
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, text in zip(items["item_id"], items["text"]):
            data = (text or "").encode()
            words = hash_words([data], LETTERS_AND_DIGITS)
            size = min(WINDOW_WORDS, len(words.hashes))
            if size:
                found, first = words.windows(size)
                hashes[size].update(found.tolist())
                for i in first:
                    self.owners[_said(data, words, i, size)].add(item)
        self.hashes = {size: np.array(sorted(h), np.uint64) for size, h in hashes.items()}
        self.sieves = {}
        for size, known in self.hashes.items():
            self.sieves[size] = np.zeros(SIEVE + 1, bool)
            self.sieves[size][known & np.uint64(SIEVE)] = True

    def scan(self, texts: list[bytes]) -> tuple[Words, np.ndarray, list[set[str]]]:
        """Words of the texts, which of them are hit, and the items found in each text."""
        words = hash_words(texts, LETTERS_AND_DIGITS)
        joined, change = b"\n".join(texts), np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in texts]
        for size, known in self.hashes.items():
            found, first = words.windows(size)
            maybe = np.flatnonzero(self.sieves[size][found & np.uint64(SIEVE)])
            for i in first[maybe[np.isin(found[maybe], known)]]:
                owners = self.owners.get(_said(joined, words, i, size))
                if owners:
                    change[i] += 1
                    change[i + size] -= 1
                    items[int(np.searchsorted(words.first, i, "right")) - 1] |= owners
        return words, np.cumsum(change[:-1]) > 0, items


def _runs(hit: np.ndarray) -> list[int]:
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()


def _scan(windows: Broadcast):
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows, past = [], earlier.to_dict("records")
        for begin, data in blocks(texts.tolist()):
            words, hit, items = windows.value.scan(data)
            for i, names in enumerate(items):
                own, before = hit[words.first[i] : words.first[i + 1]], past[begin + i]
                if before["runs"] is not None:
                    for s, e in zip(before["runs"][::2], before["runs"][1::2]):
                        own[s:e] = True
                    names = names | set(before["items"])
                rows.append((len(own), _runs(own), sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    return scan


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``found``: the text's number of words, its hit words as runs (first, end,
    first, end, ...) and the ids of the items found in it."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(n):
        here = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        here = here.dropna().select(F.col("item_id").cast("string").alias("item_id"), "text")
        windows = Windows(here.toPandas())
        scan = _scan(docs.sparkSession.sparkContext.broadcast(windows))
        docs = docs.withColumn("found", scan(F.col("text"), F.col("found")))
        if block < n - 1:
            docs = docs.checkpoint()
    return docs


def hit_words() -> Column:
    """Number of hit words of a text, from its runs."""
    signed = F.transform("found.runs", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, at: total + at)


def _enclosed(docs: DataFrame) -> DataFrame:
    """Texts beside their whole rows, so that no column's name can clash with an added one."""
    return docs.select("text", F.struct("*").alias("own"))


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    kept = with_benchmark_hits(_enclosed(docs), benchmark).filter(F.size("found.runs") == 0)
    return kept.select("own.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, each hit run of words cut out of its text."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        kept = []
        for text, run in zip(texts, runs):
            if text is not None and len(run):
                data, at, parts = text.encode(), 0, []
                words = hash_words([data], LETTERS_AND_DIGITS)
                for first, end in zip(run[::2], run[1::2]):
                    parts.append(data[at : words.start[first]])
                    at = words.end[end - 1]
                text = b"".join([*parts, data[at:]]).decode()
            kept.append(text)
        return pd.Series(kept, dtype="object")

    found = with_benchmark_hits(_enclosed(docs), benchmark)
    return found.select(F.col("own").withField("text", cut("text", "found.runs")).alias("own")).select("own.*")


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (digest of the found
    item ids), contaminated.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"),
    )
