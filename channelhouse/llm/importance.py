"""Quality selection by importance resampling.

Two bag-of-n-grams models are set against each other: one of target text (good
and not toxic) and one of raw text, itself in two parts, low quality and toxic.
For n-grams that labelled text does not decide, both parts take the corpus as a whole,
so junk of kinds that no label names counts as raw text too.
The n-grams are hashed words, runs of signs, and two marks, for words in capitals
and words said twice in a row.  A document's weight is the log ratio of its
probability under the target model and under the likelier raw part, plus the log
ratio of the two before any text is read.  A sample without replacement is drawn
by Gumbel noise: the ``k`` largest noisy weights stay, with ``k`` the number of
documents whose weight is positive.  Weights are sharpened first (``SHARPNESS``),
so noise decides only between documents on the border.

A few copied texts can make any word look typical of a class.  An n-gram counts
only if it occurs beside many different words, and much more often in one class
than in the other; the other n-grams have ratio 0.

The corpus model counts every document.  The others are fitted on at most
``TRAINING_DOCUMENTS`` labelled documents, taken by a hash of their ids; labels with a
NULL are not used.  Texts that are NULL,
empty or without n-grams have the prior weight and are kept.  Repeated rows get
the same answer each.  Without labels every n-gram has ratio 0 and all documents
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.hashing import LETTERS_AND_DIGITS, WordBytes, blocks, hash_words

TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 18
PRIOR = 4.0
SHARPNESS = 20.0
TARGET, LOW_QUALITY, TOXIC, CORPUS = range(4)
# Words beside an n-gram of the corpus are told apart by this many 64-bit masks.
MASKS = 8
SIGNS = WordBytes([*range(0x21), *range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x7F, 0x100)])
SAID_TWICE, IN_CAPITALS = 7, 8


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text each is in, and the word beside it."""
    words, signs = hash_words(texts, LETTERS_AND_DIGITS), hash_words(texts, SIGNS)
    if not len(words.hashes):
        return (signs.hashes % BUCKETS).astype(np.int64), signs.text_of(), np.zeros(len(signs.hashes), np.uint64)
    text_of, joined = words.text_of(), np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])
    beside = np.maximum(np.searchsorted(words.start, signs.start) - 1, 0)
    twice = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])) + 1
    first, last = joined[words.start], joined[words.end - 1]
    capitals = np.flatnonzero((first - 65 < 26) & (last - 65 < 26) & (words.end - words.start > 2))
    buckets = [
        words.hashes % BUCKETS, signs.hashes % BUCKETS, np.full(len(twice), SAID_TWICE), np.full(len(capitals), IN_CAPITALS),
    ]
    return (
        np.concatenate([b.astype(np.int64) for b in buckets]),
        np.concatenate([text_of, signs.text_of(), text_of[twice], text_of[capitals]]),
        np.concatenate([before, words.hashes[beside], words.hashes[twice], words.hashes[capitals]]),
    )


def _ngram_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, rows in batch.groupby("part"):
            for _, texts in blocks(rows["text"].tolist()):
                bucket, _, beside = ngrams(texts)
                counts = pd.DataFrame({"bucket": bucket, "beside": beside.view(np.int64)}).value_counts()
                yield counts.rename("n").reset_index().assign(part=int(part))[["part", "bucket", "beside", "n"]]


def _corpus_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of all n-grams of a task, and a bit for each hash of a word beside them."""
    seen, bits = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS * MASKS, np.uint64)
    for batch in batches:
        for _, texts in blocks(batch["text"].tolist()):
            bucket, _, beside = ngrams(texts)
            seen += np.bincount(bucket, minlength=BUCKETS)
            spots = np.unique(bucket * (MASKS * 64) + (beside % np.uint64(MASKS * 64)).astype(np.int64))
            np.bitwise_or.at(bits, spots // 64, np.uint64(1) << (spots % 64).astype(np.uint64))
    masks, found = bits.view(np.int64).reshape(BUCKETS, MASKS), np.flatnonzero(seen)
    for at in range(0, len(found), 10_000):
        some = found[at : at + 10_000]
        yield pd.DataFrame({"bucket": some, "n": seen[some], **{f"mask_{k}": masks[some, k] for k in range(MASKS)}})


def count_corpus(docs: DataFrame) -> DataFrame:
    """(bucket, seen, beside) of every n-gram of the corpus; ``beside`` is estimated from the bits set."""
    masks = [f"mask_{k}" for k in range(MASKS)]
    counts = docs.select("text").mapInPandas(_corpus_rows, ", ".join(["bucket int", "n long", *(f"{m} long" for m in masks)]))
    whole = counts.groupBy("bucket").agg(F.sum("n").alias("seen"), *[F.bit_or(m).alias(m) for m in masks])
    free = F.lit(MASKS * 64) - sum((F.bit_count(m) for m in masks), F.lit(0))
    beside = F.log(F.lit(MASKS * 64.0) / F.greatest(free, F.lit(1))) * (MASKS * 64)
    return whole.select("bucket", F.col("seen").alias(f"seen_{CORPUS}"), beside.alias(f"beside_{CORPUS}"))


def fit_log_ratios(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Log ratio of each n-gram under target text and under each raw part (BUCKETS x 2)."""
    part = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 1, TARGET).otherwise(LOW_QUALITY)
    chosen = (
        labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", part.alias("part"))
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("part", "text")
    counts = (
        rows.mapInPandas(_ngram_rows, "part int, bucket int, beside long, n long")
        .groupBy("part", "bucket", "beside").agg(F.sum("n").alias("n"))
    )
    columns = [
        F.coalesce(value(F.when(F.col("part") == p, F.col("n"))), F.lit(0)).alias(f"{name}_{p}")
        for p in (TARGET, LOW_QUALITY, TOXIC) for name, value in (("seen", F.sum), ("beside", F.count))
    ]
    by_bucket = counts.groupBy("bucket").agg(*columns).join(count_corpus(docs), "bucket", "full").fillna(0).checkpoint()
    total = by_bucket.agg(*[F.sum(f"seen_{p}") for p in (TARGET, LOW_QUALITY, TOXIC, CORPUS)]).first()
    ratios = np.zeros((BUCKETS, 2), np.float32)
    if total[TARGET]:
        low, toxic, corpus = (_ratio(raw, total) for raw in (LOW_QUALITY, TOXIC, CORPUS))
        undecided = (low == 0) & (toxic == 0)
        found = by_bucket.select("bucket", *[
            F.when(undecided, corpus).otherwise(part).alias(name) for name, part in (("low", low), ("toxic", toxic))
        ])
        for row in found.filter("low != 0 OR toxic != 0").toLocalIterator():
            ratios[row.bucket] = row.low, row.toxic
    return ratios


def _ratio(raw: int, total: Row) -> Column:
    """Log ratio of an n-gram's shares in target and raw text; 0 unless it is typical of one."""
    if not total[raw]:
        return F.lit(0.0)

    def share(part: int) -> Column:
        return (F.col(f"seen_{part}") + 0.5) / total[part]

    def varied(part: int) -> Column:
        beside = F.col(f"beside_{part}")
        return (beside >= 200) | (beside >= 5) & (beside >= 0.3 * F.col(f"seen_{part}"))

    ratio = F.log(share(TARGET)) - F.log(share(raw))
    return F.when((ratio > 2) & varied(TARGET) | (ratio < -2) & varied(raw), ratio).otherwise(0.0)


def log_weight(docs: DataFrame, ratios: np.ndarray, column: str = "text") -> Column:
    """Log importance weight of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            weights = np.zeros(len(series))
            for begin, texts in blocks(series.tolist()):
                bucket, text_of, _ = ngrams(texts)
                parts = [np.bincount(text_of, shared.value[bucket, c], len(texts)) for c in (0, 1)]
                weights[begin : begin + len(texts)] = np.minimum(*parts)
            yield pd.Series(weights + PRIOR)

    return weigh(F.col(column))


def gumbel(key: str, seed: int = 1) -> Column:
    """Standard Gumbel noise, the same for a key on every run."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting rows in ever narrower ranges of values."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        middle = low + (high - low) / 2
        if not low < middle < high:
            return high if df.filter(F.col(column) == high).count() >= k else low
        place = F.floor((F.lit(high) - F.col(column)) / ((high - low) / 1024))
        ranges = (
            df.filter(F.col(column).between(low, high)).groupBy(place.alias("place"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy("place").collect()
        )
        for part in ranges:
            if k <= part.n:
                low, high = part.low, part.high
                break
            k -= part.n
    return low


def sample_key(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``, the noisy weight that the sample ranks by."""
    weighed = docs.withColumn("log_weight", log_weight(docs, ratios))
    return weighed.withColumn("sample_key", F.col("log_weight") + gumbel("doc_id") / SHARPNESS)


def least_kept(scores: DataFrame) -> float:
    """The smallest noisy weight in the sample."""
    k = scores.filter("log_weight > 0").count()
    return kth_largest(scores, "sample_key", k) if k else float("inf")


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the sample keeps, with their own columns."""
    ratios = fit_log_ratios(docs, labels)
    scores = sample_key(docs.select("doc_id", "text"), ratios).drop("text").checkpoint()
    least = least_kept(scores)
    weight = log_weight(docs, ratios) + gumbel("doc_id") / SHARPNESS
    return docs.filter(weight >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document and whether the sample keeps it.

    Columns: doc_id, log_weight, sample_key, kept.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ratios = fit_log_ratios(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scores = sample_key(docs, ratios).drop("text").checkpoint()
    return scores.withColumn("kept", F.col("sample_key") >= least_kept(scores))
