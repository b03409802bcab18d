"""Language identification with a multinomial naive Bayes model.

Features are hashed n-grams of one to three characters of the whole text, in
lower case, with digits and ASCII signs read as spaces.  The model is a small
matrix of log probabilities (bucket by language) that is broadcast; numpy looks
up the rows of a batch's n-grams and sums them per text.

The model learns from at most ``TRAINING_DOCUMENTS`` documents per fit, taken by a
hash of their ids.  A text that is NULL or has no letter is ``und`` with score 0,
and so is every text when there is nothing to learn from.  Equal scores go to the
first language in binary order.  Repeated rows get the same answer each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 50_000
BUCKETS = 1 << 16
SIZES = (1, 2, 3)
# Characters read at once; longer texts are read in parts that share two characters.
PART_CHARACTERS = 1_000_000
FOLDS = 5
LETTER = regex.compile(r"\p{L}")
PLAIN = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalpha()})


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray


def parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of many texts and the text of each, a bounded part at a time."""
    run, owners, size = [], [], 0
    for i, text in enumerate(texts):
        text = (text or "").lower().translate(PLAIN)
        for start in range(0, len(text), PART_CHARACTERS):
            piece = text[start : start + PART_CHARACTERS + 2]
            run.append(piece)
            owners.append((i, min(PART_CHARACTERS, len(text) - start)))
            size += len(piece)
            if size >= PART_CHARACTERS:
                yield _ngrams(run, owners)
                run, owners, size = [], [], 0
    if run:
        yield _ngrams(run, owners)


def _ngrams(run: list[str], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    # A piece owns the n-grams that begin in it; two blanks end it.
    joined = np.frombuffer("".join(p + "  " for p in run).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(p) + 2 for p in run])
    offset = np.arange(len(joined)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owned = offset < np.repeat([n for _, n in owners], lengths)
    text_of = np.repeat([i for i, _ in owners], lengths)[owned]
    value, hashes = np.zeros(len(joined), np.uint32), []
    for size in SIZES:
        value[: len(joined) - size + 1] = value[: len(joined) - size + 1] * np.uint32(0x01000193) + joined[size - 1 :]
        mixed = (value ^ np.uint32(size)) * np.uint32(0x9E3779B1)
        hashes.append((mixed >> np.uint32(16))[owned])
    return np.concatenate(hashes).astype(np.int64), np.tile(text_of, len(SIZES))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            documents[lang] = documents.get(lang, 0) + len(rows)
            for hashes, _ in parts(rows["text"].tolist()):
                total += np.bincount(hashes, minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})
        yield pd.DataFrame({"lang": [lang], "bucket": [-1], "n": [documents[lang]]})


def fit(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on rows (doc_id, text, lang) whose lang and text are not NULL."""
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, limit / max(1, labelled.filter("lang IS NOT NULL").count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = (
        chosen.select("lang", "text").mapInPandas(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)})] = counts["n"]
    prior, table = table[-1], table[:-1] + 0.5
    return LanguageModel(languages, np.log(prior / max(1, prior.sum())), np.log(table / table.sum(axis=0)).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for series in batches:
            texts = series.tolist()
            sums = np.tile(known.prior, (len(texts), 1))
            for hashes, text_of in parts(texts):
                for c in range(len(known.languages)):
                    sums[:, c] += np.bincount(text_of, known.log_probability[hashes, c], len(texts))
            has_letter = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
            if not known.languages:
                yield pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))})
                continue
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({
                "lang_pred": np.where(has_letter, np.array(known.languages, object)[best], "und"),
                "score": np.where(has_letter, score, 0.0),
            })

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_language", predict(F.col(column))).select(*others, "_language.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen a fifth of them.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    model = fit(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
