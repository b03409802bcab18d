"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else,
in the same text or another, is removed.  Suffixes are never sorted all at once.
A sample of positions is ranked first: any two equal strings of ``LENGTH`` bytes hold
a sampled position at the same place, so only suffixes near a sample whose short
string is not unique can begin a repeat.  These suffixes are then put together in
buckets, one for each rank, with just the text around them, and each bucket is
sorted by itself, so memory follows the bucket and not the corpus.

The sample is chosen by content (the least hash in each stretch) and not by a fixed
difference cover: it plays the same part with an eighth of the positions.

Equal texts are one text: all of it is removed if it is long enough.  Inside a
bucket, equal surroundings are one row.  Buckets of more than ``BUCKET_ROWS`` rows, as
at the ends of a passage that a great many texts share, are split by the strings
themselves.  Texts are bytes in UTF-8; a NULL is an empty text; matches never cross
texts; rows that repeat are copies of each other.  Texts and strings are told apart
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelhouse.llm.hashing import BASE, SPAN_BYTES, blocks, mix, powers
from channelhouse.session import work_dir

LENGTH = 200
SEED = 32
BUCKET_ROWS = 20_000


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes at each position."""
    n = len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    hashes, (power, inverse) = np.empty(n, np.uint64), powers(SPAN_BYTES + LENGTH)
    for at in range(0, n, SPAN_BYTES):
        part = data[at : at + SPAN_BYTES + length - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[part] * power[: len(part)])])
        m = len(part) - length + 1
        hashes[at : at + m] = (sums[length:] - sums[:m]) * inverse[:m]
    return mix(hashes)


VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def _extreme(of: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of ``width`` values in a row, by doubling."""
    done = 1
    while done * 2 <= width:
        values, done = of(values[:-done], values[done:]), done * 2
    return values if done == width else of(values[: len(values) - width + done], values[width - done :])


def sampled(texts: list[bytes]) -> pd.DataFrame:
    """Runs of strings with one sample: text, first and last start, the sample's hash,
    and whether it stands in the run more than once.

    The sample of a string is the least hash of its short strings, so equal strings
    have equal samples wherever they stand.
    """
    data, lengths = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)
    ends, width = np.cumsum(lengths), LENGTH - SEED + 1
    if len(data) < LENGTH:
        return pd.DataFrame({"text": [], "first": [], "last": [], "seed": [], "twice": []}).astype("int64")
    seeds = string_hashes(data, SEED)
    least = _extreme(np.minimum, seeds, width)
    text_of = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    least[ends[text_of] - np.arange(len(least)) < LENGTH] = 0  # strings end with their text
    first = np.flatnonzero(np.diff(least, prepend=np.uint64(0)))
    last, twice = np.append(first[1:], len(least)) - 1, np.zeros(len(first) + 1, bool)

    around = np.pad(least, width - 1)
    at = np.flatnonzero(_extreme(np.maximum, around, width) == seeds)
    again = at[:-1][(seeds[at[1:]] == seeds[at[:-1]]) & (np.diff(at) <= width)]
    start = np.minimum(again, ends[np.searchsorted(ends, again, "right")] - LENGTH)
    twice[np.searchsorted(first, start, "right") - 1] = True

    real = np.flatnonzero(least[first])
    first, last = first[real], last[real]
    text = text_of[first]
    begins = (ends - lengths)[text]
    return pd.DataFrame({
        "text": text, "first": first - begins, "last": last - begins, "seed": _signed(least[first]), "twice": twice[real],
    })


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = batch["text_key"].to_numpy()
        for begin, texts in blocks(batch["text"].tolist()):
            runs = sampled(texts)
            yield runs.assign(text_key=keys[begin + runs["text"].to_numpy()]).drop(columns="text")


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each run of strings whose sample is shared."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for key, packed, runs in batch.iloc[at : at + 500].itertuples(index=False, name=None):
                text = unpack(packed)
                rows += [(r["seed"], key, r["first"], text[r["first"] : r["last"] + LENGTH]) for r in runs]
            yield pd.DataFrame(rows, columns=["seed", "text_key", "start", "around"])


def _strings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of every string in the rows' surroundings."""
    lengths = rows["around"].map(len).to_numpy()
    ends = np.cumsum(lengths)
    hashes = string_hashes(np.frombuffer(b"".join(rows["around"]), np.uint8), LENGTH)
    row = np.repeat(np.arange(len(rows)), lengths)[: len(hashes)]
    inside = np.flatnonzero(ends[row] - np.arange(len(hashes)) >= LENGTH)
    return row[inside], inside - (ends - lengths)[row[inside]], hashes[inside]


def _spots(rows: pd.DataFrame, row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where in the corpus each string begins: one seed may hold the same string twice."""
    return mix(rows["text_key"].to_numpy().view(np.uint64))[row] + (rows["start"].to_numpy()[row] + place).astype(np.uint64)


def _sort_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of repeated strings in each row: (around_key, first, last)."""

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        row, place, hashes = _strings(rows)
        spot = _spots(rows, row, place)
        order = np.lexsort((spot, hashes))
        same = (hashes[order][1:] == hashes[order][:-1]) & (spot[order][1:] != spot[order][:-1])
        hit = rows["many"].to_numpy()[row]
        hit[order[1:][same]] = True
        hit[order[:-1][same]] = True
        joins = (row[1:] == row[:-1]) & (place[1:] == place[:-1] + 1)
        goes_on = np.concatenate([[False], hit[1:] & hit[:-1] & joins])[: len(hit)]
        first, last = np.flatnonzero(hit & ~goes_on), np.flatnonzero(hit & ~np.append(goes_on[1:], False))
        keys = rows["around_key"].to_numpy()
        return pd.DataFrame({"around_key": keys[row[first]], "first": place[first], "last": place[last]})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cut = int(np.searchsorted(rows["seed"], rows["seed"].iloc[-1])) if len(rows) else 0
        rest = rows.iloc[cut:]
        for at in _cuts(rows["seed"].to_numpy()[:cut]):
            yield repeats(rows.iloc[at])
    if rest is not None and len(rest):
        yield repeats(rest)


def _cuts(seeds: np.ndarray, rows: int = 4_000) -> Iterator[slice]:
    """Slices of about ``rows`` rows that keep buckets whole."""
    at = 0
    while at < len(seeds):
        end = int(np.searchsorted(seeds, seeds[min(at + rows, len(seeds)) - 1], "right"))
        yield slice(at, end)
        at = end


def _each_string(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 2_000):
            rows = batch.iloc[at : at + 2_000]
            row, place, hashes = _strings(rows)
            keys, spot = rows["around_key"].to_numpy()[row], _signed(_spots(rows, row, place))
            yield pd.DataFrame({"string": _signed(hashes), "spot": spot, "around_key": keys, "first": place})


def _written(df: DataFrame) -> DataFrame:
    """The rows as a compressed table in the shared folder; much smaller than a checkpoint."""
    path = work_dir(df.sparkSession, "strings")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(text_key, runs) for texts that hold strings found elsewhere: first and last start of each run."""
    samples = docs.select("text_key", "text").mapInPandas(
        _samples, "text_key long, first int, last int, seed long, twice boolean"
    )
    where = F.xxhash64("text_key", "first")
    shared = samples.groupBy("seed").agg((F.max("twice") | (F.min(where) != F.max(where))).alias("shared"))
    shared = shared.filter("shared").select("seed")
    runs = samples.join(shared, "seed").groupBy("text_key").agg(F.collect_set(F.struct("seed", "first", "last")).alias("runs"))
    texts = docs.select("text_key", F.pandas_udf(_pack, "binary")("text").alias("packed")).join(runs, "text_key")
    texts = texts.groupBy("text_key").agg(F.first("packed"), F.first("runs"))  # copies once
    around = texts.mapInPandas(_surroundings, "seed long, text_key long, start int, around binary")
    around = _written(around.withColumn("around_key", F.xxhash64("seed", "around")))

    at = F.struct("text_key", "start")
    rows = around.groupBy("seed", "around_key").agg(
        F.first("around").alias("around"), F.min(at).alias("at"), (F.min(at) != F.max(at)).alias("many")
    )
    rows = rows.select("seed", "around_key", "around", "at.*", "many")
    sizes = around.select("seed", "around_key").distinct().groupBy("seed").agg(F.count("*").alias("size"))
    large = sizes.filter(F.col("size") > BUCKET_ROWS).select("seed").checkpoint()
    in_bucket = Window.partitionBy("seed").orderBy("around_key")
    runs = (
        rows.join(large, "seed", "left_anti").withColumn("place", F.row_number().over(in_bucket))
        .mapInPandas(_sort_buckets, "around_key long, first int, last int")
    )
    if not large.isEmpty():
        strings = rows.join(large, "seed").mapInPandas(_each_string, "string long, spot long, around_key long, first int")
        strings = strings.checkpoint()
        twice = strings.groupBy("string").agg(F.min("spot").alias("a"), F.max("spot").alias("b")).filter("a != b")
        found = strings.join(twice, "string").select("around_key", "first", F.col("first").alias("last"))
        whole = rows.join(large, "seed").filter("many").select(
            "around_key", F.lit(0).alias("first"), (F.length("around") - LENGTH).alias("last")
        ).filter("last >= 0")
        runs = runs.union(found).union(whole)
    run = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return around.select("around_key", "text_key", "start").join(runs, "around_key").groupBy("text_key").agg(
        F.collect_set(run).alias("runs")
    )


def _pack(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=3).compress
    return pd.Series([pack((t or "").encode()) for t in texts], dtype="object")


def _spans(runs: list, n: int, copied: bool) -> list[tuple[int, int]]:
    """Removed stretches of a text, apart from each other, in order."""
    if copied:
        return [(0, n)] if n >= LENGTH else []
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"] + LENGTH) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
        else:
            spans.append((first, last))
    return spans


def _cut_out(packed: pd.Series, runs: pd.Series, copied: pd.Series) -> pd.DataFrame:
    unpack, rows = zstandard.ZstdDecompressor().decompress, []
    for data, own, many in zip(packed, runs, copied):
        text, at, kept = unpack(data), 0, []
        spans = _spans([] if own is None else list(own), len(text), many)
        for first, end in spans:
            kept.append(text[at:first])
            at = end
        rows.append(([{"first": a, "end": b} for a, b in spans], b"".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=["spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): removed stretches and remaining bytes of each text."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    copied = docs.groupBy("text_key").agg((F.count("*") > 1).alias("copied"))
    known = copied.join(repeated_runs(docs), "text_key", "left")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    packed = docs.select("doc_id", "text_key", size, F.pandas_udf(_pack, "binary")("text").alias("packed"))
    cut = F.pandas_udf(_cut_out, "struct<spans:array<struct<first:int,end:int>>,kept:binary>")
    left = packed.join(known, "text_key").select("doc_id", "n_bytes", cut("packed", "runs", "copied").alias("cut"))
    return left.select("doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes leave of every document.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    left = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
