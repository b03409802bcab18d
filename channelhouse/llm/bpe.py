"""Byte-pair encoding of whole texts, and decoding back to vocabulary strings.

A word starts as a doubly linked list of single symbols.  A priority queue holds
the possible merges by rank, then position.  Each step takes the first entry,
skips it when one of its symbols has since been merged away, joins the two
symbols and queues the pairs the new symbol forms with its neighbours, so a word
of n symbols costs n log n however long it is.  Decoding joins the vocabulary
strings of the ids.

Texts are put into composed form and lower case and split into words without
white space, as the vocabulary expects; special strings in a text keep their
own ids.  NULL and empty texts encode to no ids and decode to an empty text.
Repeated rows get the same answer each; other columns are kept, except that an
existing column with the name of an added one is replaced.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.token_counts import byte_letters, read_vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() takes these four for white space; Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
# A worker forgets its pieces beyond this many and encodes them again.
PIECES_KEPT = 150_000
# A task passes on the ids of so many texts together.
ROWS_HELD = 64


class WordPairs:
    """Encoder and decoder for one vocabulary file's text."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids, self.end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.ids = ids
        self.letters = {b: c for c, b in byte_letters().items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.special_strings = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if special else None
        self.strings = {i: t for t, i in {**ids, **special}.items()}
        self.pieces: dict[str, bytes] = {}

    def word(self, word: str) -> list[int]:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        merges, ids = self.merges, [self.ids[s] for s in symbols]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        queue = [(rank, i, left, right, joined) for rank, joined, i, left, right in queue]
        heapify(queue)
        while queue:
            _, i, left, right, joined = heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # stale: one of the two has been merged since
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, ids[k])):
                    heappush(queue, (found[0], i, joined, ids[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], joined))):
                heappush(queue, (found[0], h, ids[h], joined, found[1]))
        return [i for i in ids if i >= 0]

    def _ordinary(self, text: str) -> Iterator[bytes]:
        # Capital sigma has a form of its own at word ends in str.lower() only.
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.pieces
        for piece in WORDS.findall(text) if SEPARATORS.search(text) else text.split():
            known = pieces.get(piece)
            if known is None:
                if len(pieces) >= PIECES_KEPT:
                    pieces.clear()
                ids = array("I", [i for w in WORDS.findall(piece) for i in self.word(w)])
                known = pieces[piece] = ids.tobytes()
            yield known

    def encode(self, text: str | None) -> array:
        """Token ids of the whole text."""
        ids = array("I")
        if not text:
            return ids
        if self.special_strings is None or not self.special_strings.search(text):
            ids.frombytes(b"".join(self._ordinary(text)))
            return ids
        for part in self.special_strings.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(self._ordinary(part)))
        return ids

    def decode(self, ids: array) -> str:
        """The vocabulary strings of the ids, one space between two."""
        return " ".join(map(self.strings.__getitem__, ids))


@contextmanager
def _coder(vocabulary: str) -> Iterator[WordPairs]:
    """A coder for one task.  Workers live on after it, so nothing of it is kept."""
    coder = WordPairs(vocabulary)
    try:
        yield coder
    finally:
        coder.__dict__.clear()


def little_endian(ids: array) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return memoryview(ids).tobytes() if ids.itemsize == 4 and LITTLE else b"".join(i.to_bytes(4, "little") for i in ids)


LITTLE = array("H", [1]).tobytes() == b"\x01\x00"


def encoded(coder: WordPairs, texts: pd.Series) -> Iterator[pd.Series]:
    """The ids of each text, for ``ROWS_HELD`` texts at a time, since ids can take more memory than texts."""
    for begin in range(0, len(texts), ROWS_HELD):
        some = texts.iloc[begin : begin + ROWS_HELD]
        yield pd.Series([np.array(coder.encode(t), np.int32) for t in some], dtype="object")


def encode_texts(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _coder(shared.value) as coder:
            for texts in batches:
                yield from encoded(coder, texts)

    return docs.withColumn("token_ids", encode(F.col(column)))


def decode_ids(encoded: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; NULL ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _coder(shared.value) as coder:
            for rows in batches:
                yield pd.Series([coder.decode(() if r is None else r) for r in rows], dtype="object")

    return encoded.withColumn("decoded", decode(F.col(column)))


def with_round_trip_digests(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` without moving the
    ids and decoded texts out of the task that makes them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with _coder(shared.value) as coder:
            for texts in batches:
                rows = []
                for text in texts:
                    ids = coder.encode(text)
                    decoded = coder.decode(ids).encode()
                    rows.append((len(ids), sha256(little_endian(ids)).hexdigest(), sha256(decoded).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = docs.withColumn("_digests", digest(F.col(column)))
    return digests.select(
        *[F.col(c) for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")], "_digests.*"
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip_digests(docs, read_vocabulary(name=TOKENIZER_FILE)).drop("text")
