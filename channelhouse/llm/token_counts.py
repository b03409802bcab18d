"""Exact token counts of texts and of all their prefixes.

A byte-level BPE encoding is valid exactly when every adjacent pair of its
tokens is, so the encodings of a word's prefixes share structure: the last
token of prefix ``i`` is the one vocabulary entry that ends there and fits the
last token of the prefix before it.  One pass over the word therefore gives the
token count at every prefix (``count[i] = count[i - len(last)] + 1``).  Stored
counts then answer how many tokens a cut text has, and where to cut a text for
a budget, without encoding anything again.

NULL and empty texts have no tokens (``prefix_counts`` gives ``[0]``).  Texts
of any length are scanned whole; repeated rows get the same answer each, and
other columns are kept as they are, except that an existing column with the
name of an added one is replaced.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Word split of byte-level BPE vocabularies: contractions, then words, numbers
# and other signs with one leading space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space beside other white space on both sides, or at the end after some.
SPACES = re.compile(r"\s \s| \s\Z| \Z")
# A worker forgets what it has counted beyond this many entries and counts again.
KEPT = 1_000_000


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixTokens:
    """Token counts at every prefix, for one vocabulary file's text."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = byte_letters()

        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        tokens = [to_bytes(t) for t in spec["model"]["vocab"] if all(c in letters for c in t)]
        self.tokens = [b"", *tokens]
        self.numbers = {t: i for i, t in enumerate(self.tokens) if i}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): r for r, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, tokens))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.fits: dict[int, bool] = {}
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The encoding of a few bytes, by merging the lowest-ranked pair first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        if len(self.fits) >= KEPT:
            self.fits.clear()
        pair = [t for t in (self.tokens[left], self.tokens[right]) if t]
        known = self.fits[left << 32 | right] = self.merged(b"".join(pair)) == pair
        return known

    def word(self, word: bytes) -> list[int]:
        """Token counts of ``word[:i]`` for i = 0 .. len(word)."""
        numbers, fits, longest = self.numbers, self.fits, self.longest
        counts, last = [0], [0]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = numbers.get(word[start:end])
                if token is None:
                    continue
                fit = fits.get(last[start] << 32 | token)
                if fit or fit is None and self.fit(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _piece(self, piece: str) -> int:
        words, n = self.words, 0
        for w in WORDS.findall(piece):
            known = words.get(w)
            if known is None:
                if len(words) >= KEPT:
                    words.clear()
                known = words[w] = self.word(w.encode())[-1]
            n += known
        return n

    def _ordinary(self, text: str) -> int:
        if SPACES.search(text):
            return self._piece(text)
        # Every space stands before a word here, so the text falls apart at spaces.
        first, *rest = text.split(" ")
        pieces, n = self.pieces, self._piece(first)
        for p in rest:
            known = pieces.get(p)
            if known is None:
                if len(pieces) >= KEPT:
                    pieces.clear()
                known = pieces[p] = self._piece(" " + p)
            n += known
        return n

    def total(self, text: str | None) -> int:
        """Token count of the whole text."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self._ordinary(text)
        return sum(map(self._ordinary, self.special.split(text))) + len(self.special.findall(text))

    def _ordinary_prefixes(self, text: str) -> list[int]:
        counts, before = [0], 0
        for match in WORDS.finditer(text):
            word, at, own = match[0], 0, []
            by_byte = self.word(word.encode())
            for c in word:
                at += len(c.encode())
                own.append(before + by_byte[at])
            before = own[-1]
            if word in ("'re", "'ve", "'ll"):  # a cut contraction is a sign and a letter
                own[1] = own[0] + 1
            if word[0].isspace() and match.start() and text[match.start() - 1].isspace():
                # Cut here, the space ends the white space before it.
                start = len(text[: match.start()].rstrip())
                own[0] = counts[start] + self.word(text[start : match.start() + 1].encode())[-1]
            counts += own
        return counts

    def prefixes(self, text: str | None) -> list[int]:
        """Token counts of ``text[:i]`` for i = 0 .. len(text)."""
        text = text or ""
        counts, start = [0], 0
        for match in self.special.finditer(text) if self.special else ():
            base = counts[-1]
            # Cut inside, a special string is still ordinary text.
            part = self._ordinary_prefixes(text[start : match.end() - 1])
            whole = part[match.start() - start] + 1
            counts += [base + n for n in chain(part[1:], [whole])]
            start = match.end()
        base = counts[-1]
        return counts + [base + n for n in self._ordinary_prefixes(text[start:])[1:]]


@lru_cache(maxsize=2)
def _tokens(vocabulary: str) -> PrefixTokens:
    return PrefixTokens(vocabulary)


def read_vocabulary(path: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def with_token_counts(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(shared.value)
        for texts in batches:
            yield pd.Series([tokens.total(t) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", total(F.col(column)))


def with_prefix_counts(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Add ``prefix_counts``: element i is the token count of the first i characters."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(shared.value)
        for texts in batches:
            yield pd.Series([tokens.prefixes(t) for t in texts], dtype="object")

    return docs.withColumn("prefix_counts", prefixes(F.col(column)))


def characters_within(budget: int, counts: str = "prefix_counts") -> F.Column:
    """Length of the longest prefix of at most ``budget`` tokens, from stored counts."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i).otherwise(0)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds one context.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, read_vocabulary())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
