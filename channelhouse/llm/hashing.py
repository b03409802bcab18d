"""64-bit hashes of the words of many texts at once, in numpy.

Texts are joined into one byte buffer; a table says which bytes belong to words
and gives each byte a random 64-bit value, A-Z the values of a-z.  A word's hash
is a polynomial of its bytes, taken from running sums, then mixed.  Bytes of
characters beyond ASCII are always word bytes, so bytes and characters agree on
where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
# Texts are joined up to this many bytes; a longer text stands alone.
BLOCK_BYTES = 1_000_000
# Running sums start anew after this many bytes, at the next word.
SPAN_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


class WordBytes:
    """Which bytes make up words."""

    def __init__(self, separators: Sequence[int]) -> None:
        values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        values[65:91] = values[97:123]
        self.values = values
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False


SPACED = WordBytes([0x20, *range(0x09, 0x0E)])
LETTERS_AND_DIGITS = WordBytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# A-Z lie among the separators above only because texts are read in lower case.
LETTERS_AND_DIGITS.is_word[65:91] = True


@dataclass
class Words:
    """Words of several texts in order: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` words in a row, and where each begins, within texts."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = np.zeros(n, np.uint64)
        for k in range(size):
            h = h * np.uint64(BASE) + self.hashes[k : k + n]
        texts = self.text_of()
        inside = np.flatnonzero(texts[:n] == texts[size - 1 :])
        return mix(h[inside]), inside


def hash_words(texts: Sequence[bytes], kind: WordBytes) -> Words:
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    is_word = kind.is_word[joined]
    edges = np.flatnonzero(np.diff(is_word, prepend=False))
    start, end = edges[::2], edges[1::2]
    hashes, done = np.empty(len(start), np.uint64), 0
    while done < len(start):
        low = start[done]
        upto = max(done + 1, int(np.searchsorted(end, low + SPAN_BYTES, "right")))
        part = joined[low : end[upto - 1]]
        power, inverse = powers(1 << max(20, int(len(part)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(kind.values[part] * power[: len(part)])])
        s, e = start[done:upto] - low, end[done:upto] - low
        hashes[done:upto] = (sums[e] - sums[s]) * inverse[s]
        done = upto
    limits = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(mix(hashes), np.searchsorted(start, limits), start, end)


def blocks(texts: Sequence[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8, in runs of about ``size`` bytes, with the index of the first."""
    begin, run, total = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if run and total + len(data) > size:
            yield begin, run
            begin, run, total = i, [], 0
        run.append(data)
        total += len(data)
    if run:
        yield begin, run
