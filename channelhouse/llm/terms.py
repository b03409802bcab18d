"""Terms of many texts at once, counted with Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are split in runs of about this many bytes; a longer text stands alone.
BLOCK_BYTES = 4_000_000


def text_blocks(table: pa.Table, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Runs of rows with about ``block_bytes`` in their column ``text``, which has no NULL."""
    block = np.cumsum(pc.binary_length(table["text"]).to_numpy(), dtype=np.int64) // block_bytes
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
    for first, end in zip(edges, edges[1:]):
        if end > first:
            yield table.slice(first, end - first).combine_chunks()


def count_terms(texts: pa.Array, between: str) -> tuple[pa.Table, pa.Array]:
    """``doc, term, n`` for each text and term in it, and the terms that the codes mean.

    ``between`` matches what stands between terms; A-Z are lower-cased first.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), between)
    coded = pc.list_flatten(split).dictionary_encode()
    pairs = pa.table({"doc": pc.list_parent_indices(split), "term": coded.indices})
    # Splitting leaves an empty piece where a text begins or ends between terms.
    empty = pc.index(coded.dictionary, "").as_py()
    counts = pairs.group_by(["doc", "term"]).aggregate([([], "count_all")]).rename_columns(["doc", "term", "n"])
    return counts.filter(pc.not_equal(counts["term"], empty)), coded.dictionary
