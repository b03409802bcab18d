"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles.  Sets that are equal are joined first.
For the others, independent trees branch the documents by chosen minwise tokens: a
node's documents agree on every token chosen so far, and a node goes on branching
until it has at most ``NODE_DOCUMENTS`` documents.  The tokens in the order in which a
tree chooses them are a document's path.  In the order of their paths, the documents of
a node stand side by side at every depth, so one distributed sort grows a whole tree,
however large its nodes are, and any task can tell the nodes in its stretch.

The trees are read twice.  First, each document is linked to the most similar one among
its neighbours in all trees, and to the most similar one with a smaller id, which joins
most copies, also those in very large groups.  Copies that were changed in different
places may be near to their original only, so a document that many chose is compared with
all that share a first token of a tree with it.  Then small nodes are compared exhaustively, and the ``NEIGHBOURS``
next documents in large ones, but only between documents that are still apart.
Similarity is judged by the share of equal tokens, and every link is confirmed on the
full sets.  A pair of the least similarity that counts is missed by one tree with
probability 0.15-0.2 for each level, so ``TREES`` trees together miss next to nothing
among documents that part early.

In a large family that shares most of its text, nodes stay large for many levels and
few pairs last that long.  Two of its documents that are closer to each other than to
the family have text in common that the family lacks.  So documents of large nodes are
also compared with all that share a shingle with them which at most ``NODE_DOCUMENTS``
of these documents hold; this reads whole sets and leaves nothing to chance.

Linked documents form a component, named by its smallest ``doc_id``.  Texts that
are NULL, empty or blank have no shingles and are linked with nothing; a text with
fewer words than a shingle is one shingle.  Rows that share a ``doc_id`` are one
document, linked to whatever either text is linked to; a NULL ``doc_id`` is linked
with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelhouse.llm.hashing import SPACED, blocks, hash_words, mix

SHINGLE_WORDS = 5
PERCENT = 80
TOKENS = 64
TREES = 16
# Documents in nodes that are large after this many tokens belong to a large family.
FAMILY_LEVELS = 4
NODE_DOCUMENTS = 64
NEIGHBOURS = 8
# One in so many documents of large families tells which shingles are common there; at most
# so many of these (8 bytes each) are sent to all tasks.  Neither changes which pairs are found.
FAMILY_PART = 8
COMMON_SHINGLES = 500_000
# Up to this many pairs (16 bytes each) are sent to all tasks, so that only texts in pairs are shuffled.
BROADCAST_PAIRS = 500_000
# Signatures may fall short of the true similarity by this many percent.
SLACK = 20


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = hash_words(texts, SPACED)
    hashes, first = words.windows(size)
    bounds = np.searchsorted(first, words.first)
    sets = []
    for i in range(len(texts)):
        own = hashes[bounds[i] : bounds[i + 1]]
        if not len(own) and words.first[i + 1] > words.first[i]:  # fewer words than a shingle
            sequence = words.hashes[words.first[i] : words.first[i + 1]]
            own = np.frombuffer(sha256(sequence.tobytes()).digest()[:8], np.uint64)
        sets.append(np.unique(own))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least hash of each non-empty set under ``TOKENS`` orders, as 16 bits each."""
    factors = np.random.default_rng(7).integers(1, 1 << 62, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
    joined, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = [np.minimum.reduceat(joined * f, starts) for f in factors]
    return (mix(np.stack(least, axis=1)) & np.uint64(0xFFFF)).astype(np.uint16)


def with_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, tokens) of each row; no key and tokens without shingles."""

    @F.pandas_udf("struct<n_shingles:bigint,set_key:string,tokens:binary>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            rows = []
            for _, texts in blocks(series.tolist()):
                sets = shingle_sets(texts, size)
                some = [s for s in sets if len(s)]
                tokens = iter(signatures(some) if some else ())
                rows += [
                    (len(s), sha256(s.tobytes()).hexdigest(), next(tokens).tobytes()) if len(s) else (0, None, None)
                    for s in sets
                ]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "tokens"])

    return docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's path in every tree: its tokens in the order in which the tree chooses them."""
    random = np.random.default_rng(11)
    first = np.arange(TOKENS).reshape(TREES, -1)  # no two trees begin with the same tokens
    orders = [np.concatenate([own, random.permutation(np.setdiff1d(first, own))]) for own in first]
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint16).reshape(-1, TOKENS)
        for tree, order in enumerate(orders):
            yield pd.DataFrame({
                "tree": tree, "path": [path.tobytes() for path in tokens[:, order]],
                "doc_id": batch["doc_id"], "label": batch["label"],
            })


def grow_trees(sets: DataFrame) -> DataFrame:
    """(tree, path, doc_id, label) in the order of paths, from sets (doc_id, tokens, label)."""
    paths = sets.select("doc_id", "tokens", "label").mapInPandas(_paths, "tree int, path binary, doc_id long, label long")
    return paths.orderBy("tree", "path", "doc_id")


class _Stretch:
    """Neighbouring rows of the trees, compared with those up to ``NODE_DOCUMENTS`` places before them."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.ids, self.labels = rows["doc_id"].to_numpy(), rows["label"].to_numpy()
        self.tokens = np.frombuffer(b"".join(rows["path"]), np.uint16).reshape(-1, TOKENS)
        self.top = rows["tree"].to_numpy().astype(np.int64) << 16 | self.tokens[:, 0]

    def before(self, k: int, first: int, last: int, apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rows from ``first`` to ``last`` that share a node with the row ``k`` before, and which tokens are equal."""
        at = np.arange(max(first, k), last)
        shared = self.top[at] == self.top[at - k]
        if apart:
            shared &= self.labels[at] != self.labels[at - k]
        at = at[shared]
        return at, self.tokens[at] == self.tokens[at - k]

    def large_levels(self) -> np.ndarray:
        """The level of the deepest large node that each row stands in; 0 for none."""
        levels = np.zeros(len(self.ids), np.int64)
        ends, equal = self.before(NODE_DOCUMENTS, 0, len(levels))
        levels[ends - NODE_DOCUMENTS] = np.where(equal.all(axis=1), TOKENS, equal.argmin(axis=1))
        deepest = levels.copy()
        for k in range(1, NODE_DOCUMENTS + 1):
            np.maximum(deepest[k:], levels[:-k], out=deepest[k:])
        return deepest


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[_Stretch, int, int]]:
    """A task's rows with ``NODE_DOCUMENTS`` others around them: (stretch, first, last)."""
    held, first = None, 0
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = max(first, len(rows) - NODE_DOCUMENTS)
        yield _Stretch(rows), first, last
        cut = max(0, last - NODE_DOCUMENTS)
        held, first = rows.iloc[cut:], last - cut
    if held is not None:
        yield _Stretch(held), first, len(held)


def closest_pairs(trees: DataFrame, percent: int) -> DataFrame:
    """(a, b): each document b with its most similar neighbour, and that of a smaller id, if any is near enough."""
    least = TOKENS * (percent - SLACK) / 100

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stretch, first, last in _stretches(batches):
            ids = stretch.ids
            most, partner = np.zeros((2, len(ids)), np.int64), np.zeros((2, len(ids)), np.int64)
            for k in range(1, NODE_DOCUMENTS):
                at, equal = stretch.before(k, first, last)
                tokens = equal.sum(axis=1)
                for one, other in ((at, at - k), (at - k, at)):
                    for smaller in (0, 1):
                        best, chosen = most[smaller], partner[smaller]
                        better = (tokens >= least) & (
                            (tokens > best[one]) | (tokens == best[one]) & (ids[other] < chosen[one])
                        )
                        if smaller:
                            better &= ids[other] < ids[one]
                        best[one[better]], chosen[one[better]] = tokens[better], ids[other[better]]
            for smaller in (0, 1):
                found = most[smaller] > 0
                yield pd.DataFrame({
                    "a": partner[smaller][found], "b": ids[found], "tokens": most[smaller][found], "smaller": bool(smaller),
                })

    found = trees.mapInPandas(closest, "a long, b long, tokens long, smaller boolean")
    best = found.groupBy("b", "smaller").agg(F.max_by("a", F.struct("tokens", -F.col("a"))).alias("a"))
    return best.select("a", "b").distinct()


def pairs_with_originals(sets: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with different labels of which a was chosen by many, from (doc_id, tokens, label) and links (a, b)."""

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, TOKENS) for side in (left, right))
        return pd.Series((one == other).mean(axis=1) >= (percent - SLACK) / 100)

    many = chosen.groupBy("a").count().filter(F.col("count") >= NODE_DOCUMENTS).select(F.col("a").alias("doc_id"))
    width = 2 * TOKENS // TREES
    first = F.posexplode(F.array(*[F.substring("tokens", 1 + tree * width, 2) for tree in range(TREES)])).alias("tree", "token")
    originals = sets.join(many, "doc_id").select(F.struct("doc_id", "tokens", "label").alias("one"), first)
    others = sets.select(F.struct("doc_id", "tokens", "label").alias("other"), first)
    pairs = others.join(F.broadcast(originals), ["tree", "token"]).filter("one.label != other.label")
    return pairs.filter(near("one.tokens", "other.tokens")).select(
        F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")
    ).distinct()


def _pairs_apart(trees: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with different labels that may be similar; a document of a large family is paired with itself."""
    least = TOKENS * (percent - SLACK) / 100

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stretch, first, last in _stretches(batches):
            ids, large = stretch.ids, stretch.large_levels()
            family = ids[first:last][large[first:last] >= FAMILY_LEVELS]
            yield pd.DataFrame({"a": family, "b": family})
            for k in range(1, NODE_DOCUMENTS):
                at, equal = stretch.before(k, first, last, apart=True)
                near = equal.sum(axis=1) >= least
                if k > NEIGHBOURS:  # only in nodes that are small
                    near &= np.where(equal.all(axis=1), TOKENS, equal.argmin(axis=1)) > large[at]
                one, other = ids[at[near]], ids[at[near] - k]
                yield pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    return trees.mapInPandas(compare, "a long, b long").distinct()


def _compare_nodes(least: float):
    """Pairs of documents with different labels that stand in one node and share enough tokens."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            node = rows["node"].to_numpy()
            cut = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last node may go on
            rest = rows.iloc[cut:]
            yield from pairs(rows.iloc[:cut])
        if rest is not None:
            yield from pairs(rest)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        node, ids, labels = (rows[name].to_numpy() for name in ("node", "doc_id", "label"))
        tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint16).reshape(-1, TOKENS)
        for k in range(1, len(node)):
            left = np.flatnonzero(node[k:] == node[:-k])
            if not len(left):
                break
            left = left[labels[left] != labels[left + k]]
            left = left[(tokens[left] == tokens[left + k]).mean(axis=1) >= least]
            a, b = ids[left], ids[left + k]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return compare


def _held(documents: DataFrame, docs: DataFrame, size: int, without: np.ndarray) -> DataFrame:
    """(node, doc_id) of each shingle that the documents hold, except those in ``without``."""
    left_out = docs.sparkSession.sparkContext.broadcast(without)

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for begin, texts in blocks(batch["text"].tolist()):
                own = [s.view(np.int64) for s in shingle_sets(texts, size)]
                own = [np.setdiff1d(s, left_out.value, assume_unique=True) for s in own]
                held = np.repeat(ids[begin : begin + len(texts)], [len(s) for s in own])
                yield pd.DataFrame({"node": np.concatenate(own), "doc_id": held})

    texts = docs.dropna().join(documents, "doc_id").select("doc_id", "text")
    return texts.mapInPandas(shingles, "node long, doc_id long").distinct()


def uncommon_shingles(family: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(node, doc_id) of the family's shingles, without most of those that many of its documents hold.

    What a family has in common is most of its text.  A shingle that more than
    ``NODE_DOCUMENTS`` documents of a part of it hold is not rare in the whole, so it is
    left out before anything is shuffled.
    """
    part = _held(family.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FAMILY_PART)) == 0), docs, size, np.empty(0, np.int64))
    common = part.groupBy("node").count().filter(F.col("count") > NODE_DOCUMENTS)
    common = common.orderBy(F.desc("count"), "node").limit(COMMON_SHINGLES).select("node").toPandas()
    return _held(family, docs, size, common["node"].to_numpy(np.int64))


def _pairs_with_rare_shingles(family: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of the family's documents that share a shingle which few of them hold."""
    held = uncommon_shingles(family, docs, size).checkpoint()
    rare = held.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    # Shingles in a row are often held by the same documents, which need one comparison.
    rare = rare.filter(F.col("size").between(2, NODE_DOCUMENTS)).groupBy("members").agg(F.min("node").alias("node"))
    # The window keeps each node whole and in order; a plain repartition may be planned away.
    in_node = Window.partitionBy("node").orderBy("doc_id")
    members = held.join(rare.select("node"), "node").join(sets, "doc_id")
    return members.select("node", "doc_id", "label", "tokens", F.row_number().over(in_node).alias("place")).mapInPandas(
        _compare_nodes((percent - SLACK) / 100), "a long, b long"
    )


def pairs_apart(sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) with different labels that may be similar, from (doc_id, tokens, label) and (doc_id, text)."""
    found = _pairs_apart(grow_trees(sets), percent).checkpoint()
    pairs, family = found.filter("a != b"), found.filter("a = b").select(F.col("a").alias("doc_id"))
    if not family.isEmpty():
        pairs = pairs.union(_pairs_with_rare_shingles(family, sets, docs, size, percent))
    return pairs.distinct().checkpoint()


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The checkpointed pairs (a, b) whose full sets are similar enough, from texts (doc_id, text)."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        answers = []
        both = [t for pair in zip(left, right) for t in pair]
        for begin in range(0, len(both), 512):
            sets = shingle_sets([t.encode() for t in both[begin : begin + 512]], size)
            for a, b in zip(sets[::2], sets[1::2]):
                common = len(np.intersect1d(a, b, assume_unique=True))
                answers.append(100 * common >= percent * (len(a) + len(b) - common) > 0)
        return pd.Series(answers, dtype="bool")

    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs, ends = F.broadcast(pairs), F.broadcast(ends)
    texts = texts.join(ends, "doc_id", "left_semi")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(first, "a").join(second, "b").filter(similar("left", "right")).select("a", "b").distinct()


def _components(links: DataFrame) -> DataFrame:
    """(node, component) of every document in links (a, b); a component is named by its smallest document.

    A document's parent is the smallest one that it is linked to, if smaller than itself.
    In each round, documents move up to their parent's parent, and a further link of a
    document becomes a link between the parents of its ends, so all depths halve and each
    link stays one row, however many documents are linked to the same one.
    """
    links = links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    while True:
        parents = links.groupBy("b").agg(F.min("a").alias("parent"))
        above = parents.select(F.col("b").alias("a"), F.col("parent").alias("above"))
        ends = links.join(above, "a", "left").join(parents, "b").withColumn("up", F.coalesce("above", "a"))
        other = F.when(F.col("a") == F.col("parent"), F.col("b")).otherwise(F.col("parent"))
        moved = ends.select(
            F.least("up", other).alias("a"), F.greatest("up", other).alias("b"),
            (F.col("above").isNotNull() | (F.col("a") != F.col("parent"))).alias("moved"),
        ).filter("a != b").checkpoint()
        links = moved.select("a", "b")
        if moved.filter("moved").isEmpty():
            return links.select("b", "a").union(links.select("a", "a")).distinct().toDF("node", "component")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs(doc_id, text)``."""
    docs = docs.select("doc_id", "text")
    described = with_sets(docs, size).checkpoint()
    known, texts = described.dropna(), docs.dropna()
    same = known.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.first("tokens").alias("tokens"))
    sets = same.select("set_key", F.col("first").alias("doc_id"), "tokens").checkpoint()
    equal = known.select("set_key", F.col("doc_id").alias("b")).join(sets.select("set_key", F.col("doc_id").alias("a")), "set_key")

    close = closest_pairs(grow_trees(sets.withColumn("label", F.col("doc_id"))), percent).checkpoint()
    chosen = confirm(close, texts, size, percent).checkpoint()
    links = chosen.union(equal.filter("a != b").select("a", "b").distinct())
    labels = _components(links).withColumnsRenamed({"node": "doc_id", "component": "label"})
    labelled = sets.join(labels, "doc_id", "left").select("doc_id", "tokens", F.coalesce("label", "doc_id").alias("label"))
    labelled = labelled.checkpoint()
    apart = pairs_apart(labelled, texts, size, percent).union(pairs_with_originals(labelled, chosen, percent))
    more = confirm(apart.distinct().checkpoint(), texts, size, percent)

    # Components that turn out to be linked are joined as wholes.
    of = labelled.select("doc_id", "label").distinct()
    more = more.join(of.toDF("a", "first"), "a").join(of.toDF("b", "second"), "b")
    joined = _components(more.select(F.col("first").alias("a"), F.col("second").alias("b")))
    everyone = labels.union(of).distinct()
    components = everyone.join(joined.withColumnRenamed("node", "label"), "label", "left").select(
        "doc_id", F.coalesce("component", "label").alias("component_id")
    )
    return described.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with the smallest id of their component, with their own columns."""
    copies = near_duplicates(docs, size, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 in 100 of their three-word shingles.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, size=3, percent=85)
