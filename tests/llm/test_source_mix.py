"""The mix of sources, against a plain division of words and the sampling's own promises."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from channelhouse.llm import source_mix

COLUMNS = "doc_id long, text string, source string, size string, own string, copies string"


def made_up(n, sources, seed=5):
    """Documents of very uneven length, with columns named like those the mix works with."""
    rnd = random.Random(seed)
    return [(i, " ".join(["w"] * int(rnd.paretovariate(1.2))), rnd.choice(sources), "s", "o", "c") for i in range(n)]


def divided(sizes, weights, share, most):
    """Targets by the rule itself: stop sources at their limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    got, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), share * sum(sizes.values())
    while open_ and left > 1e-9:
        total, excess = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            got[s] += left * weight[s] / total
            if got[s] >= most * sizes[s]:
                excess += got[s] - most * sizes[s]
                got[s] = most * sizes[s]
                open_.remove(s)
        left = excess
    return got


def test_targets_share_what_sources_cannot_supply(spark):
    rnd = random.Random(1)
    for n in (1, 2, 3, 7, 12):
        sizes = {name: rnd.choice([0, 5, 100, 10_000]) for name in ["é", "b", "B", "", None, "a1", "z", "zz", "q", "r", "s", "t"][:n]}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        for share, most in ((1.5, 2), (0.3, 1), (2.0, 2)):
            want = divided(sizes, (5, 2, 1), share, most)
            for row in source_mix.targets(df, (5, 2, 1), share, most).collect():
                assert abs(row.target - want[row.source]) < 1e-6 * (1 + want[row.source])


def test_sources_supply_their_words_in_whole_copies(spark):
    rows = made_up(3000, ["a", "a", "a", "b", "c", None, "d"]) + [(None, None, "a", "s", "o", "c"), (7000, "", "e", "s", "o", "c")]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    assert copies == Counter(tuple(r) for r in source_mix.mix(docs.repartition(5)).collect())
    assert max(copies.values()) == 2 and set(copies) <= set(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
        taken[row[2]] += len((row[1] or "").split()) * copies[row]
    for source, target in divided(sizes, (5, 2, 1), 1.5, 2).items():
        assert 0.998 * target - 1 <= taken[source] <= target


def test_preferred_documents_are_sampled_more_often(spark):
    rows = [(i, "one two three", "ab"[i % 2], "", "", "") for i in range(8000)]
    docs = spark.createDataFrame(rows, COLUMNS)
    odds = F.when(F.col("doc_id") < 2000, 3.0).when(F.col("doc_id") < 4000, 0.0)
    kept = Counter((r.source, r.doc_id // 2000) for r in source_mix.mix(docs, (1,), 0.5, 1, odds).collect())
    for source in "ab":
        assert kept[source, 0] > 1.2 * kept[source, 2] > 0 and kept[source, 1] == 0
        assert sum(n for (s, _), n in kept.items() if s == source) == 2000


def test_equal_rows_and_empty_tables(spark):
    rows = [(1, "a b c", "x", "", "", "")] * 3 + [(2, "a", "x", "", "", "")]
    mixed = Counter(r.doc_id for r in source_mix.mix(spark.createDataFrame(rows, COLUMNS), (1,), 0.5, 1).collect())
    assert mixed in ({2: 1}, {1: 3})
    assert source_mix.mix(spark.createDataFrame([], COLUMNS)).count() == 0
