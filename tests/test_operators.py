"""The ranking, sequence, graph and chain operators against plain Python."""

import datetime as dt
import random


from channelhouse.operators.chains import chain_positions
from channelhouse.operators.graph import connected_components
from channelhouse.operators.ranking import rank_within
from channelhouse.operators.sequence import sessionize, with_previous

T0 = dt.datetime(2024, 1, 1)


def test_rank_within_matches_sql_rank(spark):
    rnd = random.Random(3)
    # one large group among small ones, many ties
    rows = [("big", rnd.choice([0.0, 0.5, 0.25, 1.0, rnd.random()])) for _ in range(3000)]
    rows += [(f"g{i % 40}", float(rnd.randint(0, 5))) for i in range(400)]
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, id int, v double")
    got = {r.id: r.rank for r in rank_within(df.repartition(7), "g", "v").collect()}
    for i, (g, v) in enumerate(rows):
        assert got[i] == 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v)


def test_with_previous_across_buckets(spark):
    rnd = random.Random(5)
    times = sorted({T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)) for _ in range(300)})
    rows = [("hot", t, i) for i, t in enumerate(times)] + [("cold", T0, 7)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, x int")
    got = {(r.k, r.t): (r.prev_t, r.prev_x) for r in with_previous(df, "k", "t", ["x"], bucket_seconds=3600).collect()}
    for i, t in enumerate(times):
        assert got[("hot", t)] == ((times[i - 1], i - 1) if i else (None, None))
    assert got[("cold", T0)] == (None, None)
    nxt = {(r.k, r.t): r.prev_t for r in with_previous(df, "k", "t", [], 3600, descending=True).collect()}
    for i, t in enumerate(times):
        assert nxt[("hot", t)] == (times[i + 1] if i + 1 < len(times) else None)


def test_sessionize_matches_walk(spark):
    rnd = random.Random(9)
    rows = []
    for author in ("a", "b", "c"):
        t = T0
        for _ in range(120):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 200]))
            rows.append((author, t))
            if rnd.random() < 0.1:
                rows.append((author, t))  # a second comment at the same instant
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = sorted((r.k, r.t, r.session_start) for r in sessionize(df, "k", "t", 1800).collect())
    want = []
    for author in ("a", "b", "c"):
        ts = sorted(t for k, t in rows if k == author)
        start = prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            want.append((author, t, start))
            prev = t
    assert got == sorted(want)


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = {(f"n{rnd.randint(0, 60):02d}", f"l{rnd.randint(0, 45)}") for _ in range(70)}
    # a long chain, to need several rounds
    edges |= {(f"c{i:02d}", f"x{i}") for i in range(20)} | {(f"c{i + 1:02d}", f"x{i}") for i in range(19)}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = {n for n, _ in edges}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(groups[find(n)]) for n in nodes}
    df = spark.createDataFrame(sorted(edges), "node string, link string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_chain_positions(spark):
    rows = []
    # a 13-page chain landed in shuffled order
    toks = [None] + [f"t{i}" for i in range(1, 13)]
    for i, tok in enumerate(toks):
        rows.append(("UUlong", tok, toks[i + 1] if i + 1 < len(toks) else None))
    random.Random(1).shuffle(rows)
    # a chain broken by a missing page, and a cycle
    rows += [("UUgap", None, "a"), ("UUgap", "a", "b"), ("UUgap", "c", None)]
    rows += [("UUcyc", None, "p"), ("UUcyc", "p", "q"), ("UUcyc", "q", "p")]
    df = spark.createDataFrame(rows, "request_id string, page_token string, next_token string")
    got = {(r.playlist_id, r.page_token): r.position for r in chain_positions(df).collect()}
    assert [got[("UUlong", t)] for t in toks] == list(range(13))
    assert (got[("UUgap", None)], got[("UUgap", "a")], got[("UUgap", "c")]) == (0, 1, None)
    assert (got[("UUcyc", None)], got[("UUcyc", "p")], got[("UUcyc", "q")]) == (0, 1, 2)
