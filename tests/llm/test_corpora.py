"""Operators that compare rows with each other, against brute force on small inputs."""

import random
from collections import Counter

from channelhouse.llm import hamming, near_duplicates, quotations, repeated_strings


def test_repeated_strings(spark, monkeypatch):
    rnd = random.Random(5)

    def noise(n):
        return "".join(rnd.choice("abcdefgh é") for _ in range(n))

    shared, copied = noise(260), noise(300)
    rows = [noise(500) + shared + noise(90), shared[:230], noise(40) + shared + noise(400), copied, copied, None, "", "ab" * 400,
            noise(100) + "z" * 450, "z" * 199, noise(150), shared[-199:]]
    data = [(t or "").encode() for t in rows]
    starts = {}
    for i, t in enumerate(data):
        for at in range(len(t) - 199):
            starts.setdefault(t[at : at + 200], []).append((i, at))
    covered = [set() for _ in rows]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            covered[i].update(range(at, at + 200))
    want = [bytes(b for at, b in enumerate(t) if at not in c) for t, c in zip(data, covered)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for bucket_rows in (20_000, 0):  # the second splits every bucket
        monkeypatch.setattr(repeated_strings, "BUCKET_ROWS", bucket_rows)
        left = repeated_strings.without_repeats(docs).orderBy("doc_id").collect()
        assert [bytes(r.kept) for r in left] == want


def test_strings_that_repeat_at_a_fixed_distance(spark):
    rnd = random.Random(4)
    periods = range(repeated_strings.LENGTH - repeated_strings.SEED - 1, repeated_strings.LENGTH - repeated_strings.SEED + 4)
    rows = [(n, "".join(rnd.choice("abcdefgh") for _ in range(n)) * 4) for n in periods]
    left = repeated_strings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept) for r in left.collect()} == dict.fromkeys(periods, b"")


def test_near_duplicates(spark):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(25):
        base = rnd.choices(words, k=rnd.randint(30, 200))
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t", "two words", "Two\nWORDS", "two"]
    sets = []
    for t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, size=3, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]


def test_close_pairs_in_a_large_family(spark):
    """Documents about 0.78 alike, and among them pairs that are 0.86 alike."""
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(400)]

    def changed(words, n):
        words = list(words)
        for at in rnd.sample(range(0, 400, 4), n):
            words[at] = f"x{rnd.getrandbits(40)}"
        return words

    rows = [changed(base, 8) for _ in range(2800)]
    for _ in range(100):
        both = changed(base, 3)
        rows += [changed(both, 5), changed(both, 5)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    sets = near_duplicates.with_sets(docs, 3).selectExpr("doc_id", "tokens", "doc_id AS label").checkpoint()
    pairs = near_duplicates.pairs_apart(sets, docs, 3, 85).filter("a >= 2800 AND b = a + 1 AND a % 2 = 0")
    assert pairs.count() == 100


def test_copies_that_are_near_to_their_original_only(spark):
    """Copies about 0.87 like their original, which has the greatest id, and 0.77 like each other."""
    rnd = random.Random(10)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(3000):
        words = list(base)
        for at in rnd.sample(range(0, 400, 4), 9):
            words[at] = f"x{rnd.getrandbits(40)}"
        rows.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate([*rows, " ".join(base)])), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, size=3, percent=85)
    assert got.filter("component_id = 0").count() == 3001


def test_common_shingles_of_a_family_are_left_out(spark):
    """Of 1,000 documents with one long text in common, only what few of them hold is compared."""
    rnd = random.Random(12)
    base = " ".join(f"w{i}" for i in range(200))
    rows = [(i, f"{base} x{rnd.randrange(300)} y{i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.node, r.doc_id) for r in near_duplicates.uncommon_shingles(docs.select("doc_id"), docs, 3).collect()}
    sets = near_duplicates.shingle_sets([t.encode() for _, t in rows], 3)
    held = Counter(s for own in sets for s in own.view("int64").tolist())
    rare = {(s, i) for i, own in enumerate(sets) for s in own.view("int64").tolist() if held[s] <= near_duplicates.NODE_DOCUMENTS}
    assert got == rare


def test_components_of_links(spark):
    """A long chain in random order, a document with many links, and links between groups."""
    rnd = random.Random(13)
    chain = rnd.sample(range(100), 100)
    links = [*zip(chain, chain[1:]), *((399, i) for i in range(100, 300)), (500, 501), (502, 501), (502, 500)]
    got = near_duplicates._components(spark.createDataFrame(links, "a long, b long")).collect()
    want = dict.fromkeys(range(100), 0) | dict.fromkeys([*range(100, 300), 399], 100) | dict.fromkeys([500, 501, 502], 500)
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_nearest_codes(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK_QUERIES", 5)
    rnd = random.Random(7)
    codes = [rnd.getrandbits(64) - 2**63 for _ in range(150)]
    codes += [codes[0]] * 15 + [codes[1] ^ (1 << k) for k in range(20)]
    rows = list(enumerate(codes)) + [(3, codes[3]), (None, 5), (900, None)]
    df = spark.createDataFrame(rows, "id long, code long")
    got = sorted(map(tuple, hamming.nearest(df, df.filter("id < 12"), k=5).collect()))
    want = []
    for q in range(12):
        near = sorted(((codes[q] ^ c) & (2**64 - 1)).bit_count() * 1000 + i for i, c in enumerate(codes))[:5]
        want += [(q, r + 1, d % 1000, d // 1000) for r, d in enumerate(near)]
    assert got == want


def test_conversations_from_quotes(spark):
    rows = [  # made-up messages
        ("r", 1, 1, "Is the build green?"), ("r", 2, 2, "> is the  build GREEN?\nYes."),
        ("r", 3, 3, ">> Is the build green?\n> Yes.\nThanks!"), ("r", 4, 4, "> never said\nHello"),
        ("s", 1, 1, "> Is the build green?\nWhat?"), ("r", 5, 5, None), ("r", None, 6, "x"), ("r", 2, 2, "> is the  build GREEN?\nYes."),
    ]
    df = spark.createDataFrame(rows, "room string, message_id long, sent long, text string")
    got = {(r.room, r.message_id): (r.conversation, r.turn, r.answers, r.text) for r in quotations.conversations(df).collect()}
    assert got == {
        ("r", 1): (1, 1, None, "Is the build green?"), ("r", 2): (1, 2, 1, "Yes."), ("r", 3): (1, 3, 2, "Thanks!"),
        ("r", 4): (4, 1, None, "Hello"), ("r", 5): (5, 1, None, ""), ("s", 1): (1, 1, None, "What?"),
    }


def test_trimmed_interleaved_and_nested_quotes(spark):
    rows = [  # made-up messages
        (1, "Hi,\nIs it done?\nWho tests it?\nBob"), (2, "Hi,\nLunch at noon?\nBob"),
        (3, "> Is it done?\nYes.\n> Who tests it?\nAnn."), (4, "> Hi,\n> Lunch at noon?\n> Bob\nSure."),
        (7, ">" * 100_000 + " deep"), (5, "> cut by the mail program\n>> Who tests it?\nNobody?"), (6, "> Is it\n> done?\nStill not."),
    ]
    df = spark.createDataFrame([("r", i, i, t) for i, t in rows], "room string, message_id long, sent long, text string")
    got = {r.message_id: (r.conversation, r.answers) for r in quotations.conversations(df).collect()}
    assert got == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (1, 1), 6: (1, 1), 7: (7, None)}


def test_quotes_of_common_lines(spark, monkeypatch):
    """Made-up messages of lines that many say: the one that said most of a quote is answered, however many said each line."""
    rnd = random.Random(9)
    said = {1: ["Hi", "Bob"], 2: ["Hi", "Ann"]} | {i: ["Hi", rnd.choice(["Bob", "Ann"])] for i in range(3, 50)}
    said |= {i: rnd.sample(["Hi", "Bob", "Ann", "Thanks", "Yes", f"only {i % 40}"], 3) for i in range(50, 90)}
    quotes = {i: rnd.sample(["Hi", "Bob", "Ann", "Thanks", "Yes", f"only {rnd.randrange(40)}"], rnd.randint(1, 4)) for i in range(60, 90)}
    quotes[90], said[90] = ["Hi", "", "Ann"], ["Sure"]
    want = {i: None for i in said}
    for i, lines in quotes.items():
        found = {}
        for j in range(1, i):
            common = frozenset(lines) & frozenset(said[j])
            if common:
                found.setdefault(common, j)
        speakers = {w: sum(w in own for own in said.values()) for w in lines}
        want[i] = max(found.items(), key=lambda f: (sum(720720 * 10**6 // speakers[w] for w in f[0]), f[1]), default=(0, None))[1]
    rows = [("r", i, i, "\n".join([f"> {w}" for w in quotes.get(i, [])] + own)) for i, own in said.items()]
    df = spark.createDataFrame(rows, "room string, message_id long, sent long, text string")
    for said_by in (16, 1, 1000):
        monkeypatch.setattr(quotations, "SAID_BY", said_by)
        assert {r.message_id: r.answers for r in quotations.link_answers(df).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.without_repeats(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
