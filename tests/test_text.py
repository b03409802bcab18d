"""Comment text cleaning and word reports against plain Python rules.

All comment texts and names here are made up for the tests."""

import html
import re
import unicodedata

from channelhouse.functions.text import clean_text, words
from channelhouse.plans import comments as cm

from .conftest import make_warehouse, ts

NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}


def plain_python_clean(text):
    if text is None:
        return None
    text = re.sub(r"<(?:[^\W\d_]|/)[^>]*>", " ", text)

    def dec(m):
        e = m[0]
        if e in NAMED:
            return NAMED[e]
        cp = int(e[3:-1], 16) if e[2] in "xX" else int(e[2:-1])
        ok = 1 <= cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF
        return chr(cp) if ok else e

    text = re.sub(r"&(?:amp|lt|gt|quot|#39|#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,8});", dec, text)
    text = unicodedata.normalize("NFC", text)
    return re.sub(r"\s+", " ", text).strip()


SAMPLES = [
    "Great <b>video</b>!<br>Thanks &amp; bye",
    "  padded\t\ttext \n ",
    "&amp;lt;b&amp;gt; stays escaped once",
    "emoji &#128512; and &#x1F600; and &#39;quote&#39;",
    "été composed",
    "1 < 2 and a <3 heart, <a href='x'>link</a>",
    "UPPER Case Kept",
    "bad &#0; and &#xD800; stay",
    "",
    None,
]


def test_clean_text_matches_plain_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == [plain_python_clean(s) for s in SAMPLES]


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("a<br>b &amp;amp; c&#233;",)], "t string")
    assert df.select(clean_text("t")).first()[0] == "a b &amp; cé"


def test_words(spark):
    df = spark.createDataFrame([("Rice, RICE & rice-cake 2x \U0001F600 Über",)], "t string")
    assert df.select(words(clean_text("t"))).first()[0] == ["rice", "rice", "rice", "cake", "2x", "über"]


def _comments(spark):
    rows = [
        ("c1", "v1", "Best rice recipe!", "ann", "2024-01-01 10:00:00"),
        ("c1", "v1", "Best rice recipe!", "ann", "2024-01-01 10:00:00"),  # exact repeat
        ("c2", "v1", "best RICE recipe!", "bob", "2024-01-01 10:10:00"),
        ("c3", "v2", "Best rice recipe!", "cid", "2024-01-01 10:20:00"),
        ("c4", "v2", "Recipes <i>are</i> fine", "cid", "2024-01-03 10:20:00"),
        ("c5", "v3", "no words here \U0001F600", None, None),
    ]
    return make_warehouse(spark, comment_table=[
        dict(comment_id=a, video_id=b, comment_text=c, comment_author=d, comment_pubdate=ts(e))
        for a, b, c, d, e in rows])


def test_word_counts_and_search(spark):
    wh = _comments(spark)
    got = {r.word: (r.occurrences, r.comments) for r in cm.comment_word_counts(wh).collect()}
    assert got["rice"] == (3, 3) and got["recipe"] == (3, 3) and got["recipes"] == (1, 1)
    assert sorted(r.comment_id for r in cm.comment_search(wh, "RECIPE").collect()) == ["c1", "c2", "c3"]


def test_repeated_texts(spark):
    got = [tuple(r) for r in cm.repeated_comment_texts(_comments(spark), min_authors=3).collect()]
    assert got == [("best rice recipe!", 3, 3, 2)]


def test_html_unescape_agrees_on_named_entities():
    for e, ch in NAMED.items():
        assert html.unescape(e) == ch


def test_numeric_entities_of_any_length(spark):
    cases = {
        "&#000000038;": "&", "&#x0000000026;": "&", "&#38;": "&", "&#x1F600;": "\U0001F600",
        "&#99999999999999999999;": "&#99999999999999999999;", "&#xFFFFFFFFFFFFFFFFFFFF;": "&#xFFFFFFFFFFFFFFFFFFFF;",
        "&#0;": "&#0;", "&#x110000;": "&#x110000;",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", clean_text("t").alias("c"))
    assert {r.t: r.c for r in df.collect()} == cases
