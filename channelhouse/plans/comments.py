"""Analytics over stored comments.

Most reports read ``comment_table`` de-duplicated (a retried load stores
exact repeats).  Text reports use ``clean_text`` and ``words`` from
``channelhouse.functions``.  Per-channel reports attach comments to a
channel through the distinct videos it reaches.  Groups that can be huge (a
hot word, a prolific author, a popular channel) are only ever aggregated,
with map-side partial aggregation, or limited per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.text import clean_text, words
from channelhouse.functions.timestamps import month_start
from channelhouse.operators.graph import connected_components
from channelhouse.operators.joins import CHANNEL_VIDEO_SET_CTE, channel_video_set
from channelhouse.operators.sequence import sessionize
from channelhouse.sources.warehouse import Warehouse

COMMENT = ["comment_id", "video_id", "comment_text", "comment_author", "comment_pubdate"]


def distinct_comments(wh: Warehouse) -> DataFrame:
    return wh.comment_table.select(*COMMENT).distinct()


def cleaned_comments(wh: Warehouse) -> DataFrame:
    """Distinct comments with ``clean_text``, computed once per row.

    The clean text is the output of a one-element generator, so later
    filters on it cannot be pushed beneath it, where each would run the text
    pipeline (and its Python NFC step) again.
    """
    return distinct_comments(wh).select("*", F.explode(F.array(clean_text("comment_text"))).alias("clean_text"))


def clean_comment_text(wh: Warehouse) -> DataFrame:
    """Plain text of every distinct stored comment."""
    return cleaned_comments(wh).select("comment_id", "video_id", "clean_text")


def comment_word_counts(wh: Warehouse) -> DataFrame:
    """Per word: occurrences over all comments and the number of comments using it.

    Each comment emits one tagged array, its words (counting occurrences)
    followed by its distinct words (counting comments), so a single explode
    and a single partially aggregated ``groupBy`` produce both counts.
    """
    ws = cleaned_comments(wh).select(words("clean_text").alias("ws"))
    tagged = F.concat(
        F.transform("ws", lambda w: F.struct(w.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("c"))),
        F.transform(F.array_distinct("ws"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("c"))),
    )
    return ws.select(F.inline(tagged)).groupBy("word").agg(
        F.sum("o").cast("bigint").alias("occurrences"), F.sum("c").cast("bigint").alias("comments")
    )


def comment_search(wh: Warehouse, term: str = "recipe") -> DataFrame:
    """Distinct comments that contain a word equal to the term, ignoring case."""
    c = cleaned_comments(wh)
    hit = F.array_contains(words("clean_text"), F.lower(F.lit(term)))
    return c.filter(hit).select("comment_id", "video_id", "comment_author", "comment_pubdate", "clean_text")


def repeated_comment_texts(wh: Warehouse, min_authors: int = 3) -> DataFrame:
    """Lower-cased clean texts posted by at least ``min_authors`` distinct authors."""
    c = cleaned_comments(wh).select(
        F.lower("clean_text").alias("text"), "comment_author", "video_id"
    ).filter((F.col("text").isNotNull()) & (F.col("text") != ""))
    g = c.groupBy("text").agg(
        F.count_distinct("comment_author").alias("authors"),
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("video_id").alias("videos"),
    )
    return g.filter(F.col("authors") >= min_authors)


def _channel_comments(wh: Warehouse) -> DataFrame:
    """Comments attached to every channel reaching their video."""
    reach = channel_video_set(wh).select("channel_id", "video_id")
    return wh.comment_table.select("video_id", "comment_id", "comment_author").join(reach, "video_id")


def distinct_commenters_per_channel(wh: Warehouse) -> DataFrame:
    """Distinct authors and distinct comment ids on each channel's videos."""
    return _channel_comments(wh).groupBy("channel_id").agg(
        F.count_distinct("comment_author").alias("commenters"),
        F.count_distinct("comment_id").alias("comments"),
    )


DISTINCT_COMMENTERS_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEO_SET_CTE}
SELECT vs.channel_id, CAST(count(DISTINCT ct.comment_author) AS BIGINT) AS commenters,
       CAST(count(DISTINCT ct.comment_id) AS BIGINT) AS comments
FROM comment_table ct JOIN vs ON vs.video_id = ct.video_id GROUP BY vs.channel_id
"""


def top_commenters_per_channel(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k authors with most distinct comments per channel, ties by author."""
    per = (
        _channel_comments(wh).filter(F.col("comment_author").isNotNull())
        .groupBy("channel_id", "comment_author").agg(F.count_distinct("comment_id").alias("comments"))
    )
    w = Window.partitionBy("channel_id").orderBy(F.desc("comments"), F.asc("comment_author"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("channel_id", F.col("rank").cast("int"), "comment_author", "comments")


TOP_COMMENTERS_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEO_SET_CTE}, per AS (
  SELECT vs.channel_id, ct.comment_author, count(DISTINCT ct.comment_id) AS comments
  FROM comment_table ct JOIN vs ON vs.video_id = ct.video_id
  WHERE ct.comment_author IS NOT NULL GROUP BY 1, 2
)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, comment_author, CAST(comments AS BIGINT) AS comments FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY comments DESC, comment_author) AS rank FROM per
) r WHERE rank <= 5
"""


def comment_activity_by_hour(wh: Warehouse) -> DataFrame:
    """Distinct comments by UTC weekday (1 = Monday) and hour of day."""
    c = distinct_comments(wh).filter(F.col("comment_pubdate").isNotNull())
    return c.groupBy(
        (F.weekday("comment_pubdate") + 1).cast("int").alias("weekday"),
        F.hour("comment_pubdate").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("comments"))


COMMENT_ACTIVITY_BY_HOUR_SQL = """
SELECT CAST(isodow(comment_pubdate) AS INTEGER) AS weekday, CAST(hour(comment_pubdate) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS comments
FROM (SELECT DISTINCT * FROM comment_table) c WHERE comment_pubdate IS NOT NULL GROUP BY 1, 2
"""


def commenter_cohorts(wh: Warehouse) -> DataFrame:
    """Authors of each first-month cohort active n calendar months later."""
    c = distinct_comments(wh).filter(F.col("comment_author").isNotNull() & F.col("comment_pubdate").isNotNull())
    active = c.select(
        "comment_author", month_start("comment_pubdate").alias("month")
    ).distinct()
    cohort = active.groupBy("comment_author").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, "comment_author")
    months = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return joined.groupBy("cohort_month", months.alias("months_after")).agg(
        F.count(F.lit(1)).alias("authors")
    )


COMMENTER_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT comment_author, CAST(date_trunc('month', comment_pubdate) AS DATE) AS month
  FROM comment_table WHERE comment_author IS NOT NULL AND comment_pubdate IS NOT NULL
), c AS (SELECT comment_author, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS months_after,
       CAST(count(*) AS BIGINT) AS authors
FROM a JOIN c USING (comment_author) GROUP BY 1, 2
"""


def comment_sessions(wh: Warehouse, gap_minutes: int = 30) -> DataFrame:
    """Each author's comments grouped into sessions split by more than ``gap`` of silence."""
    c = distinct_comments(wh).filter(F.col("comment_author").isNotNull() & F.col("comment_pubdate").isNotNull())
    s = sessionize(c, "comment_author", "comment_pubdate", gap_minutes * 60)
    return s.groupBy("comment_author", "session_start").agg(
        F.max("comment_pubdate").alias("session_end"),
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("video_id").alias("videos"),
    ).select("comment_author", "session_start", "session_end", "comments", "videos")


COMMENT_SESSIONS_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM comment_table WHERE comment_author IS NOT NULL AND comment_pubdate IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(comment_pubdate) OVER (PARTITION BY comment_author ORDER BY comment_pubdate) IS NULL
                   OR comment_pubdate - lag(comment_pubdate) OVER (PARTITION BY comment_author ORDER BY comment_pubdate)
                      > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM c
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY comment_author ORDER BY comment_pubdate
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f
)
SELECT comment_author, min(comment_pubdate) AS session_start, max(comment_pubdate) AS session_end,
       CAST(count(*) AS BIGINT) AS comments, CAST(count(DISTINCT video_id) AS BIGINT) AS videos
FROM n GROUP BY comment_author, sid
"""


def rolling_comment_rate(wh: Warehouse) -> DataFrame:
    """Comments per video per UTC day and over the seven days ending that day."""
    c = distinct_comments(wh).filter(F.col("video_id").isNotNull() & F.col("comment_pubdate").isNotNull())
    days = c.groupBy("video_id", F.to_date("comment_pubdate").alias("day")).agg(
        F.count(F.lit(1)).alias("comments_day")
    )
    w = Window.partitionBy("video_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return days.select("video_id", "day", "comments_day", F.sum("comments_day").over(w).cast("bigint").alias("comments_7d"))


ROLLING_COMMENT_RATE_SQL = """
WITH d AS (
  SELECT video_id, CAST(comment_pubdate AS DATE) AS day, count(*) AS comments_day
  FROM (SELECT DISTINCT * FROM comment_table) c
  WHERE video_id IS NOT NULL AND comment_pubdate IS NOT NULL GROUP BY 1, 2
)
SELECT video_id, day, CAST(comments_day AS BIGINT) AS comments_day,
       CAST(sum(comments_day) OVER (PARTITION BY video_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS comments_7d
FROM d
"""


def approx_distinct_commenters(wh: Warehouse, sketch_bits: int = 14) -> DataFrame:
    """Distinct authors per channel from HyperLogLog sketches of ``2 ** sketch_bits`` cells.

    The sketch counts small channels all but exactly; its standard error stays under 1%.
    """
    c = _channel_comments(wh).filter(F.col("comment_author").isNotNull())
    return c.groupBy("channel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("comment_author", sketch_bits)).cast("double").alias("approx_commenters")
    )


def view_percentiles_by_channel(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per channel.

    Each channel keeps one mergeable quantile sketch (``percentile_approx``);
    rank error is at most ``n / accuracy``.
    """
    vs = channel_video_set(wh, ["video_vc"]).filter(F.col("video_vc").isNotNull())
    g = vs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx("video_vc", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return g.select("channel_id", "videos", *[F.col("p")[i].cast("bigint").alias(n) for i, n in
                                               enumerate(("p50", "p90", "p99"))])


def sampled_comments(wh: Warehouse, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to k distinct comments per video, chosen uniformly at random by seed.

    The random order is a seeded 64-bit hash of the whole row, so the sample
    does not depend on partitioning or retries; ``row_number() <= k`` is
    limited per task before the shuffle.
    """
    c = distinct_comments(wh).filter(F.col("video_id").isNotNull())
    key = F.xxhash64(F.lit(seed), *[F.col(x) for x in COMMENT])
    w = Window.partitionBy("video_id").orderBy(key, *[F.asc_nulls_first(x) for x in COMMENT])
    return c.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select(*COMMENT)


def commenter_channel_components(wh: Warehouse) -> DataFrame:
    """Channels grouped into communities linked by shared commenters."""
    edges = (
        _channel_comments(wh).filter(F.col("comment_author").isNotNull())
        .select(F.col("channel_id").alias("node"), F.col("comment_author").alias("link")).distinct()
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("channel_id"), "component", "size")


# ------------------------------------------------- the same results in SQL
# Text rules restated for DuckDB (RE2 patterns, nfc_normalize).  DuckDB's
# lower() maps case one character at a time, so the two full-mapping cases
# that occur in words are spelt out: dotted capital I and final sigma.

_ENTITY = r"&(?:amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);"
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def _decode_sql(e: str) -> str:
    cp = (f"CASE WHEN lower(substr({e}, 3, 1)) = 'x' THEN try_cast('0x' || ltrim(substr({e}, 4, length({e}) - 4), '0') AS BIGINT) "
          f"ELSE try_cast(substr({e}, 3, length({e}) - 3) AS BIGINT) END")
    return (
        f"CASE {e} WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&quot;' THEN '\"' "
        f"WHEN '&#39;' THEN '''' ELSE CASE WHEN ({cp}) BETWEEN 1 AND 1114111 AND NOT (({cp}) BETWEEN 55296 AND 57343) "
        f"THEN chr(CAST({cp} AS INTEGER)) ELSE {e} END END"
    )


_CLEAN_CTE = f"""dc AS (SELECT DISTINCT * FROM comment_table),
tagless AS (
  SELECT *, regexp_replace(comment_text, '<[\\pL/][^>]*>', ' ', 'g') AS x FROM dc
), decoded AS (
  SELECT *, string_split_regex(x, '{_ENTITY}') AS pieces, regexp_extract_all(x, '{_ENTITY}') AS ents FROM tagless
), cleaned AS (
  SELECT comment_id, video_id, comment_text, comment_author, comment_pubdate,
         CASE WHEN x IS NOT NULL THEN trim(regexp_replace(nfc_normalize(
           pieces[1] || array_to_string(list_transform(ents, lambda e, i: ({_decode_sql('e')}) || pieces[i + 1]), '')
         ), '{_WS}', ' ', 'g')) END AS clean_text,
         row_number() OVER () AS rid
  FROM decoded
), worded AS (
  SELECT *, list_transform(regexp_extract_all(clean_text, '[\\pL\\pM\\p{{Nd}}]+'),
           lambda w: lower(regexp_replace(replace(w, 'İ', 'i̇'), '(\\pL)Σ$', '\\1ς'))) AS words
  FROM cleaned
)"""

CLEAN_COMMENT_TEXT_SQL = f"WITH {_CLEAN_CTE}\nSELECT comment_id, video_id, clean_text FROM cleaned"

COMMENT_WORD_COUNTS_SQL = f"""WITH {_CLEAN_CTE}, w AS (SELECT rid, unnest(words) AS word FROM worded)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS comments
FROM w GROUP BY word
"""

COMMENT_SEARCH_SQL = f"""WITH {_CLEAN_CTE}
SELECT comment_id, video_id, comment_author, comment_pubdate, clean_text FROM worded
WHERE list_contains(words, 'recipe')
"""

REPEATED_COMMENT_TEXTS_SQL = f"""WITH {_CLEAN_CTE}, k AS (
  SELECT lower(clean_text) AS text, comment_author, video_id FROM cleaned
  WHERE clean_text IS NOT NULL AND clean_text <> ''
)
SELECT text, CAST(count(DISTINCT comment_author) AS BIGINT) AS authors, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(DISTINCT video_id) AS BIGINT) AS videos
FROM k GROUP BY text HAVING count(DISTINCT comment_author) >= 3
"""

# Communities as the transitive closure of "shares an author" (small inputs only:
# the closure lists every reachable pair).
COMMENTER_CHANNEL_COMPONENTS_SQL = f"""
WITH RECURSIVE {CHANNEL_VIDEO_SET_CTE}, aud AS (
  SELECT DISTINCT vs.channel_id, ct.comment_author AS author
  FROM comment_table ct JOIN vs ON vs.video_id = ct.video_id WHERE ct.comment_author IS NOT NULL
), links AS (
  SELECT DISTINCT x.channel_id AS src, y.channel_id AS dst FROM aud x JOIN aud y ON x.author = y.author
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
), comp AS (SELECT src AS channel_id, min(dst) AS component FROM reach GROUP BY src)
SELECT channel_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""
