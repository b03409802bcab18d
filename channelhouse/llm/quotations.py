"""Conversations from messages that quote what they answer.

People who answer in place keep the words they answer, marked with ``>`` at the
start of the line, once for each level.  Each run of lines of one level is a
passage.  Hashes of passages and of their lines, taken without marks, case and white
space, are joined to the messages that said them in the same room, so a quote may be
trimmed, or cut up by answers between its lines.  A message answers the one that it
quotes most at the first level, or at the next level if nobody said what stands there.
What several messages said counts for each of them by its share; of messages quoted
equally, the latest is answered.  Following the answers up gives the
message that began a conversation, and a conversation is read in the order in which
its messages were sent, each without its quotes.

Input columns: ``room``, ``message_id``, ``sent`` (any order within a room) and
``text``.  A NULL or empty text, a text without quotes, and a quote whose words
nobody in the room said before begin a conversation.  Words that several messages said
belong to the first of them if nothing else tells these apart.  Messages with equal
``sent`` are ordered by id.  Rows that repeat a room and ``message_id`` count once, with the
smallest text.  NULL rooms are a room of their own; messages without an id are
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.ranking import rank_within

MARK = r"^(?:\x20?>)++\x20?"  # possessive: a line may have any number of marks
# Words that more messages said are common; their speakers are not all joined to their quotes.
SAID_BY = 16
# A whole number of shares for up to 16 speakers, and fine enough for a billion.
WHOLE = 720720 * 10**6
MESSAGE = ["room", "message_id", "sent"]


def passages(messages: DataFrame) -> DataFrame:
    """Runs of lines of one quote level: (room, message_id, sent, place, level, passage)."""
    marks = F.expr(r"length(regexp_replace(regexp_extract(line, '^(?:\\x20?>)++', 0), '[^>]', ''))")
    lines = messages.select(*MESSAGE, F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n", -1)).alias("at", "line"))
    lines = lines.select(*MESSAGE, "at", marks.alias("level"), F.regexp_replace("line", MARK, "").alias("words"))
    # Lines are gathered per message, whose text bounds them, then cut where the level changes.
    whole = lines.groupBy(*MESSAGE).agg(F.sort_array(F.collect_list(F.struct("at", "level", "words"))).alias("lines"))
    begins = F.expr("filter(lines, (x, i) -> i = 0 OR x.level != lines[i - 1].level).at")
    runs = whole.withColumn("begins", begins).select(
        *MESSAGE, F.posexplode("begins").alias("place", "first"), "lines",
        F.expr("begins").alias("all_begins"),
    )
    run = F.expr("slice(lines, first + 1, coalesce(get(all_begins, place + 1), size(lines)) - first)")
    return runs.select(
        *MESSAGE, "place", F.expr("lines[first].level").alias("level"),
        F.array_join(run["words"], "\n").alias("passage"),
    )


def keys(found: DataFrame) -> DataFrame:
    """Hashes of passages and their lines without case and white space: (room, message_id, sent, level, key)."""
    parts = F.concat(F.array("passage"), F.split("passage", "\n", -1))
    words = found.select(*MESSAGE, "level", F.explode(F.array_distinct(parts)).alias("words"))
    plain = F.regexp_replace(F.lower("words"), r"\s+", "")
    return words.select(*MESSAGE, "level", plain.alias("words")).filter("words != ''").select(
        *MESSAGE, "level", F.xxhash64("words").alias("key")
    ).distinct()


def find_answered(found: DataFrame) -> DataFrame:
    """The message that each message with known quotes answers: (room, message_id, answers)."""
    parts, said = keys(found).checkpoint(), F.struct("sent", "message_id")
    spoken = parts.filter("level = 0").select("room", "key", said.alias("said"))
    by = spoken.groupBy("room", "key").agg(F.count("*").alias("n"))
    spoken = spoken.join(by, ["room", "key"]).checkpoint()
    quoted = parts.filter("level > 0").select("room", "message_id", "level", "key", said.alias("asked"))
    columns = ["room", "message_id", "level", "key", "said", "n"]

    few, common = spoken.filter(F.col("n") <= SAID_BY), spoken.filter(F.col("n") > SAID_BY)
    matched = quoted.join(few, ["room", "key"]).filter("said < asked").select(columns).checkpoint()
    # Messages found by rarer words also count for the common words that they said.
    pairs = matched.select("room", "message_id", "level", "said").distinct()
    besides = pairs.join(quoted, ["room", "message_id", "level"]).join(common, ["room", "key", "said"]).select(columns)
    # Of those that said the same common words, only the first can be answered for these alone.
    sets = common.groupBy("room", "said").agg(F.sort_array(F.collect_list("key")).alias("words"))
    first = sets.groupBy("room", "words").agg(F.min("said").alias("said")).select("room", "said")
    alone = quoted.join(common.join(first, ["room", "said"], "left_semi"), ["room", "key"]).filter("said < asked").select(columns)
    matched = matched.union(besides.union(alone).distinct())

    # Shares are whole numbers, so that equal sums are equal in any order.
    share = F.floor(F.lit(WHOLE) / F.col("n"))
    matches = matched.groupBy("room", "message_id", "level", "said").agg(
        F.sum(share).alias("much"), F.bit_xor(F.xxhash64("key")).alias("what")
    )
    apart = matches.groupBy("room", "message_id", "level", "much", "what").agg(F.min("said").alias("said"))
    best = F.max_by("said", F.struct(-F.col("level"), "much", "said"))
    return apart.groupBy("room", "message_id").agg(best["message_id"].alias("answers"))


def link_answers(messages: DataFrame) -> DataFrame:
    """Each message's own words and the message it answers: (room, message_id, sent, own_text, answers)."""
    rows = messages.dropna(subset=["message_id"]).withColumn("room", F.coalesce(F.col("room").cast("string"), F.lit("")))
    rows = rows.groupBy("room", "message_id").agg(F.min("sent").alias("sent"), F.min("text").alias("text"))
    found = passages(rows).checkpoint()
    answers = find_answered(found)
    own = F.filter(F.sort_array(F.collect_list(F.struct("place", "level", "passage"))), lambda p: p["level"] == 0)
    texts = found.groupBy(*MESSAGE).agg(F.trim(F.array_join(own["passage"], "\n")).alias("own_text"))
    return texts.join(answers, ["room", "message_id"], "left")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: (room, message_id, conversation, turn, answers, text).

    ``conversation`` is the id of the message that began it and ``turn`` counts
    from 1.  Pointers to the message answered are doubled in every step, so long
    chains of answers take few steps, and messages whose beginning is found rest.
    """
    linked = link_answers(messages).checkpoint()
    up = linked.select("room", "message_id", F.coalesce("answers", "message_id").alias("top"), F.isnull("answers").alias("found"))
    while True:
        above = up.select("room", F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("found").alias("ends"))
        moved = up.filter("NOT found").join(above, ["room", "top"]).select("room", "message_id", F.col("higher").alias("top"), F.col("ends").alias("found"))
        up = up.filter("found").union(moved).checkpoint()
        if up.filter("NOT found").isEmpty():
            break
    up = up.drop("found")
    placed = linked.join(up, ["room", "message_id"]).withColumns({
        "conversation": F.struct("room", "top"), "place": F.struct("sent", "message_id"),
    })
    return rank_within(placed, "conversation", "place", "turn", descending=False).select(
        "room", "message_id", F.col("top").alias("conversation"), "turn", "answers", F.col("own_text").alias("text")
    )
