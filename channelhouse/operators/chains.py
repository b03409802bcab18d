"""Positions of playlist pages along their ``nextPageToken`` chain.

Walking a chain page by page costs one round per page.  Instead, pointer
doubling: ``jump_k`` maps a page to the page 2^k steps ahead, and the set of
placed pages grows by all pages 2^k steps after an already placed one.  A
chain of n pages is placed in about log2(n) rounds of joins, whatever the
number of playlists.  A page keeps its first (smallest) position, so a
cycle stops at the first repeated token; pages the first page cannot reach
get no position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["request_id", "page_token"]


def chain_positions(pages: DataFrame) -> DataFrame:
    """``pages(request_id, page_token, next_token)`` -> ``(playlist_id, page_token, position)``."""
    pages = pages.select("request_id", "page_token", "next_token").checkpoint()
    targets = pages.select("request_id", F.col("page_token").alias("to"))
    # one step: (request_id, from, to) where the named page exists
    jump = (
        pages.filter(F.col("next_token").isNotNull())
        .select("request_id", F.col("page_token").alias("frm"), F.col("next_token").alias("to"))
        .join(targets, ["request_id", "to"], "left_semi")
        .checkpoint()
    )
    placed = pages.filter(F.col("page_token").isNull()).select(
        "request_id", "page_token", F.lit(0).cast("long").alias("pos")
    ).checkpoint()
    step, count = 1, placed.count()
    while True:
        ahead = placed.alias("p").join(
            jump.alias("j"),
            (F.col("p.request_id") == F.col("j.request_id")) & F.col("p.page_token").eqNullSafe(F.col("j.frm")),
        ).select(F.col("p.request_id").alias("request_id"), F.col("j.to").alias("page_token"),
                 (F.col("p.pos") + F.lit(step)).alias("pos"))
        placed = placed.unionByName(ahead).groupBy(*KEY).agg(F.min("pos").alias("pos")).checkpoint()
        grown, count = placed.count() != count, placed.count()
        # pages 2*step ahead: compose the jump table with itself
        jump = jump.alias("a").join(
            jump.alias("b"),
            (F.col("a.request_id") == F.col("b.request_id")) & (F.col("a.to") == F.col("b.frm")),
        ).select(F.col("a.request_id").alias("request_id"), F.col("a.frm").alias("frm"),
                 F.col("b.to").alias("to")).checkpoint()
        step *= 2
        # nothing new at the last distance: the chain ended or every page repeats;
        # no jump left: no chain is as long as the next distance
        if not grown or jump.limit(1).count() == 0:
            break
    # the first page's token is NULL, so the join is NULL-safe
    joined = pages.alias("g").join(
        placed.alias("p"),
        (F.col("g.request_id") == F.col("p.request_id")) & F.col("g.page_token").eqNullSafe(F.col("p.page_token")),
        "left",
    )
    return joined.select(
        F.col("g.request_id").alias("playlist_id"), F.col("g.page_token").alias("page_token"),
        F.col("p.pos").cast("int").alias("position"),
    )


def _chain_sql() -> str:
    from channelhouse.operators.extract import _PAGES_CTE
    return f"""WITH RECURSIVE {_PAGES_CTE}, walk(request_id, page_token, next_token, pos, seen) AS (
  SELECT request_id, page_token, next_token, 0, CAST([] AS VARCHAR[]) FROM pg WHERE page_token IS NULL
  UNION ALL
  SELECT p.request_id, p.page_token, p.next_token, w.pos + 1, list_append(w.seen, p.page_token)
  FROM walk w JOIN pg p ON p.request_id = w.request_id AND p.page_token = w.next_token
  WHERE NOT list_contains(w.seen, p.page_token)
)
SELECT g.request_id AS playlist_id, g.page_token, CAST(min(w.pos) AS INTEGER) AS position
FROM pg g LEFT JOIN walk w ON w.request_id = g.request_id AND w.page_token IS NOT DISTINCT FROM g.page_token
GROUP BY g.request_id, g.page_token
"""


# Positions by walking each chain page by page, in SQL over playlist_item_pages.
PAGE_CHAIN_POSITIONS_SQL = _chain_sql()
