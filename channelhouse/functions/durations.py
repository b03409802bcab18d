"""ISO-8601 video durations reduced to seconds.

The rule is the one the warehouse has always stored: match from the start of
the text (no end anchor) ``P``, optional ``<n>Y``, ``<n>M``, ``<n>D``, a
required ``T``, then optional ``<n>H``, ``<n>M``, ``<n>S`` in that order.
Seconds are ``3600*H + 60*M + S`` with absent parts 0.  Years, months and days
are discarded, so a video of a day or more is undercounted (``P1DT2H`` is
7200), ``P0D`` has no ``T`` and gives NULL, and ``PT1.5S`` only matches the
prefix ``PT`` and gives 0.  NULL or non-matching text gives NULL, and so does a
duration whose seconds do not fit a 64-bit whole number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The duration pattern, anchored at the start only; groups 1-3 are H, M and S.
DURATION_PATTERN = r"^P(?:\d+Y)?(?:\d+M)?(?:\d+D)?T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def _part(text: Column, group: int) -> Column:
    # regexp_extract gives '' for an absent group; a number too large for a
    # whole number becomes NULL (a plain cast raises under ANSI mode).
    digits = F.regexp_extract(text, DURATION_PATTERN, group)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def duration_seconds(text: Column | str) -> Column:
    """Seconds of an ISO-8601 duration text, or NULL where the pattern fails."""
    text = F.col(text) if isinstance(text, str) else text
    hours, minutes = F.try_multiply(_part(text, 1), F.lit(3600)), F.try_multiply(_part(text, 2), F.lit(60))
    seconds = F.try_add(F.try_add(hours, minutes), _part(text, 3))
    return F.when(text.rlike(DURATION_PATTERN), seconds).cast("bigint")
