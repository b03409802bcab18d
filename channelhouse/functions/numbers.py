"""Counters arrive as quoted whole-number text ("12"); they are checked as
text and cast afterwards, since a numeric JSON field would silently turn
quoted digits into NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """The bigint value of whole-number text (no sign, no spaces), else NULL."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def is_whole_number(text: Column | str) -> Column:
    """True when the text is whole-number text that fits a bigint."""
    return whole_number(text).isNotNull()
