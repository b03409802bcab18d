"""Column-level functions: each takes and returns a Spark Column, built from
Spark's own expressions so it stays inside whole-stage code generation."""

from channelhouse.functions.durations import duration_seconds
from channelhouse.functions.numbers import is_whole_number, whole_number
from channelhouse.functions.text import clean_text, words
from channelhouse.functions.timestamps import utc_timestamp

__all__ = [
    "clean_text",
    "duration_seconds",
    "is_whole_number",
    "utc_timestamp",
    "whole_number",
    "words",
]
