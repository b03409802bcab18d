"""API timestamps such as ``2022-12-31T23:59:59Z`` (optionally with six
fractional digits) stored as zone-less UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(text: Column | str) -> Column:
    """A ``timestamp_ntz`` holding the UTC wall time of the text.

    Casting straight to ``timestamp_ntz`` never consults the session time
    zone, so ``2022-12-31T23:30:00Z`` stays in 2022 whatever the session says.
    Unparseable text gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The ``timestamp_ntz`` start of the hour of a zone-less timestamp.

    Built from the wall-clock fields, because ``date_trunc`` goes through the
    session time zone and, in a half-hour zone, lands on half hours.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """The first day of the month of a zone-less timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))


def elapsed_micros(start: str, end: str) -> Column:
    """Microseconds between two zone-less timestamps, whatever the session's zone."""
    seconds = f"CAST(CAST(({end}) - ({start}) AS INTERVAL SECOND) AS DECIMAL(20, 6))"
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")
