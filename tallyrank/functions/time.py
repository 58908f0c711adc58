"""Event-time column expressions.

All conversions are epoch arithmetic, so results do not depend on the session
time zone.  Windows are ``[start, end)`` and aligned to the epoch, which makes
7-day windows start on Thursday 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: The largest number of seconds, before or after 1970, that a timestamp of 64-bit microseconds holds.
MAX_SECONDS = 9_223_372_036_854


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(duration: str) -> int:
    """'30 minutes' -> 1800."""
    number, unit = duration.split()
    return int(number) * _UNIT_SECONDS[unit.rstrip("s")]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_time(seconds: Column | str) -> Column:
    """Epoch seconds in a long -> timestamp; NULL for a time that no timestamp can hold."""
    held = col_of(seconds).between(F.lit(-MAX_SECONDS), F.lit(MAX_SECONDS))
    return F.when(held, F.timestamp_seconds(col_of(seconds)))


def millis_to_time(millis: Column | str) -> Column:
    """Epoch milliseconds in a long -> timestamp."""
    return F.timestamp_millis(col_of(millis))


def time_to_millis(ts: Column | str) -> Column:
    """Timestamp -> epoch milliseconds, rounded down."""
    return F.unix_millis(col_of(ts))


def utc_day(millis: Column | str) -> Column:
    """Epoch milliseconds -> UTC calendar day as 'YYYY-MM-DD'."""
    days = F.floor(col_of(millis) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def event_window(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """The time window(s) of an event: ``struct<start, end>``.

    With a slide shorter than the size each event falls into size/slide
    windows; Spark expands them in one pass.  The same expression works on a
    watermarked stream, where the window keeps the event-time watermark.
    """
    if slide is None or slide == size:
        return F.window(col_of(ts), size)
    return F.window(col_of(ts), size, slide)


def window_start_ms(window: Column | str = "window") -> Column:
    return time_to_millis(col_of(window).getField("start"))


def window_end_ms(window: Column | str = "window") -> Column:
    return time_to_millis(col_of(window).getField("end"))
