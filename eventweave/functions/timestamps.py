"""Timestamp text parsing, day windows and the one-day filter.

All timestamps are ``TIMESTAMP_NTZ`` (no zone, microsecond precision); nothing
is shifted by the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

# Accepted timestamp text: date, a space or 'T', time, optional fraction of 1 to
# 6 digits, and nothing else (no zone suffix, no surrounding spaces).
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_DAY_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_timestamp_text(text: Column) -> Column:
    """Text to ``TIMESTAMP_NTZ``; NULL when the text is NULL or not a valid timestamp.

    The form is checked first, then the value must name a real calendar date and
    time (``try_cast`` rejects 02-30, hour 24, second 60).
    """
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(text: Column) -> Column:
    """True when the text is a valid timestamp; NULL text gives NULL."""
    return F.when(text.isNotNull(), parse_timestamp_text(text).isNotNull())


def timestamp_to_date(ts: Column) -> Column:
    """Calendar day of a zone-less timestamp (midnight belongs to its own day)."""
    return ts.cast("date")


def day_window(day: str) -> tuple[datetime, datetime]:
    """Parse a 'YYYY-MM-DD' day into its midnight and the next midnight.

    A malformed day raises ``ValueError`` before any job is planned.
    """
    if not isinstance(day, str) or not _DAY_PATTERN.fullmatch(day):
        raise ValueError(f"day must be 'YYYY-MM-DD', got {day!r}")
    start = datetime.strptime(day, "%Y-%m-%d")
    return start, start + timedelta(days=1)


def ntz_literal(value: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_filter(df: DataFrame, key: str, day: str | None, inclusive_end: bool = True) -> DataFrame:
    """Keep rows whose ``key`` lies in the day's window.

    The window is closed by default, ``[day 00:00, day+1 00:00]``, so a row at
    exactly the next midnight belongs to two days; ``inclusive_end=False`` makes
    it half-open. Without a key or a day the frame is returned unchanged. The
    range is a plain comparison, so it reaches the Parquet scan as a pushed filter.
    """
    if key is None or day is None:
        return df
    start, end = day_window(day)
    upper = F.col(key) <= ntz_literal(end) if inclusive_end else F.col(key) < ntz_literal(end)
    return df.where((F.col(key) >= ntz_literal(start)) & upper)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Built from the calendar fields, so no session time zone (and no daylight
    saving gap) is involved; usable as an orderable or subtractable number.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * F.lit(86_400_000_000)
            + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def week_start(day: Column) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
