"""Time expressions: validity floor, epoch arithmetic, ISO-8601 in and out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last millisecond of the year 9999.
LAST_MILLIS = 253_402_300_799_999

# Times before this instant are device placeholders (the epoch, a day in 1970, an hour before it).
TIME_FLOOR = _dt.datetime(1971, 1, 1, tzinfo=_dt.timezone.utc)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_time(t, floor: _dt.datetime = TIME_FLOOR) -> Column:
    """``t`` when it is at or after ``floor``, else null."""
    t = _c(t)
    return F.when(t >= F.lit(floor), t)


def is_timed(t, floor: _dt.datetime = TIME_FLOOR) -> Column:
    t = _c(t)
    return t.isNotNull() & (t >= F.lit(floor))


def epoch_seconds(t) -> Column:
    """Seconds since 1970 as a double, fractions kept."""
    return F.unix_micros(_c(t)) / F.lit(1e6)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds (double); null if either is null."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1e6)


def epoch_hour(t) -> Column:
    """Whole hours since 1970: ``floor(epoch seconds / 3600)``."""
    return F.floor(F.unix_micros(_c(t)) / F.lit(3_600_000_000)).cast("bigint")


def time_bucket(t, seconds: int) -> Column:
    """Epoch-aligned slot start: ``floor(epoch seconds / n) * n`` as a timestamp."""
    n = int(seconds)
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(t)) / F.lit(n * 1_000_000)) * F.lit(n))


def parse_iso_time(s) -> Column:
    """ISO-8601 text (``Z`` or an offset, optional fractions) to a timestamp; unreadable gives null.

    The text must start with a date: a bare time of day would become one of today.
    """
    text = F.trim(_c(s))
    return F.when(text.rlike(r"^\d{4}-\d"), text.try_cast("timestamp"))


def format_iso_utc(t) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` in UTC, fractions dropped (the session zone must be UTC)."""
    return F.date_format(_c(t), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_millis_text(s) -> Column:
    """Epoch milliseconds written as digits to a timestamp; null unless the text is all digits.

    A number beyond the year 9999 is no time either.
    """
    s = _c(s)
    millis = s.try_cast("bigint")
    return F.when(s.rlike(r"^[0-9]+\z") & (millis <= LAST_MILLIS), F.timestamp_millis(F.least(millis, F.lit(LAST_MILLIS))))
