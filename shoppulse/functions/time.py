"""UTC day and hour of epoch-millisecond times.

The day and hour are computed arithmetically from the epoch value, so they do
not depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value (null stays null)."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(DAY_MS)).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of an epoch-millisecond value as two digits '00' to '23'."""
    hour = F.floor(F.pmod(_col(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS))
    return F.lpad(hour.cast("string"), 2, "0")


def ms_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def day_start_ms(day: str | dt.date) -> int:
    """Epoch milliseconds of 00:00 UTC on a day."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def day_range_ms(day: str | dt.date, before_ms: int = 0) -> tuple[int, int]:
    """[start, end) epoch milliseconds of a UTC day, widened back by ``before_ms``."""
    start = day_start_ms(day)
    return start - before_ms, start + DAY_MS


def previous_day(day: str | dt.date) -> str:
    """The calendar day before ``day`` as ISO text (2024-03-01 gives 2024-02-29)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - dt.timedelta(days=1)).isoformat()


def checked_day(day: str | dt.date) -> str:
    """``day`` as ISO text; raises ``ValueError`` when it is not a calendar date."""
    if isinstance(day, dt.date):
        return day.isoformat()
    return dt.date.fromisoformat(day).isoformat()
