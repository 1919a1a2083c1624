"""Text expressions: phone masking, keyword matching, order time and amount."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoppulse import config


def mask_phone(tel: Column, keep: int = config.PHONE_KEEP_CHARS,
               mask: str = config.PHONE_MASK) -> Column:
    """First ``keep`` characters (code points) followed by a fixed mask.

    The mask width never depends on the input length, so the masked value
    leaks nothing about it; a null phone stays null.
    """
    return F.when(tel.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(tel, 1, keep), F.lit(mask)))


def keyword_terms(keyword: str | None) -> list[str]:
    """Blank-separated, lower-cased search terms of a keyword."""
    return [t.lower() for t in (keyword or "").split()]


def contains_all_terms(text: Column, keyword: str | None) -> Column:
    """True when ``text`` holds every term of ``keyword``, ignoring case.

    An empty keyword matches everything, null text included; otherwise null
    text matches nothing.  Terms are known when the plan is built, so the
    predicate is a plain conjunction of substring tests.
    """
    terms = keyword_terms(keyword)
    if not terms:
        return F.lit(True)
    lowered = F.lower(text)
    tests = [F.coalesce(F.instr(lowered, term) > 0, F.lit(False)) for term in terms]
    return reduce(lambda a, b: a & b, tests)


def create_time_valid(text: Column) -> Column:
    """Whether an order create_time is exactly 'yyyy-MM-dd HH:mm:ss' and real."""
    return (F.coalesce(text.rlike(config.CREATE_TIME_PATTERN), F.lit(False))
            & F.try_to_timestamp(text, F.lit(config.CREATE_TIME_FORMAT)).isNotNull())


def create_date(text: Column) -> Column:
    """Date written in a valid create_time, taken as written (no zone shift)."""
    return F.when(create_time_valid(text),
                  F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def create_hour(text: Column) -> Column:
    """Two-digit hour written in a valid create_time."""
    return F.when(create_time_valid(text), F.substring(text, 12, 2))


def create_ms(text: Column) -> Column:
    """A valid create_time, taken as UTC, in epoch milliseconds."""
    seconds = sum(F.substring(text, at, 2).try_cast("long") * size
                  for at, size in ((12, 3600), (15, 60), (18, 1)))
    return (F.unix_date(create_date(text)) * F.lit(86_400) + seconds) * 1000


def amount(text: Column) -> Column:
    """Money text as DECIMAL(16,2); empty, absent or unreadable gives null.

    '12.5' reads as 12.50.  Reading text as a decimal keeps cents exact, where a
    double would not.
    """
    return F.nullif(text, F.lit("")).try_cast("decimal(16,2)")
