"""Date parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An ISO date, optionally followed by 'T' and a clock time.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def exact_iso_date(text: Column) -> Column:
    """Exactly ``YYYY-MM-DD`` as a date; anything else, or an impossible date, is null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def iso_date(text: Column) -> Column:
    """``YYYY-MM-DD``, optionally followed by 'T' and a time, as a date; else null."""
    return F.when(text.rlike(ISO_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def iso_local_timestamp(text: Column) -> Column:
    """An ISO local date-time (no zone) read as a UTC timestamp; null when invalid."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))


def weekday_from_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6, as request forms store it."""
    return F.weekday(date)


def weekday_from_monday1(date: Column) -> Column:
    """Day of week with Monday = 1 and Sunday = 7, as the flight records and the model use."""
    return F.weekday(date) + 1


def day_range(day: str) -> tuple[Column, Column]:
    """The half-open range ``[day 00:00, day+1 00:00)`` in UTC."""
    start = F.to_timestamp(F.lit(day), "yyyy-MM-dd")
    return start, start + F.expr("INTERVAL 1 DAY")


def in_day(ts: Column, day: str) -> Column:
    start, end = day_range(day)
    return (ts >= start) & (ts < end)
