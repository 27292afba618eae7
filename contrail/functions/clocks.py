"""Clock and timestamp expressions.

Flight clocks are ``hhmm`` text in airport-local time. They are read as minutes after
midnight and stamped on the flight date as UTC instants, with arithmetic on epoch
seconds so that the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400
_LAST_MINUTE = 23 * 60 + 59


def day_minutes(clock: Column) -> Column:
    """An ``hhmm`` clock as hours times 60 plus minutes, or null when it is not a clock; hour 24 stands for itself.

    The text is read as if left-padded with zeros to four digits; the first two are
    hours and the last two minutes. Non-digits, more than four digits, hours over 24 or minutes over 59 give null.
    The digits are split arithmetically (hours = value div 100), which is the same as
    padding and cutting the text but cheaper.
    """
    digits_only = (F.length(clock).between(1, 4)) & (F.translate(clock, "0123456789", "") == "")
    value = F.when(digits_only, clock.try_cast("int"))
    hours = F.floor(value / F.lit(100))
    minutes = value % F.lit(100)
    return F.when((minutes <= 59) & (hours <= 24), (hours * 60 + minutes).cast("int"))


def clock_minutes(clock: Column) -> Column:
    """Minutes after midnight of an ``hhmm`` clock (see :func:`day_minutes`); hour 24 stands for 23:59 of the same day."""
    minutes = day_minutes(clock)
    return F.when(minutes > _LAST_MINUTE, F.lit(_LAST_MINUTE)).otherwise(minutes)


def stamp(date: Column, minutes: Column) -> Column:
    """The UTC instant ``minutes`` after midnight of ``date``."""
    seconds = F.unix_date(date).cast("long") * _DAY_SECONDS + minutes.cast("long") * 60
    return F.timestamp_seconds(seconds)


def clock_timestamp(date: Column, clock: Column) -> Column:
    """A flight date and an ``hhmm`` clock as one UTC timestamp (null if either is bad)."""
    return stamp(date, clock_minutes(clock))


def roll_overnight(departure: Column, arrival: Column) -> Column:
    """Move an arrival one day later when it is strictly before its departure."""
    return F.when(arrival < departure, arrival + F.expr("INTERVAL 1 DAY")).otherwise(arrival)
