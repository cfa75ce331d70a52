"""Timestamp parsing and calendar parts of zone-less wall-clock times."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_wall_clock(col: Column) -> Column:
    """Parse ISO-like text to ``timestamp_ntz``; a zone suffix is dropped, the wall clock kept.

    Accepts ``T`` or space separators and ``Z`` or ``+hh:mm`` suffixes;
    anything unparseable (``bad``, empty text, impossible dates) gives null.
    """
    # try_cast keeps ANSI mode from raising on junk text.
    return col.try_cast("timestamp_ntz")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def floor_to_bin(ts: Column, minutes: int = 60) -> Column:
    """Floor a ``timestamp_ntz`` to an epoch-aligned bin of ``minutes`` minutes."""
    if minutes == 60:
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    width = minutes * 60 * 1_000_000
    floored = F.floor(micros_since_epoch(ts) / F.lit(width)) * F.lit(width)
    return F.timestamp_add("MICROSECOND", floored, F.expr(_EPOCH))


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def weekday(ts: Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(ts)


def time_period(hour: Column) -> Column:
    """Named part of the day: night 0-6, morning_rush 7-10, midday 11-15, evening_rush 16-19, evening 20-23."""
    return (F.when(hour <= 6, "night").when(hour <= 10, "morning_rush").when(hour <= 15, "midday")
            .when(hour <= 19, "evening_rush").otherwise("evening"))


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi value / period``."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def season(month: Column) -> Column:
    """Meteorological season of a month number."""
    return (F.when(month.isin(12, 1, 2), "winter").when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer").when(month.isNotNull(), "autumn"))


def iso_week_and_year(ts: Column) -> tuple[Column, Column]:
    """ISO 8601 week number and week-based year of a timestamp."""
    day = F.to_date(ts)
    week = F.weekofyear(day)
    # The Thursday of the same ISO week decides the week-based year.
    thursday = F.date_add(day, F.lit(3) - F.weekday(day))
    return week, F.year(thursday)
