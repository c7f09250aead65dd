"""Time helpers on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def floor_div(ms: Column, unit: int) -> Column:
    """Integer division that rounds toward minus infinity, exact for every BIGINT."""
    below = F.when(ms % F.lit(unit) < 0, 1).otherwise(0)
    return F.call_function("div", ms.cast("bigint"), F.lit(unit)) - below


def window_index(ms: Column, length_ms: int) -> Column:
    """Epoch-aligned, half-open tumbling window number: floor(ms / length)."""
    return floor_div(ms, length_ms)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def truncate_ms(ms: Column, unit: int) -> Column:
    return floor_div(ms, unit) * F.lit(unit)


def _on_calendar(ms: Column) -> Column:
    """Whether an instant lies in the years 1 to 9999, which dates and timestamps can show."""
    return ms.between(F.lit(-62_135_596_800_000), F.lit(253_402_300_799_999))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant; null beyond the calendar's years."""
    return F.when(_on_calendar(ms), F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int")))


def utc_hour_start(ms: Column) -> Column:
    """Start of an instant's hour; null beyond the calendar's years."""
    return F.when(_on_calendar(ms), F.timestamp_millis(truncate_ms(ms, MS_PER_HOUR)))


def utc_minute_start(minute: Column) -> Column:
    """Start of a minute counted from the epoch; null beyond the calendar's years."""
    inside = minute.between(F.lit(-62_135_596_800_000 // MS_PER_MINUTE), F.lit(253_402_300_799_999 // MS_PER_MINUTE))
    return F.when(inside, F.timestamp_millis(F.when(inside, minute) * F.lit(MS_PER_MINUTE)))


def utc_hour_of_day(ms: Column) -> Column:
    return (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
