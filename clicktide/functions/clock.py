"""Clock arithmetic and UTC labels as integer expressions.

Labels are computed from epoch milliseconds with integer arithmetic, so they are UTC whatever
the session time zone is, stay inside whole-stage codegen, and keep wide shuffles narrow:
grouping on an ``int`` day and formatting it afterwards is cheaper than grouping on text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column (BIGINT)."""
    return F.unix_millis(ts)


def floor_to(ms: Column, step_ms: int) -> Column:
    """Start of the ``step_ms`` bucket holding ``ms`` (epoch-aligned, works for negatives)."""
    return ms - F.pmod(ms, F.lit(step_ms))


def floor_div(ms: Column, step_ms: int) -> Column:
    """floor(ms / step_ms) as BIGINT, exact for every millisecond instant Spark can hold."""
    return ((ms - F.pmod(ms, F.lit(step_ms))) / F.lit(step_ms)).cast("long")


def unix_day(ms: Column) -> Column:
    """Days since 1970-01-01 (INT) of the UTC date of ``ms``."""
    return floor_div(ms, DAY_MS).cast("int")


def day_of(ms: Column) -> Column:
    """UTC calendar date (DATE) of epoch milliseconds."""
    return F.date_from_unix_date(unix_day(ms))


def day_label(ms: Column) -> Column:
    """UTC date of ``ms`` as 'yyyy-MM-dd'."""
    return day_of(ms).cast("string")


def date_label(day: Column) -> Column:
    """A DATE rendered as 'yyyy-MM-dd'."""
    return day.cast("string")


def hour_of_day(ms: Column) -> Column:
    """UTC hour of day, 0 to 23 (INT)."""
    return (F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def minute_label(ms: Column, hour24: bool = False) -> Column:
    """UTC clock minute of ``ms``: 'hh:mm' on the 12-hour clock (01 to 12, no AM/PM) by
    default, 'HH:mm' (00 to 23) with ``hour24``.

    The 12-hour form folds 13:05 and 01:05 into one label; it is the label the hourly trend
    has always shown, so it stays the default.
    """
    minute_of_day = (F.pmod(ms, F.lit(DAY_MS)) / F.lit(MINUTE_MS)).cast("int")
    hour = (minute_of_day / F.lit(60)).cast("int")
    minute = F.pmod(minute_of_day, F.lit(60))
    shown_hour = hour if hour24 else F.pmod(hour + F.lit(11), F.lit(12)) + F.lit(1)
    return F.concat(_two_digits(shown_hour), F.lit(":"), _two_digits(minute))
