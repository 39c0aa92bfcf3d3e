"""Time expressions for UTC hours, days and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: date, 'T' or space, time, optional fraction, optional zone.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?\z"
)


def iso_to_timestamp(text: Column) -> Column:
    """ISO date-time text to a timestamp; no zone means UTC (session zone)."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text))


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def month_key(ts: Column) -> Column:
    """year * 100 + month, the monthly partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
