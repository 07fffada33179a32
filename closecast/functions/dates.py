"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecast.settings import TRAILING_DAYS

SECONDS_PER_DAY = 24 * 60 * 60


def local_date(timestamp: Column, time_zone: Column) -> Column:
    """Return the date of a timestamp in the given IANA time zone."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def in_trailing_window(
    date_col: Column, as_of: Column, days: int = TRAILING_DAYS
) -> Column:
    """Check whether the date is between ``as_of - days`` and ``as_of``, inclusive."""
    return date_col.between(F.date_sub(as_of, days), as_of)


def month_start(date_col: Column | str = "trade_date") -> Column:
    """Truncate the date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")
