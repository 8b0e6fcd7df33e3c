"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import DAY, TIME

# Accepted formats. Year 0000 is rejected because the calendar has no year 0.
DAY_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd or yyyy/MM/dd date; null if invalid."""
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), normalized.try_cast(DAY))


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp with up to six fractional digits; null if invalid."""
    return F.when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast(TIME))


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIME)


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp + seconds * F.expr("INTERVAL 1 SECOND")


def whole_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour without `date_trunc`, which converts via the session time zone."""
    return add_seconds(timestamp.cast(DAY).cast(TIME), F.hour(timestamp) * 3600)
