"""Calendar parts in UTC, independent of the session time zone.

All parts are derived from epoch seconds: dates come from
``date_from_unix_date`` (a DATE carries no zone), hours and weekdays from
integer arithmetic.  A job therefore gives the same year, month, hour and
weekday whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_seconds(ts: Column) -> Column:
    """TIMESTAMP to epoch seconds (zone independent)."""
    return F.unix_seconds(ts)


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: Column) -> Column:
    return F.year(utc_date(seconds))


def utc_month_start(seconds: Column) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_date(seconds), "month")


def utc_hour(seconds: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(seconds: Column) -> Column:
    """Day of week in UTC, Monday = 0 .. Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(seconds / SECONDS_PER_DAY) + 3, F.lit(7)).cast("int")


def is_weekend(weekday: Column) -> Column:
    """1 for Saturday and Sunday, else 0."""
    return F.when(weekday >= 5, 1).otherwise(0)


def year_bounds(year: int) -> tuple[int, int]:
    """Epoch seconds [start, end) of a UTC calendar year, for range predicates."""
    import datetime as _dt

    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
    end = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc)
    return int(start.timestamp()), int(end.timestamp())
