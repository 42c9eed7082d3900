"""Date arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SUNDAY, SATURDAY = 1, 7


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def date_in(days: Iterable[date], column: str = "feed_date") -> Column:
    """Check whether a date column is in ``days``, using a predicate that allows partition and row group pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, for month differences and ranges."""
    return year(day) * 12 + month(day) - 1


def is_weekend(day: Column | str) -> Column:
    return dayofweek(day).isin(SUNDAY, SATURDAY)


def date_range(
    start_date: Column | str, end_date: Column | str, step: int = 1
) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date), lit(step))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
