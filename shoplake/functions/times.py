"""Calendar arithmetic on wall-clock timestamps.

`date_trunc` and `unix_timestamp` convert a `timestamp_ntz` using the session time zone, which shifts
timestamps that fall in a daylight saving time gap. These helpers are independent of the session time zone.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Truncates a timestamp to the start date of its day, week or month: `F.to_date`, `week_start` or `month_start`.
Grain = Callable[[Column | str], Column]

_EPOCH = datetime(1970, 1, 1)
_MIN_TIMESTAMP = "-9999-01-01"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def coalesce_min_timestamp(timestamp: Column) -> Column:
    """Replace nulls with a minimum sentinel timestamp so the column can be used in comparisons and joins."""
    return F.coalesce(timestamp, F.lit(_MIN_TIMESTAMP).cast("timestamp_ntz"))


def days_since(timestamp: Column, as_of: date | None = None) -> Column:
    """Return the number of calendar days from `timestamp` to `as_of`, which defaults to the current date."""
    return F.datediff(F.lit(as_of) if as_of else F.current_date(), F.to_date(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of hours since 1970-01-01 00:00."""
    return day_number(timestamp).cast("bigint") * 24 + F.hour(timestamp)


def period_number(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`. `length` is truncated to whole seconds."""
    return F.floor(
        F.floor(seconds_between(timestamp_ntz_literal(_EPOCH), timestamp))
        / int(length.total_seconds())
    )


def hour_start(timestamp: Column | str, hours: int = 1) -> Column:
    """Round `timestamp` down to a multiple of `hours` hours since midnight."""
    hour = F.hour(timestamp)
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hour - hour % hours
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the week containing `timestamp`."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return F.trunc(F.to_date(timestamp), "month")
