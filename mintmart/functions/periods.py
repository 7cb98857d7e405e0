"""Calendar periods and elapsed time. Days, weeks and months are UTC; weeks start on Monday."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from `start` to `end`, e.g. 1 for 00:59 to 01:01."""
    return F.timestamp_diff(
        "HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end)
    )


def utc(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to an aware datetime; `collect` would return local time."""
    return _EPOCH + timedelta(microseconds=micros)
