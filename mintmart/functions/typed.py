"""Parse payload strings into typed values. Invalid input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
ISO_8601 = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
MINUTES_BEFORE_OFFSET = r"^(.{11}\d\d:\d\d)(?=[Z+-])"

EXACT_AMOUNT_TYPE = "decimal(38,9)"
_MAX_EXACT_SCALE = 9


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero; null if invalid or too big."""
    # Spark assumes that a decimal of up to 20 digits always fits a bigint and would optimize away
    # later null checks, so the decimal is deliberately wider than necessary.
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    # Check the magnitude as a double: a decimal cast would expand all the zeros of a huge exponent.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(DECIMAL_NUMBER),
        F.when(magnitude < 0.1, 0).when(magnitude < 1e19, rounded),
    )


def try_sum_integers(column: Column | str) -> Column:
    """Sum integers, returning null instead of failing on 64-bit overflow."""
    column = F.col(column) if isinstance(column, str) else column
    return F.sum(column.cast("decimal(19,0)")).try_cast("bigint")


def instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset."""
    with_seconds = F.regexp_replace(text, MINUTES_BEFORE_OFFSET, "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(ISO_8601), parsed)


def written_date(text: Column) -> Column:
    """Extract the date from an ISO 8601 date or timestamp, without time zone conversion."""
    return F.when(instant(text).isNotNull(), text.try_cast("date"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with microsecond precision."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def scaled_decimal(units: Column, scale: Column) -> Column:
    """Return units * 10^-scale as the nearest double.

    Uses division because powers of ten are exact as doubles and their reciprocals are not: 1999 at
    scale 2 is 19.99, and a rate of 1 is exactly 1 at any scale.
    """
    factor = F.pow(F.lit(10.0), F.abs(scale.cast("double")))
    return F.when((scale >= 0) | (units == 0), units / factor).otherwise(units * factor)


def exact_scaled_decimal(units: Column, scale: Column) -> Column:
    """Return units * 10^-scale without rounding, or null if it does not fit `EXACT_AMOUNT_TYPE`.

    Casts from scientific notation, because Spark loses precision when multiplying wide decimals.
    """
    scientific = F.concat(units.cast("string"), F.lit("E-"), scale.cast("string"))
    return F.when(
        scale.between(0, _MAX_EXACT_SCALE), scientific.try_cast(EXACT_AMOUNT_TYPE)
    )
