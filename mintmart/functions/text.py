"""String and binary helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Leading or trailing Unicode whitespace, including the four ASCII separator control characters.
_TRIM_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def sanitize_path_segment(value: Column) -> Column:
    """Trim a value and replace slashes and spaces with '_' for use as a path segment."""
    cleaned = F.translate(F.regexp_replace(value, _TRIM_PATTERN, ""), "/ ", "__")
    return F.coalesce(non_empty(cleaned), F.lit(UNKNOWN))


def parent_directory(key: Column) -> Column:
    """Return an object key's prefix before the last slash, or an empty string if it has none."""
    return F.left(key, F.length(key) - F.length(F.substring_index(key, "/", -1)) - 1)


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def last_index(array: Column, value: str) -> Column:
    """Return the last zero-based index of `value`, or the array's length if it is not found."""
    return (F.size(array) - F.array_position(F.reverse(array), value)).cast("int")


def truncate_text(text: Column, limit: int) -> Column:
    """Truncate text to `limit` characters, appending '...' if it was longer."""
    truncated = F.concat(F.left(text, F.lit(limit)), F.lit("..."))
    return F.when(F.length(text) > limit, truncated).otherwise(text)


def encode_base64(data: Column) -> Column:
    """Encode bytes as padded, single-line base64. Spark's built-in wraps at 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def decode_base64(text: Column) -> Column:
    """Decode well-formed, correctly padded base64, returning null for any other input."""
    is_valid = (F.length(text) % 4 == 0) & text.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z")
    return F.when(is_valid, F.unbase64(text))


def format_sql_literals(*values: str) -> str:
    """Format the values as comma-separated Spark SQL string literals."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in values)
    return ", ".join(f"'{text}'" for text in escaped)
