"""String operations on JSON that is known to be valid.

Parsing and reserializing a value sorts its keys and rounds high-precision numbers. To preserve a
value exactly, these functions extract it from the raw text instead, or encode its numbers as
marked strings that pass through the parser unchanged.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRUCTURAL_CHARS = "[]{},:"

# Maximum nesting depth for the regex fast path. Deeper values use an equivalent, slower fallback.
_MAX_REGEX_DEPTH = 8

# Prefix for numbers encoded as strings. It is random so that producers cannot spoof it.
_NUMBER_MARKER = f"n{secrets.token_hex(8)}"

# (pattern, replacement) pairs to mark and unmark numbers that a parser might reformat.
MARK_NUMBERS = (
    rf'\G((?:{_STRING}|[^"\d-]++|-?\d{{1,18}}+(?![.eE\d]))*+)({_NUMBER})(?=\s*+[,\]}}])',
    f'$1"{_NUMBER_MARKER}$2"',
)
UNMARK_NUMBERS = (f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"', "$1")


def split_json_array(array: Column) -> Column:
    """Split a JSON array into the raw JSON text of each element."""
    items = F.regexp_extract_all(
        array, F.lit(rf"\G\s*+[\[,]\s*+({_build_value_pattern()})")
    )
    return F.when(array.rlike(rf"^\s*+(?:{_build_value_pattern()})"), items).otherwise(
        _split_top_level_items(array)
    )


def get_json_value_at(document: Column, index: Column) -> Column:
    """Return the raw JSON text of an object's value at zero-based `index`, in document order."""
    pattern = rf"\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+({_build_value_pattern()})"
    values = F.regexp_extract_all(document, F.lit(pattern))
    return F.coalesce(
        F.get(values, index), F.get(_split_top_level_items(document), 2 * index + 1)
    )


def mark_numbers(text: Column) -> Column:
    """Encode floats and very long integers as marked strings. Malformed JSON stays malformed."""
    return F.regexp_replace(text, *MARK_NUMBERS)


def unmark_numbers(text: Column) -> Column:
    """Restore the original number literals in a value encoded by `mark_numbers`."""
    return F.regexp_replace(text, *UNMARK_NUMBERS)


def normalize_numbers(text: Column) -> Column:
    """Normalize numbers to marked strings of sign, digits and exponent, so 1e2 equals 100."""

    def normalize_token(token: Column) -> Column:
        pattern = r"(-?)(\d+)\.?(\d*)[eE]?(.*)"
        sign, integer, fraction, power = (
            F.regexp_extract(token, pattern, n) for n in (1, 2, 3, 4)
        )
        padded = F.ltrim(F.concat(integer, fraction), F.lit("0"))
        digits = F.rtrim(padded, F.lit("0"))
        shift = F.length(padded) - F.length(digits) - F.length(fraction)
        exponent = (
            F.when(power == "", "0").otherwise(power).try_cast("decimal(37,0)") + shift
        )
        value = F.concat(sign, digits, F.lit("e"), exponent.cast("string"))
        value = F.when(digits == "", "0").otherwise(F.coalesce(value, token))
        marked = F.concat(F.lit(f'"{_NUMBER_MARKER}'), value, F.lit('"'))
        return F.when(token.rlike(r"^-?\d"), marked).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(rf'{_STRING}|{_NUMBER}|[^"\d-]++'), 0)
    return F.array_join(F.transform(tokens, normalize_token), "")


def _build_value_pattern() -> str:
    """Build a non-backtracking regex for one JSON value up to `_MAX_REGEX_DEPTH` levels deep."""
    flat = rf'{_STRING}|[^"\[\]{{}}]++'
    container = rf"[\[{{](?:{flat})*+[\]}}]"
    for _ in range(_MAX_REGEX_DEPTH - 1):
        container = rf"[\[{{](?:{flat}|{container})*+[\]}}]"
    return rf"{_STRING}|{container}|[\w.+-]++"


def _split_top_level_items(container: Column) -> Column:
    """Split an array or object of any depth on its top-level commas and colons, in linear time.

    Tokens are hex-encoded into nested arrays, so the JSON parser matches the brackets without
    reformatting any values. The delimiters left at the top level belong to the outer container.
    """

    def encode_token(token: Column) -> Column:
        prefix = F.when(token.isin("[", "{"), '["').otherwise('"')
        suffix = F.when(token.isin("]", "}"), '"]').otherwise('"')
        return F.concat(prefix, F.hex(token), suffix)

    def trim_whitespace(text: Column) -> Column:
        return F.trim(text, F.lit(" \t\r\n"))

    token_pattern = rf'[\[\]{{}},:]|(?:{_STRING}|[^"\[\]{{}},:]++)++'
    tokens = F.regexp_extract_all(trim_whitespace(container), F.lit(token_pattern), 0)
    top_level = F.from_json(
        F.array_join(F.transform(tokens, encode_token), ","), "array<string>"
    )
    delimiters = [f"{ord(char):X}" for char in _STRUCTURAL_CHARS]
    spaced = F.transform(
        top_level, lambda part: F.when(part.isin(delimiters), " ").otherwise(part)
    )
    hex_items = F.split(F.translate(F.array_join(spaced, ""), '[]",', ""), " ")
    items = F.transform(
        hex_items, lambda item: trim_whitespace(F.unhex(item).cast("string"))
    )
    return F.array_remove(items, "")
