"""Strict JSON parsing with Spark's built-in parser. Malformed input yields null, never an error."""

import secrets
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_text import UNMARK_NUMBERS, unmark_numbers, mark_numbers
from mintmart.functions.text import encode_base64, format_sql_literals

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A random key, so that input text cannot spoof the end of the frame that wraps it.
FRAME_MARKER = f"m{secrets.token_hex(8)}"

# Falsy JSON values that producers use to represent a missing value.
_FALSY_PATTERN = r'^(null|false|-?0(\.0+)?([eE].*)?|""|\[\]|\{\})\z'

# Matches a line starting with a float, array, object or infinity as serialized by the parser.
_MAYBE_REFORMATTED_PATTERN = r'\n(-?\d+\.|[\[{]|"?-?Infinity)'

# Maps Spark's variant type names to JSON types. All other variant types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def with_parsed_json(
    df: DataFrame, name: str, text: Column, as_type: str = "variant"
) -> DataFrame:
    """Add `text` parsed as `as_type`, or null for invalid JSON, JSON null or a type mismatch.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed
    as the first entry of a map and accepted only if the second and last key is `FRAME_MARKER`.
    """
    prefix = f'{{"{FRAME_MARKER}":{{"text":'
    suffix = f',"{FRAME_MARKER}":null}}}}'
    framed = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = f"{FRAME_MARKER} map<string, {as_type}>, broken string"
    entries = F.col(f"_frame.{FRAME_MARKER}")
    is_single_value = (F.size(entries) == 2) & (
        F.get(F.map_keys(entries), 1) == FRAME_MARKER
    )
    value = F.when(
        F.col("_frame.broken").isNull() & is_single_value, F.map_values(entries)[0]
    )
    if as_type == "variant":
        value = F.when(~F.is_variant_null(value), value)
    parsed_df = with_column_once(
        df, "_frame", F.from_json(framed, schema, STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(name, value).drop("_frame")


def with_json_fields(
    df: DataFrame, name: str, text: Column, paths: Iterable[str]
) -> DataFrame:
    """Add a struct with one field per dotted path, or null if `text` is not a JSON object.

    Strings are returned as is and other values as JSON text, preserving number formatting.
    Documents are parsed with a schema containing only these paths. The few that don't match it, or
    whose floats the parser may have reformatted, are parsed again with their numbers marked.
    """
    paths = list(dict.fromkeys(paths))
    top_level_keys = [path.partition(".")[0] for path in paths]
    fast_path_sql = ", ".join(f"_fitting.{path} AS `{path}`" for path in paths)
    field_refs = ", ".join(f"_fitting.{path}" for path in paths)
    maybe_reformatted = F.expr(f"concat_ws('\\n', '', {field_refs})").rlike(
        _MAYBE_REFORMATTED_PATTERN
    )
    needs_reparse = F.expr("_fitting IS NULL") | maybe_reformatted
    fallback_sql = ", ".join(
        f"{build_raw_field_sql(p, '_members', '_marked')} AS `{p}`" for p in paths
    )

    df = with_parsed_json(df, "_fitting", text, _build_struct_type(paths))
    df = with_column_once(df, "_marked", F.when(needs_reparse, mark_numbers(text)))
    df = with_parsed_json(
        df, "_members", F.col("_marked"), _build_struct_type(top_level_keys)
    )
    fields = F.expr(
        f"CASE WHEN _members IS NOT NULL THEN struct({fallback_sql}) "
        f"WHEN _fitting IS NOT NULL THEN struct({fast_path_sql}) END"
    )
    return with_column_once(df, name, fields).drop("_fitting", "_marked", "_members")


def build_raw_field_sql(path: str, members_col: str, marked_col: str) -> str:
    """Build SQL to extract a field's raw text from an object's top-level members or marked JSON."""
    nested_sql = f"try_variant_get(try_parse_json({marked_col}), '$.{path}', 'string')"
    field_sql = nested_sql if "." in path else f"{members_col}.`{path}`"
    return f"regexp_replace({field_sql}, {format_sql_literals(*UNMARK_NUMBERS)})"


def truthy_text_or_null(value: Column) -> Column:
    """Convert a variant with marked numbers to text, or null if it is null, false, 0 or empty."""
    is_falsy = unmark_numbers(F.to_json(value)).rlike(_FALSY_PATTERN)
    return F.when(~is_falsy, unmark_numbers(value.try_cast("string")))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_name = F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
    return F.when(value.isNotNull(), type_name)


def is_json_null(text: Column) -> Column:
    """Check for JSON `null`, which `with_parsed_json` doesn't distinguish from malformed input."""
    return F.trim(text, F.lit(" \t\r\n")) == "null"


def wrap_base64(body: Column) -> Column:
    """Base64-encode a non-JSON body and wrap it in a JSON object."""
    return F.concat(
        F.lit('{"_encoding":"base64","data":"'), encode_base64(body), F.lit('"}')
    )


def _build_struct_type(paths: Iterable[str]) -> str:
    """Build a DDL type from paths, e.g. 'price.units' -> struct<price: struct<units: string>>."""
    subpaths = defaultdict(list)
    for path in paths:
        name, *rest = path.split(".", 1)
        subpaths[name] += rest
    fields = (
        f"`{name}`: {_build_struct_type(rest) if rest else 'string'}"
        for name, rest in subpaths.items()
    )
    return f"struct<{', '.join(fields)}>"
