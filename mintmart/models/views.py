"""Spark SQL versions of the staging models, since a catalog can only persist views as SQL."""

from mintmart.functions import typed
from mintmart.functions.json_text import MARK_NUMBERS
from mintmart.functions.json_values import (
    FRAME_MARKER,
    STRICT_JSON_OPTIONS,
    build_raw_field_sql,
)
from mintmart.functions.text import format_sql_literals
from mintmart.models.staging import ENVELOPE_COLUMNS, Amount, Field, StagingModel

# SQL equivalents of the parsers in `functions.typed`; {0} is the input string column.
_TIMESTAMP_SQL = (
    "if({0} RLIKE {iso}, coalesce(try_cast({0} AS timestamp), "
    "try_cast(regexp_replace({0}, {minutes}, '$1:00') AS timestamp)), NULL)"
)
_PARSER_SQL_TEMPLATES = {
    None: "{0}",
    typed.whole_number: (
        "if({0} RLIKE {number}, CASE WHEN abs(try_cast({0} AS double)) < 0.1 THEN 0 "
        "WHEN abs(try_cast({0} AS double)) < 1e19 "
        "THEN try_cast(try_cast({0} AS decimal(38,0)) AS bigint) END, NULL)"
    ),
    typed.instant: _TIMESTAMP_SQL,
    typed.written_date: f"if({_TIMESTAMP_SQL} IS NULL, NULL, try_cast({{0}} AS date))",
}
_PATTERNS = {
    "iso": format_sql_literals(typed.ISO_8601),
    "minutes": format_sql_literals(typed.MINUTES_BEFORE_OFFSET),
    "number": format_sql_literals(typed.DECIMAL_NUMBER),
}


def staging_sql(model: StagingModel, raw_table: str) -> str:
    """Build the SQL equivalent of `model.build` over the table or view `raw_table`.

    The latest timestamp is aggregated separately so queries for ids and timestamps skip payloads.
    """
    event_type = format_sql_literals(model.event_type)
    envelope = ", ".join(ENVELOPE_COLUMNS)
    top_level_names = dict.fromkeys(
        field.path.partition(".")[0] for field in model.fields.values()
    )
    struct_fields = ", ".join(f"`{name}`: string" for name in top_level_names)
    schema = f"{FRAME_MARKER} map<string, struct<{struct_fields}>>, broken string"
    options = format_sql_literals(
        *(item for pair in STRICT_JSON_OPTIONS.items() for item in pair)
    )
    raw_exprs = ", ".join(
        f"{build_raw_field_sql(field.path, 'members', 'payload')} AS {name}"
        for name, field in model.fields.items()
    )
    typed_exprs = ", ".join(
        f"{_PARSER_SQL_TEMPLATES[field.read].format(name, **_PATTERNS)} AS {name}"
        for name, field in model.fields.items()
    )
    columns = ", ".join(
        name if isinstance(spec, Field) else f"{_amount_sql(spec)} AS {name}"
        for name, spec in model.columns.items()
    )
    return f"""
        WITH winners AS (
            SELECT event_id,
                if(bool_or(inserted_at IS NULL), NULL, max(inserted_at)) AS latest_at,
                max(struct(inserted_at IS NULL, inserted_at, payload, source)) AS latest
            FROM {raw_table} WHERE event_type = {event_type}
            GROUP BY event_id
        ), marked AS (
            SELECT event_id, latest.source, {event_type} AS event_type, latest_at AS inserted_at,
                regexp_replace(latest.payload, {format_sql_literals(*MARK_NUMBERS)}) AS payload
            FROM winners
        ), framed AS (
            SELECT *, from_json(
                concat('{{"{FRAME_MARKER}":{{"text":', payload, ',"{FRAME_MARKER}":null}}}}'),
                {format_sql_literals(schema)}, map({options})) AS frame
            FROM marked
        ), parsed AS (
            SELECT {envelope}, payload,
                if(frame.broken IS NULL
                    AND map_keys(frame.{FRAME_MARKER}) = array('text', '{FRAME_MARKER}'),
                    frame.{FRAME_MARKER}['text'], NULL) AS members
            FROM framed
        ), texts AS (SELECT {envelope}, {raw_exprs} FROM parsed),
        typed AS (SELECT {envelope}, {typed_exprs} FROM texts)
        SELECT {envelope}, {columns} FROM typed
    """


def _amount_sql(amount: Amount) -> str:
    units, scale = amount.units, amount.scale
    power = f"pow(10, abs(double({scale})))"
    return f"if({scale} >= 0 OR {units} = 0, {units} / {power}, {units} * {power})"
