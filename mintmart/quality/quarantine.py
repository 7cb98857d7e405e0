"""Quarantine events that the models can't parse, and track their corrections."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_values import with_json_fields
from mintmart.models.staging import STAGING_MODELS, StagingModel, latest_events
from mintmart.operators.as_of import as_of_join
from mintmart.operators.lookup import KeyFilter
from mintmart.session import checkpointed, in_parallel
from mintmart.sources.warehouse import Warehouse

VALID_EVENTS = "valid_events"
QUARANTINED_EVENTS = "quarantined_events"

_MODELS = {model.event_type: model for model in STAGING_MODELS.values()}


def classify_events(raw: DataFrame) -> DataFrame:
    """Validate events of the modelled types, adding `reason`, `bad_field` and `business_key`.

    `reason` is null for a valid event, otherwise the first match among 'no_event_id',
    'no_inserted_at', 'not_object', 'undecoded' and 'bad_value'. A bad value is a field that is
    present but can't be parsed as its type; missing fields are left to the data tests.
    """
    paths = [spec.path for model in _MODELS.values() for spec in model.fields.values()]
    fields = F.col("_fields")
    bad_field = F.col("_bad_field")
    events = with_json_fields(
        _filter_modelled_events(raw), "_fields", F.col("payload"), [*paths, "_encoding"]
    )
    events = with_column_once(
        events,
        "_bad_field",
        _case_by_event_type(lambda m: _first_unparseable_field(m, fields)),
    )
    reason = (
        F.when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("inserted_at").isNull(), "no_inserted_at")
        .when(fields.isNull(), "not_object")
        .when(fields["_encoding"] == "base64", "undecoded")
        .when(bad_field.isNotNull(), "bad_value")
    )
    return events.select(
        *raw.columns,
        reason.alias("reason"),
        F.when(reason == "bad_value", bad_field).alias("bad_field"),
        _case_by_event_type(lambda model: fields[model.business_key]).alias(
            "business_key"
        ),
    )


def split_events(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid and quarantined events to separate tables and return the quarantined events.

    Classification parses every payload, so it is checkpointed and reused for both tables.
    """
    events = checkpointed(classify_events(raw).drop("business_key"))
    is_valid = F.col("reason").isNull()
    tables = {
        VALID_EVENTS: events.filter(is_valid).select(*raw.columns),
        QUARANTINED_EVENTS: events.filter(~is_valid).hint("rebalance"),
    }
    with warehouse.update() as update:
        in_parallel(
            warehouse.spark, lambda name: update.replace(name, tables[name]), tables
        )
        return update.read(QUARANTINED_EVENTS)


def corrections(raw: DataFrame) -> DataFrame:
    """Match each 'bad_value' event to the next valid event of its type and business key, if any."""
    join_keys = ["event_type", "business_key"]
    reason = F.col("reason")
    events = classify_events(latest_events(_filter_modelled_events(raw)))
    events = checkpointed(events.select(*join_keys, "event_id", "inserted_at", reason))
    invalid_df = events.filter(reason == "bad_value").drop("reason")
    valid_df = KeyFilter(invalid_df, join_keys).narrow(
        events.filter(reason.isNull()).drop("reason")
    )
    return as_of_join(
        invalid_df, valid_df, join_keys, "inserted_at", "inserted_at"
    ).select(
        "event_type",
        "event_id",
        "inserted_at",
        "business_key",
        F.col("following.event_id").alias("corrected_by"),
        F.col("following.inserted_at").alias("corrected_at"),
    )


def _filter_modelled_events(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("event_type").isin(*_MODELS))


def _case_by_event_type(build_expr: Callable[[StagingModel], Column]) -> Column:
    """Return a column that evaluates `build_expr(model)` for the model of each row's event type."""
    event_type = F.col("event_type")
    return F.coalesce(
        *(F.when(event_type == name, build_expr(m)) for name, m in _MODELS.items())
    )


def _first_unparseable_field(model: StagingModel, fields: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                fields[spec.path].isNotNull() & spec.value(fields).isNull(), spec.path
            )
            for spec in model.fields.values()
            if spec.read
        )
    )
