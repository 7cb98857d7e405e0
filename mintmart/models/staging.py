"""Silver staging models: deduplicate events by type and parse payloads into typed columns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.functions.json_values import with_json_fields
from mintmart.functions.typed import instant, scaled_decimal, whole_number, written_date
from mintmart.operators.latest import RecencyOrder, latest_per_key

ENVELOPE_COLUMNS = ("event_id", "source", "event_type", "inserted_at")

# Unique key of an event. event_id comes first because that makes sorting by the key much faster.
EVENT_KEY = ("event_id", "event_type")

# Delivery is at-least-once and duplicates may differ, so this ordering decides which one to keep.
DEDUP_ORDER = RecencyOrder("inserted_at", ("payload", "source"))


@dataclass(frozen=True)
class Field:
    """A payload field, kept as a string or parsed by `read`, which returns null on failure."""

    path: str
    read: Callable[[Column], Column] | None = None

    def value(self, fields: Column) -> Column:
        """Extract the typed value from the struct produced by `with_json_fields`."""
        raw_value = fields[self.path]
        return self.read(raw_value) if self.read else raw_value


@dataclass(frozen=True)
class Amount:
    """A column derived from the units and scale columns of a scaled decimal."""

    units: str
    scale: str

    def value(self) -> Column:
        """Compute the amount from the typed units and scale columns."""
        return scaled_decimal(F.col(self.units), F.col(self.scale))


@dataclass(frozen=True)
class StagingModel:
    """Definition of the typed staging table for one event type.

    `business_key` identifies the entity; a correction is a new event with the same key.
    """

    name: str
    event_type: str
    business_key: str
    columns: Mapping[str, Field | Amount] = field(hash=False)

    @property
    def fields(self) -> dict[str, Field]:
        """The columns extracted directly from the payload."""
        return {
            name: spec for name, spec in self.columns.items() if isinstance(spec, Field)
        }

    def events(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that exactly match this model's event type."""
        return raw_df.filter(F.col("event_type") == self.event_type).select(
            *ENVELOPE_COLUMNS, "payload"
        )

    def latest(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest raw row per event_id. Null ids count as duplicates of each other."""
        events_df = self.events(raw_df).drop("event_type")
        latest_df = latest_per_key(events_df, ["event_id"], DEDUP_ORDER)
        return latest_df.withColumn("event_type", F.lit(self.event_type))

    def typed(
        self, events_df: DataFrame, keep_columns: Sequence[str] = ENVELOPE_COLUMNS
    ) -> DataFrame:
        """Select `keep_columns` followed by the typed payload columns. No rows are dropped."""
        paths = [spec.path for spec in self.fields.values()]
        parsed_df = with_json_fields(events_df, "_fields", F.col("payload"), paths)
        values = [
            spec.value(F.col("_fields")).alias(name)
            for name, spec in self.fields.items()
        ]
        columns = [
            name if isinstance(spec, Field) else spec.value().alias(name)
            for name, spec in self.columns.items()
        ]
        return parsed_df.select(*keep_columns, *values).select(*keep_columns, *columns)

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Build the staging model, deduplicating first to avoid parsing discarded payloads."""
        return self.typed(self.latest(raw_df))


ORDERS = StagingModel(
    name="stg_order_created",
    event_type="OrderCreated",
    business_key="order_id",
    columns={
        "order_id": Field("order_id"),
        "order_ts": Field("order_ts", instant),
        "customer_id": Field("customer_id"),
        "sku": Field("sku"),
        "quantity": Field("quantity", whole_number),
        "price_units": Field("price.units", whole_number),
        "price_scale": Field("price.scale", whole_number),
        "price_amount": Amount("price_units", "price_scale"),
        "status": Field("status"),
    },
)

CATALOG = StagingModel(
    name="stg_card_catalog_entry_inserted",
    event_type="CardCatalogEntryInserted",
    business_key="sku",
    columns={
        "sku": Field("sku"),
        "card_name": Field("card_name"),
        "sport": Field("sport"),
        "player_name": Field("player_name"),
        "team_name": Field("team_name"),
        "parallel": Field("parallel"),
        "print_run": Field("print_run", whole_number),
    },
)

BATCHES = StagingModel(
    name="stg_manufacturing_batch",
    event_type="ManufacturingBatch",
    business_key="batch_id",
    columns={
        "batch_id": Field("batch_id"),
        "sku": Field("sku"),
        "production_date": Field("production_date", written_date),
        "quantity_produced": Field("quantity_produced", whole_number),
        "defect_rate_units": Field("defect_rate_estimate.units", whole_number),
        "defect_rate_scale": Field("defect_rate_estimate.scale", whole_number),
        "defect_rate_estimate": Amount("defect_rate_units", "defect_rate_scale"),
    },
)

STAGING_MODELS = {model.name: model for model in (ORDERS, CATALOG, BATCHES)}


def latest_events(raw_df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest row per (event_id, event_type). An id used by two types is kept in both."""
    events_df = raw_df.select(
        "event_type", "event_id", "source", "payload", "inserted_at"
    )
    return latest_per_key(events_df, EVENT_KEY, DEDUP_ORDER, count_as)
