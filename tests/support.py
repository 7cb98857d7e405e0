"""Test data builders and assertion helpers."""

import base64
import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from mintmart.session import create_literal_df
from mintmart.sources.tables import SCHEMAS


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(event_id, event_type, inserted_at, payload, source="shop-web") -> tuple:
    """Build a raw_events row. A dict payload is serialized to JSON."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (event_id, source, event_type, payload_text, at(inserted_at))


def order(event_id, inserted_at, source="shop-web", **overrides) -> tuple:
    payload = {
        "order_id": f"order-{event_id}",
        "order_ts": f"{inserted_at or '2024-03-05T10:00:00'}Z",
        "customer_id": "customer-1",
        "sku": "sku-1",
        "quantity": 1,
        "price": {"units": 1999, "scale": 2},
        "status": "PAID",
    }
    return event(event_id, "OrderCreated", inserted_at, payload | overrides, source)


def card(event_id, inserted_at, **overrides) -> tuple:
    payload = {
        "sku": "sku-1",
        "card_name": "Rookie",
        "sport": "hockey",
        "player_name": "Player One",
        "team_name": "Team One",
        "parallel": "Base",
        "print_run": 100,
    }
    return event(
        event_id,
        "CardCatalogEntryInserted",
        inserted_at,
        payload | overrides,
        "catalog",
    )


def batch(event_id, inserted_at, source="plant-north", **overrides) -> tuple:
    payload = {
        "batch_id": f"batch-{event_id}",
        "sku": "sku-1",
        "production_date": (inserted_at or "2024-03-05")[:10],
        "quantity_produced": 10,
        "defect_rate_estimate": {"units": 2, "scale": 2},
    }
    return event(
        event_id, "ManufacturingBatch", inserted_at, payload | overrides, source
    )


def message(body=None, data=None, basic=None, **headers) -> dict:
    """Build a broker message. Bytes in `data` are base64-encoded; strings are left unchanged."""

    def to_header_list(mapping):
        return [{"name": name, "value": value} for name, value in mapping.items()]

    return {
        "data": base64.b64encode(data).decode() if isinstance(data, bytes) else data,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "basic_properties": (
            None if basic is None else {"headers": to_header_list(basic)}
        ),
        "headers": to_header_list(headers) or None,
    }


def make_input_df(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of input table `table_name`."""
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def to_dicts(rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or list to dicts with timezone-aware timestamps."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def column(rows, name: str) -> list:
    return [row[name] for row in to_dicts(rows)]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(expected[0])
    assert list(actual[0]) == columns
    float_cols = [
        name
        for name in columns
        if any(isinstance(row[name], float) for row in actual + expected)
    ]
    exact_cols = [name for name in columns if name not in float_cols]

    def get_exact_values(row):
        return tuple(row[name] for name in exact_cols)

    actual_counts = Counter(map(get_exact_values, actual))
    expected_counts = Counter(map(get_exact_values, expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])

    def sort_key(row):
        float_values = (row[name] for name in float_cols)
        rounded_floats = [
            math.inf if value is None else float(f"{value:.9g}")
            for value in float_values
        ]
        exact_values = (
            v.timestamp() if isinstance(v, datetime) else v
            for v in get_exact_values(row)
        )
        return repr(tuple(exact_values)), rounded_floats

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in float_cols:
            assert _is_close(actual_row[name], expected_row[name]), (
                name,
                actual_row,
                expected_row,
            )


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def read_data_files(directory) -> dict[str, str]:
    """Return file contents by relative path, skipping the hidden paths that a loader ignores."""
    paths = {
        path.relative_to(directory): path
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.read_text(encoding="utf-8")
        for relative_path, path in paths.items()
        if not any(part[0] in "._" for part in relative_path.parts)
    }


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for text in read_data_files(directory).values()
        for line in text.splitlines()
    ]


@contextmanager
def stopped_at(target: str, error: type[Exception] = InterruptedError):
    """Inject a failure at `target`, a dotted name, and expect the block to raise `error`."""
    with mock.patch(target, side_effect=InterruptedError("stopped")), pytest.raises(
        error
    ):
        yield


def shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def max_rows_per_task(df: DataFrame) -> int:
    rows_per_task = Counter(
        column(df.selectExpr("spark_partition_id() AS task"), "task")
    )
    return max(rows_per_task.values(), default=0)


def max_rows_written_per_task(df: DataFrame) -> int:
    """Return the most rows written by one task, whose files share a name across partitions."""
    file_names_df = df.selectExpr("substring_index(input_file_name(), '/', -1) AS name")
    return max(column(file_names_df.groupBy("name").count(), "count"))
