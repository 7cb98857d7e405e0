"""Tests for model behavior not covered by the SQL comparison tests."""

import base64
from decimal import Decimal

import pytest

from mintmart.models import orders, queries
from mintmart.models.graph import Models
from mintmart.models.marts import MARTS
from mintmart.models.staging import ORDERS
from mintmart.plain_sql import build_plain_sql
from tests import by_hand
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, at, to_dicts, event, make_input_df, order


@pytest.mark.parametrize("mart", MARTS)
def test_mart_is_unaffected_by_duplicate_or_reordered_raw_rows(spark, mart):
    rows = EDGE_CASE_ROWS["raw_events"]
    expected_df, actual_df = (
        Models(make_input_df(spark, "raw_events", raw))[mart]
        for raw in (rows, rows[::-1] * 2)
    )
    assert_same_rows(actual_df, expected_df)


def test_decimal_totals_are_exact_or_null_on_overflow(spark):
    rows = [
        order(
            "fine", None, quantity=10**18 + 1, price={"units": 123456789, "scale": 9}
        ),
        order(
            "too-large",
            None,
            quantity=2**63 - 1,
            price={"units": 2**63 - 1, "scale": 0},
        ),
    ]
    amounts_df = orders.select_decimal_amounts(
        ORDERS.build(make_input_df(spark, "raw_events", rows))
    )
    assert {row["event_id"]: row["order_total"] for row in to_dicts(amounts_df)} == {
        "fine": Decimal("123456789000000000.123456789"),
        "too-large": None,
    }


def test_decodes_base64_wrapped_protobuf_order(spark):
    # Synthetic proto3 order: 2 units of SKU "s" at 19.99, with an unknown field 9.
    body = b"\x0a\x01o\x12\x0a2024-03-05\x22\x01s\x28\x02\x32\x05\x08\xcf\x0f\x10\x02\x48\x01"
    payloads = {
        "whole": by_hand.wrapper(body),
        "escaped": by_hand.wrapper(body).replace("_encoding", "\\u005fencoding"),
        "cut": by_hand.wrapper(body[:-1]),
        "not-base64": {"_encoding": "base64", "data": "!!!!"},
        "no-data": {"_encoding": "base64"},
        "other-encoding": {"_encoding": "hex", "data": ""},
    }
    rows = [
        event(name, "OrderCreated", None, payload) for name, payload in payloads.items()
    ]
    actual = {
        row.pop("event_id"): row
        for row in to_dicts(
            orders.parse_protobuf_orders(make_input_df(spark, "raw_events", rows))
        )
    }
    decoded_row = {
        "decoded": True,
        "order_id": "o",
        "order_ts": at("2024-03-05"),
        "customer_id": "",
        "sku": "s",
        "quantity": 2,
        "unit_price": 19.99,
        "status": "",
    }
    failed_row = dict.fromkeys(decoded_row) | {"decoded": False}
    assert actual == {
        "whole": decoded_row,
        "escaped": decoded_row,
        "cut": failed_row,
        "not-base64": failed_row,
        "no-data": failed_row,
    }


def test_recovered_orders_replace_empty_fact_rows(spark, folder, duck):
    decoded_by_id = {
        row["event_id"]: row
        for row in to_dicts(queries.decode_protobuf_orders(spark, folder))
    }
    expected = []
    for fact in to_dicts(duck(build_plain_sql("orders_by_event"))):
        fields = dict(decoded_by_id.get(fact["event_id"], {"decoded": False}))
        is_recovered = fields.pop("decoded")
        if fields.get("unit_price") is not None:
            fields["order_total"] = fields["unit_price"] * fields["quantity"]
        expected.append(
            {"event_id": fact["event_id"], "recovered": is_recovered} | fact | fields
        )
    assert_same_rows(queries.fct_orders_with_recovered(spark, folder), expected)
