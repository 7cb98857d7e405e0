"""Tests for role-based access control and the model catalog."""

import pytest

from mintmart.governance import queries
from mintmart.governance.access import (
    POLICY,
    Grant,
    parse_policy,
    pseudonymized,
    publish_role_views,
)
from mintmart.models.graph import Models
from mintmart.plain_sql import build_plain_sql
from mintmart.session import create_literal_df
from mintmart.sources.tables import read_table
from mintmart.sources.warehouse import Warehouse
from tests.support import batch, card, column, to_dicts, make_input_df, order


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        order("paid", None),
        order("shipped", None, status="SHIPPED"),
        order("cancelled", None, status="CANCELLED"),
        order("no-status", None, status=None, customer_id="customer-2"),
        card("card", None),
        batch("batch", None),
    ]
    return Models(make_input_df(spark, "raw_events", rows)).with_materialized()


def test_role_views_enforce_row_and_column_access(spark, models, tmp_path):
    audit = {
        (row["role"], row["mart"]): row
        for row in to_dicts(publish_role_views(models, str(tmp_path)))
    }
    assert len(audit) == 3 * len(POLICY)

    assert "customer_id" not in spark.table("product_fct_orders").columns
    assert not spark.catalog.tableExists("product_fct_batch_performance")
    assert audit["product", "fct_batch_performance"]["rows_withheld"] == 1

    first_token, second_token = column(
        spark.table("marketing_fct_orders"), "customer_id"
    )
    assert first_token == second_token != "customer-1"
    assert (
        audit["marketing", "fct_orders"]["pseudonymized_columns"]
        == "order_id,customer_id"
    )
    assert (
        spark.table("marketing_fct_orders")
        .join(spark.table("operations_fct_orders"), "order_ts")
        .isEmpty()
    )

    stored_df = Warehouse(spark, str(tmp_path / "operations")).read("fct_orders")
    assert column(stored_df, "order_id") == ["order-paid"]
    assert not {"customer_id", "unit_price", "order_total"} & set(stored_df.columns)


def test_pseudonyms_are_stable_and_scoped_to_their_token_store(
    spark, warehouse, tmp_path
):
    def get_tokens(values, token_store):
        df = create_literal_df(
            spark, [(value, value) for value in values], "clear string, id string"
        )
        return dict(pseudonymized(df, "id", token_store).collect())

    first_run = get_tokens(["é-1", None], warehouse)
    second_run = get_tokens(["é-1", "new"], warehouse)
    assert first_run[None] is None
    assert first_run["é-1"] == second_run["é-1"] != second_run["new"]
    assert (
        get_tokens(["é-1"], Warehouse(spark, str(tmp_path / "other")))["é-1"]
        != first_run["é-1"]
    )


def test_entitlements_grant_only_explicit_access(spark, sample, models, tmp_path):
    publish_role_views(
        models,
        str(tmp_path),
        parse_policy(read_table(spark, sample, "role_entitlements")),
    )
    orders_df = spark.table("marketing_fct_orders")
    assert (orders_df.count(), dict(orders_df.dtypes)["order_ts"]) == (2, "date")
    assert "status" not in orders_df.columns
    assert "print_run" not in spark.table("marketing_dim_card").columns
    assert "unit_price" not in spark.table("product_fct_orders").columns
    assert spark.table("marketing_fct_batch_performance").isEmpty()


def test_revoking_a_grant_removes_its_view_and_table(spark, models, tmp_path):
    grant = Grant((), pseudonymized=("sku",))
    publish_role_views(
        models, str(tmp_path), {"a": {"dim_card": grant}, "b": {"dim_card": grant}}
    )
    assert column(spark.table("a_dim_card"), "sku") != column(
        spark.table("b_dim_card"), "sku"
    )
    publish_role_views(models, str(tmp_path), {"a": {}})
    assert not spark.catalog.tableExists("a_dim_card")
    assert list(Warehouse(spark, str(tmp_path / "a")).snapshot()) == []
    with pytest.raises(ValueError):
        publish_role_views(models, str(tmp_path), {"_tokens": {}})


def test_audit_counts_served_and_withheld_orders(spark, folder, duck):
    audit = [
        row
        for row in to_dicts(queries.secured_mart_views(spark, folder))
        if row["mart"] == "fct_orders"
    ]
    for row in audit:
        row_filter = POLICY[row["role"]]["fct_orders"].rows
        counts = duck(
            f"SELECT count(*) FILTER ({row_filter}), count(*) FROM ({build_plain_sql('fct_orders')})"
        )
        served, total = to_dicts(counts)[0].values()
        assert (row["rows_served"], row["rows_withheld"]) == (served, total - served)
    assert len(audit) == len(POLICY)


def test_catalog_profiles_every_column(spark, folder, duck):
    catalog = {
        (row["model"], row["column_name"]): row
        for row in to_dicts(queries.model_catalog(spark, folder))
    }
    for model in ("stg_manufacturing_batch", "dim_card"):
        rows = duck(build_plain_sql(model))
        for name in rows.column_names:
            values = rows[name].drop_null()
            profile = catalog[model, name]
            counts = values.value_counts().field("counts").to_pylist()
            assert (profile["row_count"], profile["null_count"]) == (
                len(rows),
                len(rows) - len(values),
            )
            assert (profile["distinct_count"], profile["top_value_count"]) == (
                len(counts),
                max(counts),
            )
    order_id_profile = catalog["fct_orders", "order_id"]
    assert (order_id_profile["built_from"], order_id_profile["tests"]) == (
        "stg_order_created",
        "not_null,unique",
    )
