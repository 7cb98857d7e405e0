"""Tests for holdout accuracy and for data leakage across the training cutoff."""

from datetime import date
from statistics import fmean

import pytest

from mintmart.learning import features, queries
from mintmart.learning.defect_model import predict_defect_rates
from mintmart.learning.forecast import forecast_demand
from mintmart.learning.scoring import publish_predictions
from mintmart.plain_sql import build_plain_sql
from mintmart.session import create_literal_df
from tests.support import assert_same_rows, at, column, to_dicts

BATCH_SCHEMA = (
    "event_id string, sku string, production_date date, quantity_produced bigint, "
    "defect_rate_estimate double"
)
CUTOFF = date(2024, 6, 3)


def error(rows, predicted_col: str, actual_col: str) -> float:
    return fmean(abs(row[predicted_col] - row[actual_col]) for row in rows)


def test_forecast_beats_naive_baseline(spark, folder, duck):
    rows = to_dicts(queries.demand_forecast(spark, folder))
    naive_mae = error(rows, "naive_units", "actual_units")
    assert error(rows, "forecast_units", "actual_units") <= naive_mae
    assert sum(column(rows, "forecast_units")) == pytest.approx(
        sum(column(rows, "actual_units")), rel=0.3
    )

    weekly_totals = duck(
        "SELECT sku, date_trunc('week', order_ts)::DATE, sum(quantity)::BIGINT "
        f"FROM ({build_plain_sql('fct_orders')}) "
        "WHERE quantity > 0 AND sku IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL"
    )
    demand = {
        (sku, week): units
        for sku, week, units in map(dict.values, to_dicts(weekly_totals))
    }
    expected = [
        {
            "sku": sku,
            "week_start": week,
            "actual_units": demand.get((sku, week), 0),
            "naive_units": demand.get((sku, date(2024, 5, 27)), 0),
        }
        for sku in {sku for sku, week in demand if week < CUTOFF}
        for week in (date(2024, 6, day) for day in (3, 10, 17, 24))
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )


def test_holdout_orders_do_not_leak_into_forecast(spark):
    training_rows = [
        ("a", at("2024-06-02T23:59:59"), 4),
        ("a", at("2024-04-01"), 9),
        ("a", None, 50),
        ("b", at("2024-05-01"), -3),
    ]
    holdout_rows = [("a", at("2024-06-03"), 1000), ("new", at("2024-06-04"), 1)]
    schema = "sku string, order_ts timestamp, quantity bigint"
    without_holdout_df, with_holdout_df = (
        forecast_demand(create_literal_df(spark, rows, schema), CUTOFF).drop(
            "actual_units"
        )
        for rows in (training_rows, training_rows + holdout_rows)
    )
    assert_same_rows(with_holdout_df, without_holdout_df)
    assert column(without_holdout_df, "naive_units") == [4] * 4
    with pytest.raises(ValueError):
        forecast_demand(
            create_literal_df(spark, training_rows, schema), date(2024, 6, 4)
        )


def test_predicted_defect_rates_beat_mean_baseline(spark, folder, duck):
    rows = to_dicts(queries.defect_rate_prediction(spark, folder))
    baseline_mae = error(rows, "baseline_rate", "actual_rate")
    assert error(rows, "predicted_rate", "actual_rate") <= 0.75 * baseline_mae
    staging_sql = build_plain_sql("stg_manufacturing_batch")
    valid_batches_sql = (
        f"FROM ({staging_sql}) WHERE defect_rate_estimate BETWEEN 0 AND 1"
    )
    (training_mean,) = column(
        duck(
            f"SELECT avg(defect_rate_estimate) AS mean {valid_batches_sql} AND production_date < '2024-06-01'"
        ),
        "mean",
    )
    assert rows[0]["baseline_rate"] == pytest.approx(training_mean)
    holdout_ids = duck(
        f"SELECT event_id {valid_batches_sql} AND production_date >= '2024-06-01'"
    )
    assert_same_rows([{"event_id": row["event_id"]} for row in rows], holdout_ids)


def test_holdout_rates_do_not_leak_into_predictions(spark):
    cards_df = create_literal_df(
        spark,
        [("a", "Base", "hockey"), ("b", "Unseen", None)],
        "sku string, parallel string, sport string",
    )
    training_rows = [
        ("t1", "a", date(2024, 1, 1), 10, 0.0),
        ("t2", None, date(2024, 1, 2), None, 0.2),
    ]

    def predict_rates(rows, holdout_rate):
        holdout_rows = [
            ("h1", "b", CUTOFF, -1, holdout_rate),
            ("h2", None, CUTOFF, 2**62, holdout_rate),
        ]
        predictions_df = predict_defect_rates(
            create_literal_df(spark, rows + holdout_rows, BATCH_SCHEMA),
            cards_df,
            CUTOFF,
        )
        return {
            row["event_id"]: row["predicted_rate"] for row in to_dicts(predictions_df)
        }

    predictions = predict_rates(training_rows, 0.0)
    assert predictions == predict_rates(training_rows, 1.0)
    assert all(0 <= rate <= 1 for rate in predictions.values())
    assert predict_rates([], 0.5) == {"h1": None, "h2": None}


def test_error_metrics_are_published_with_predictions(spark, warehouse):
    predictions_df = create_literal_df(
        spark,
        [(2.0, 1.0, 0.0), (2.0, 4.0, 6.0)],
        "truth double, model double, rule double",
    )
    publish_predictions(
        warehouse,
        "demo",
        predictions_df,
        actual="truth",
        predicted="model",
        baseline="rule",
    )
    assert to_dicts(warehouse.read("demo_errors")) == [
        {
            "held_out_rows": 2,
            "model_mae": 1.5,
            "baseline_mae": 3.0,
            "predicted_over_actual": 1.25,
        }
    ]


def test_rerun_overwrites_only_matching_feature_snapshots(spark, warehouse):
    schema = "snapshot_date date, sku string"
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 8)
    features.store_sku_features(
        create_literal_df(
            spark, [(first_date, "a"), (second_date, "a"), (second_date, "b")], schema
        ),
        warehouse,
    )
    stored_df = features.store_sku_features(
        create_literal_df(spark, [(second_date, "c")], schema), warehouse
    )
    assert_same_rows(
        stored_df,
        create_literal_df(spark, [(first_date, "a"), (second_date, "c")], schema),
    )
