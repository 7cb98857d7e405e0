"""Tests control limits against brute force, and approximate aggregates against exact values."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from mintmart.analytics import queries
from mintmart.analytics.control_limits import control_limits
from mintmart.plain_sql import build_plain_sql
from mintmart.session import create_literal_df
from tests.support import assert_same_rows, to_dicts


def reference_control_limits(parallel, rates: list[float]) -> dict:
    retained_rates, rounds = [Fraction(str(rate)) for rate in rates], 0
    while True:
        mean = sum(retained_rates) / len(retained_rates)
        variance = sum((rate - mean) ** 2 for rate in retained_rates) / len(
            retained_rates
        )
        inliers = [
            rate for rate in retained_rates if (rate - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained_rates):
            break
        retained_rates, rounds = inliers, rounds + 1
    return {
        "parallel": parallel,
        "batches": len(rates),
        "kept": len(retained_rates),
        "rounds": rounds,
        "mean_rate": float(mean),
        "lower_limit": max(0.0, mean - 3 * math.sqrt(variance)),
        "upper_limit": min(1.0, mean + 3 * math.sqrt(variance)),
    }


@pytest.fixture(scope="module")
def orders_with_sport(duck):
    return to_dicts(
        duck(
            "SELECT *, date_trunc('week', order_ts)::DATE AS week, "
            "date_trunc('month', order_ts)::DATE AS month "
            f"FROM ({build_plain_sql('fct_orders')}) LEFT JOIN ({build_plain_sql('dim_card')}) USING (sku) "
            "WHERE order_ts IS NOT NULL"
        )
    )


def test_control_limits_match_reference_on_sample(spark, folder, duck):
    groups = defaultdict(list)
    facts_sql = build_plain_sql("fct_batch_performance")
    cards_sql = build_plain_sql("dim_card")
    join_sql = f"({facts_sql}) LEFT JOIN ({cards_sql}) USING (sku)"
    for row in to_dicts(
        duck(f"SELECT * FROM {join_sql} WHERE defect_rate_estimate BETWEEN 0 AND 1")
    ):
        groups[row["parallel"]].append(row["defect_rate_estimate"])
    expected = [reference_control_limits(*group) for group in groups.items()]
    assert_same_rows(queries.defect_rate_control_limits(spark, folder), expected)


def test_control_limits_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    groups = {
        "equal": [0.1] * 7,
        "single": [1.0],
        "exactly three deviations": [0.3] * 9 + [0.7],
        "just beyond": [0.3] * 10 + [0.7],
        "close together": [round(0.9 + n * 1e-9, 9) for n in [*range(20), 400]],
        "both tails": [round(rng.gauss(0.5, 0.01), 4) for _ in range(60)]
        + [0.0, 0.4, 0.62],
    }
    rows = [(name, rate) for name, rates in groups.items() for rate in rates] + [
        ("equal", 1.5)
    ]
    batches_df = create_literal_df(
        spark, rows, "sku string, defect_rate_estimate double"
    )
    cards_df = create_literal_df(
        spark, [(name, name) for name in groups], "sku string, parallel string"
    )
    assert_same_rows(
        control_limits(batches_df, cards_df),
        [reference_control_limits(*group) for group in groups.items()],
    )


def test_approx_distinct_buyers_are_within_five_percent(
    spark, folder, orders_with_sport
):
    buyers_by_sport_week = defaultdict(list)
    for row in orders_with_sport:
        if row["customer_id"] is not None:
            buyers_by_sport_week[row["sport"], row["week"]].append(row["customer_id"])
    actual = to_dicts(queries.approx_distinct_buyers(spark, folder))
    assert len(actual) == len(buyers_by_sport_week)
    for row in actual:
        buyer_ids = buyers_by_sport_week[row["sport"], row["week_start"]]
        weekly_ids_to_date = (
            ids
            for (sport, week), ids in buyers_by_sport_week.items()
            if sport == row["sport"] and week <= row["week_start"]
        )
        assert row["orders"] == len(buyer_ids)
        assert row["buyers"] == pytest.approx(len(set(buyer_ids)), rel=0.05, abs=2)
        assert row["buyers_to_date"] == pytest.approx(
            len(set().union(*weekly_ids_to_date)), rel=0.05, abs=2
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(
    spark, folder, orders_with_sport
):
    totals_by_sport_month = defaultdict(list)
    for row in orders_with_sport:
        if row["order_total"] is not None:
            totals_by_sport_month[row["sport"], row["month"]].append(row["order_total"])
    actual = to_dicts(queries.approx_order_value_percentiles(spark, folder))
    assert len(actual) == len(totals_by_sport_month)
    for row in actual:
        totals = sorted(totals_by_sport_month[row["sport"], row["month_start"]])
        assert row["orders"] == len(totals)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(totals)))
            max_rank = min(len(totals), math.ceil((quantile + 0.005) * len(totals)) + 1)
            assert totals[min_rank - 1] <= row[name] <= totals[max_rank - 1]
