"""Data test declarations, and failure reporting for any list of tests."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.staging import BATCHES, CATALOG, ORDERS
from mintmart.operators.compare import union_all
from mintmart.quality.rules import (
    BETWEEN_ZERO_AND_ONE,
    NON_NEGATIVE,
    NOT_NULL,
    AcceptedValues,
    Relationship,
    RowRule,
    Rule,
    Unique,
    VolumeAnomaly,
)
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds

# Accepted values for an order's status.
ORDER_STATUSES = ("CREATED", "PAID", "SHIPPED", "CANCELLED")


@dataclass(frozen=True)
class DataTest:
    """A rule applied to one column of a model."""

    model: str
    column: str
    rule: Rule

    def offenders(self, models: Models) -> DataFrame:
        """Return the failing rows, prefixed with the `model`, `column_name` and `test` columns."""
        failures = self.rule.offenders(models[self.model], self.column, models)
        return failures.select(*self.label(), "*")

    def label(self) -> list[Column]:
        """Return the three literal columns that identify the test."""
        labels = {
            "model": self.model,
            "column_name": self.column,
            "test": self.rule.name,
        }
        return [F.lit(value).alias(name) for name, value in labels.items()]


def declared_tests(thresholds: HealthThresholds = DEFAULT_HEALTH) -> list[DataTest]:
    """Return the tests that gate every transform."""
    primary_key = (NOT_NULL, Unique())
    card_foreign_key = (Relationship("dim_card", "sku"),)
    rules_by_model = {
        RAW_TABLE: {"inserted_at": (VolumeAnomaly(thresholds),)},
        ORDERS.name: {
            "event_id": primary_key,
            "order_id": (NOT_NULL,),
            "quantity": (NOT_NULL, NON_NEGATIVE),
            "price_amount": (NOT_NULL, NON_NEGATIVE),
            "status": (AcceptedValues(ORDER_STATUSES),),
        },
        CATALOG.name: {"event_id": primary_key, "sku": (NOT_NULL,)},
        BATCHES.name: {
            "event_id": primary_key,
            "batch_id": (NOT_NULL,),
            "defect_rate_estimate": (BETWEEN_ZERO_AND_ONE,),
        },
        "dim_card": {"sku": primary_key},
        "fct_orders": {"order_id": primary_key, "sku": card_foreign_key},
        "fct_batch_performance": {"batch_id": primary_key, "sku": card_foreign_key},
    }
    return [
        DataTest(model, column, rule)
        for model, rules_by_column in rules_by_model.items()
        for column, column_rules in rules_by_column.items()
        for rule in column_rules
    ]


def declared(rule_name: str, column: str | None = None) -> list[DataTest]:
    """Return the declared tests for a rule, optionally filtered by column name."""
    return [
        test
        for test in declared_tests()
        if test.rule.name == rule_name and column in (None, test.column)
    ]


def report(models: Models, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its `failures` count. Tests are evaluated independently."""
    counts = []
    for model, row_tests in _row_tests_by_model(tests).items():
        results = [
            F.struct(
                *test.label(), F.count_if(_violation_condition(test)).alias("failures")
            )
            for test in row_tests
        ]
        model_results = models[model].agg(F.array(*results).alias("results"))
        counts.append(model_results.select(F.inline("results")))
    for test in tests:
        if not isinstance(test.rule, RowRule):
            counts.append(
                test.offenders(models).agg(
                    *test.label(), F.count("*").alias("failures")
                )
            )
    return union_all(counts).withColumn("passed", F.col("failures") == 0)


def find_failing_rows(
    models: Models, tests: Sequence[DataTest]
) -> dict[str, DataFrame]:
    """Return each model's failing rows, once per failed `RowRule` test, in one scan per model."""
    failures_by_model = {}
    for model, row_tests in _row_tests_by_model(tests).items():
        labels = F.array(
            *(
                F.when(_violation_condition(test), F.struct(*test.label()))
                for test in row_tests
            )
        )
        exploded = models[model].select(F.inline_outer(F.array_compact(labels)), "*")
        failures_by_model[model] = exploded.filter(F.col("test").isNotNull())
    return failures_by_model


def _violation_condition(test: DataTest) -> Column:
    return test.rule.is_broken_by(F.col(test.column))


def _row_tests_by_model(tests: Iterable[DataTest]) -> dict[str, list[DataTest]]:
    tests_by_model = defaultdict(list)
    for test in tests:
        if isinstance(test.rule, RowRule):
            tests_by_model[test.model].append(test)
    return tests_by_model
