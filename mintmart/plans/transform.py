"""The gated transform: freshness, build, tests, checks. A failed step blocks downstream steps."""

import logging
import math
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import Models
from mintmart.models.marts import MARTS
from mintmart.operators.compare import union_all
from mintmart.plans.build import build_marts
from mintmart.quality import data_tests
from mintmart.quality.checks import health_summary
from mintmart.quality.freshness import source_freshness
from mintmart.session import create_literal_df
from mintmart.sources.warehouse import Warehouse
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds

STEPS = ("freshness", "build", "tests", "checks")

# Audit tables that every run appends to, with the run timestamp in `run_at`.
STEP_RESULTS = "step_results"
TEST_RESULTS = "test_results"
CHECK_RESULTS = "check_results"

_FRESHNESS_OUTCOMES = {"pass": "passed", "warn": "warned", "error": "failed"}

logger = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a transform step fails. `report` holds the step results."""

    def __init__(self, step: str, report: DataFrame) -> None:
        super().__init__(f"the step '{step}' failed")
        self.step = step
        self.report = report


def transform(
    raw: DataFrame,
    warehouse: Warehouse,
    now: datetime | None = None,
    thresholds: HealthThresholds = DEFAULT_HEALTH,
) -> DataFrame:
    """Run the four steps; return step_no, step, status and measure, or raise `StepFailed`.

    In step order, `measure` is the raw table's age in seconds, the total mart row count, the number
    of failed tests and the number of health check violations. Marts are retained for debugging
    when their tests fail.
    """
    run = _TransformRun(raw, warehouse, now or datetime.now(UTC), thresholds)
    results, failed_step = [], None
    for step_no, step in enumerate(STEPS, start=1):
        status, measure = ("skipped", None) if failed_step else getattr(run, step)()
        logger.info("%s %s: %s", step, status, measure)
        results.append((step_no, step, status, measure))
        failed_step = step if status == "failed" else failed_step
    schema = "step_no int, step string, status string, measure bigint"
    report = create_literal_df(warehouse.spark, results, schema)
    run.record(STEP_RESULTS, report)
    if failed_step:
        raise StepFailed(failed_step, report)
    return report


@dataclass
class _TransformRun:
    """State of a transform run, with one method per step that returns (status, measure)."""

    raw: DataFrame
    warehouse: Warehouse
    now: datetime
    thresholds: HealthThresholds
    models: Models | None = None

    def freshness(self) -> tuple[str, int | None]:
        row = source_freshness(self.raw, [self.now], self.thresholds).first()
        age_seconds = None if row.age_seconds is None else math.floor(row.age_seconds)
        return _FRESHNESS_OUTCOMES[row.status], age_seconds

    def build(self) -> tuple[str, int]:
        self.models = build_marts(self.raw, self.warehouse, keep_staging=True)
        return (
            "passed",
            union_all(self.models[name].select(F.lit(1)) for name in MARTS).count(),
        )

    def tests(self) -> tuple[str, int]:
        report = data_tests.report(
            self.models, data_tests.declared_tests(self.thresholds)
        )
        failed_tests = (
            self.record(TEST_RESULTS, report).filter(~F.col("passed")).collect()
        )
        for row in failed_tests:
            logger.warning(
                "%s.%s fails %s: %d", row.model, row.column_name, row.test, row.failures
            )
        return "failed" if failed_tests else "passed", len(failed_tests)

    def checks(self) -> tuple[str, int]:
        summary = health_summary(self.models, self.now, self.thresholds)
        row = self.record(CHECK_RESULTS, summary).first()
        violation_count = (
            row.negative_order_qty + row.invalid_defect_rate + row.missing_dim_card
        )
        return "passed", violation_count

    def record(self, table: str, results: DataFrame) -> DataFrame:
        run_results = results.withColumn("run_at", F.lit(self.now)).hint("rebalance")
        with self.warehouse.update() as update:
            return update.append(table, run_results).drop("run_at")
