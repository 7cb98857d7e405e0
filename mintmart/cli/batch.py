"""CLI commands for batch jobs that modify stored data."""

from datetime import datetime

from pyspark.sql import DataFrame

from mintmart.cli.options import HEALTH_OPTIONS, CommandRegistry, Context, UsageError
from mintmart.governance.access import POLICY, parse_policy, publish_role_views
from mintmart.incremental.tables import merge_events, merge_loaded
from mintmart.ingest import upkeep
from mintmart.ingest.backfill import Watermark, backfill, backfill_by_week
from mintmart.ingest.live import IngestReport, ingest
from mintmart.ingest.load import LoadReport, load_bronze
from mintmart.ingest.raw_table import fill_gaps
from mintmart.ingest.records import read_bronze
from mintmart.learning import jobs as learning
from mintmart.plans.build import build_marts, replay, audit_row_counts
from mintmart.plans.end_to_end import sources_to_marts
from mintmart.plans.publish import publish_models, summarize_published_models
from mintmart.plans.transform import StepFailed, transform
from mintmart.quality import data_tests
from mintmart.quality.quarantine import split_events
from mintmart.session import checkpointed
from mintmart.sources.objects import list_objects
from mintmart.sources.state import Folder
from mintmart.sources.tables import read_input

commands = CommandRegistry()

_JOURNAL_OPTIONS = ("journal", "journal-table", "jdbc-options")
_DELIVERY_OPTIONS = ("deliveries", "json")
_MODEL_OPTIONS = ("warehouse", "raw")


@commands.add("ingest", *_DELIVERY_OPTIONS, "bronze", "prefix", "write", "run")
def _ingest(job: Context) -> IngestReport:
    """Ingest broker deliveries into Bronze."""
    return ingest(
        job.deliveries, job.args.bronze, job.args.prefix, job.args.write, job.args.run
    )


@commands.add("backfill", *_JOURNAL_OPTIONS, "bronze", "prefix", "watermark", "weekly")
def _backfill(job: Context) -> datetime | None:
    """Backfill journal events into Bronze, starting from the stored watermark."""
    backfill_fn = backfill_by_week if job.args.weekly else backfill
    watermark = Watermark(job.spark, job.args.watermark)
    return backfill_fn(job.journal, watermark, job.args.bronze, job.args.prefix)


@commands.add("load", "bronze", "warehouse", "since")
def _load(job: Context) -> LoadReport:
    """Load new Bronze files into the raw table."""
    return load_bronze(job.existing_bronze, job.warehouse, job.args.since)


@commands.add("fill-gaps", *_JOURNAL_OPTIONS, "warehouse")
def _fill_gaps(job: Context) -> str:
    """Append journal events that are missing from the raw table."""
    return f"{fill_gaps(job.warehouse, job.journal).count()} added"


@commands.add("build", *_MODEL_OPTIONS)
def _build(job: Context) -> DataFrame:
    """Build the marts without testing them, and audit each model's row counts."""
    return audit_row_counts(build_marts(job.raw, job.warehouse, keep_staging=True))


@commands.add("publish", "warehouse")
def _publish(job: Context) -> DataFrame:
    """Build the marts and register all models under persistent names in the catalog."""
    publish_models(job.warehouse, job.warehouse)
    return summarize_published_models(job.spark)


@commands.add("test", *_MODEL_OPTIONS, *HEALTH_OPTIONS)
def _test(job: Context) -> DataFrame:
    """Run the data tests on the current models; exit with 1 if any test fails."""
    results_df = checkpointed(
        data_tests.report(job.models, data_tests.declared_tests(job.health))
    )
    failed_df = results_df.filter("NOT passed")
    if not failed_df.isEmpty():
        raise StepFailed("tests", failed_df)
    return results_df


@commands.add("transform", *_MODEL_OPTIONS, "now", *HEALTH_OPTIONS)
def _transform(job: Context) -> DataFrame:
    """Check freshness, build the marts, run tests and health checks; exit with 1 on failure."""
    return transform(job.raw, job.warehouse, job.now, job.health)


@commands.add("replay", *_MODEL_OPTIONS)
def _replay(job: Context) -> DataFrame:
    """Rebuild the marts from the raw table, and show what changed."""
    return replay(job.raw, job.warehouse)


@commands.add(
    "run", *_DELIVERY_OPTIONS, *_JOURNAL_OPTIONS, "bronze", "warehouse", "run"
)
def _run(job: Context) -> DataFrame:
    """Run the end-to-end pipeline: ingest, backfill, load and build."""
    run_id = job.required("run")
    return sources_to_marts(
        job.deliveries, job.journal, job.args.bronze, job.warehouse, run_id
    )


@commands.add("merge", *_MODEL_OPTIONS, "tables")
def _merge(job: Context) -> None:
    """Merge new raw rows into the incremental tables."""
    if job.args.raw:
        merge_events(job.raw, job.warehouse, job.args.tables)
    else:
        merge_loaded(job.warehouse, job.args.tables)


@commands.add("quarantine", *_MODEL_OPTIONS)
def _quarantine(job: Context) -> DataFrame:
    """Write valid and invalid events separately, and count invalid events by reason."""
    return split_events(job.raw, job.warehouse).groupBy("reason", "bad_field").count()


@commands.add("features", *_MODEL_OPTIONS, "now")
def _features(job: Context) -> None:
    """Publish the SKU and customer feature tables."""
    learning.publish_sku_features(job.models, job.warehouse)
    learning.publish_customer_features(job.models, job.warehouse, job.now)


@commands.add("forecast", *_MODEL_OPTIONS, "cutoff")
def _forecast(job: Context) -> DataFrame:
    """Publish a four-week forecast per SKU, starting at the cutoff date (must be a Monday)."""
    if job.args.cutoff.weekday() != 0:
        raise UsageError("--cutoff must be a Monday")
    return learning.publish_forecast(job.models, job.warehouse, job.args.cutoff)


@commands.add("predict-defects", *_MODEL_OPTIONS, "cutoff")
def _predict_defects(job: Context) -> DataFrame:
    """Publish predicted defect rates for batches on or after the cutoff date."""
    return learning.publish_defect_rates(job.models, job.warehouse, job.args.cutoff)


@commands.add("serve-roles", *_MODEL_OPTIONS, "target", "entitlements")
def _serve_roles(job: Context) -> DataFrame:
    """Export the mart data that each role can access to a separate directory."""
    path = job.args.entitlements
    policy = (
        parse_policy(read_input(job.spark, "role_entitlements", path))
        if path
        else POLICY
    )
    return publish_role_views(job.models, job.args.target, policy)


@commands.add("audit-bronze", "bronze", "prefix", "output")
def _audit_bronze(job: Context) -> DataFrame:
    """List Bronze files whose path does not match their records."""
    return upkeep.audit_layout(
        read_bronze(job.spark, job.existing_bronze), job.args.prefix
    )


@commands.add("compact-bronze", "bronze", "target", "output")
def _compact_bronze(job: Context) -> DataFrame:
    """Compact Bronze into fewer, larger files in a separate directory."""
    bronze, target = (
        Folder(job.spark, path).uri for path in (job.args.bronze, job.args.target)
    )
    if f"{target}/".startswith(f"{bronze}/"):
        raise UsageError(
            "--target must lie outside Bronze, or its records would load twice"
        )
    return upkeep.compact(read_bronze(job.spark, job.existing_bronze), job.args.target)


@commands.add("plan-retention", "bronze", "warehouse", "now")
def _plan_retention(job: Context) -> DataFrame:
    """Write a retention plan that assigns a storage tier to each Bronze directory."""
    plan = upkeep.build_retention_plan(
        list_objects(job.spark, job.existing_bronze), job.now
    )
    return job.warehouse.replace(upkeep.BRONZE_TIERS, plan)


@commands.add("compact-table", "warehouse", "table")
def _compact_table(job: Context) -> None:
    """Compact a table's appended versions into a single version."""
    with job.warehouse.update() as update:
        update.compact(job.args.table)
