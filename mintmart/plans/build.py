"""Build the Silver views and the Gold tables from the raw table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.marts import MARTS
from mintmart.models.staging import STAGING_MODELS
from mintmart.operators.compare import COUNT_DIFF_COLUMN, diff_rows, union_all
from mintmart.session import in_parallel
from mintmart.sources.warehouse import Snapshot, Warehouse


def build_marts(
    raw_df: DataFrame, warehouse: Warehouse, keep_staging: bool = False
) -> Models:
    """Atomically replace the three marts, then publish and return all six models.

    Readers see the old marts until all new ones are complete. `keep_staging` materializes the
    staging models in scratch tables, so tests on the returned models don't reparse the payloads.
    """
    views = Models(raw_df)
    staged_models = views.with_materialized() if keep_staging else views
    plans = {name: staged_models[name] for name in MARTS}
    with warehouse.update() as update:
        marts = in_parallel(
            warehouse.spark, lambda name: update.replace(name, plans[name]), plans
        )
    stored_marts = dict(zip(plans, marts))
    publish_views(views.with_stored(stored_marts))
    return staged_models.with_stored(stored_marts)


def load_published_models(raw_df: DataFrame, snapshot: Snapshot) -> Models:
    """Return the models over `raw_df`, reusing marts stored by an earlier build."""
    return Models(
        raw_df, {name: snapshot.read(name) for name in MARTS if name in snapshot}
    )


def publish_views(
    models: Models, names: Iterable[str] = (*STAGING_MODELS, *MARTS)
) -> None:
    """Register the models as temp views named `silver_<staging model>` and `gold_<mart>`."""
    for name in names:
        models[name].createOrReplaceTempView(
            f"{'gold' if name in MARTS else 'silver'}_{name}"
        )


def audit_row_counts(models: Models) -> DataFrame:
    """Report input row, output row and distinct key counts for each model."""
    audit_dfs = []
    for name, model in STAGING_MODELS.items():
        labels = {"model": name, "layer": "silver", "materialized": "view"}
        audit_dfs.append(
            _audit_model_counts(
                labels, model.events(models[RAW_TABLE]), models[name], "event_id"
            )
        )
    for name, mart in MARTS.items():
        labels = {"model": name, "layer": "gold", "materialized": "table"}
        source = mart.source
        audit_dfs.append(
            _audit_model_counts(
                labels, models[source.name], models[name], source.business_key
            )
        )
    return union_all(audit_dfs)


def replay(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the marts from the raw table and report the row changes per mart.

    The old marts are read only for the report, so their contents can't affect the new ones.
    """
    previous_snapshot = warehouse.snapshot()
    models = build_marts(raw_df, warehouse)
    report_dfs = []
    for name in MARTS:
        old_df = (
            previous_snapshot.read(name)
            if name in previous_snapshot
            else models[name].filter(F.lit(False))
        )
        report_dfs.append(_count_changes(name, old_df, models[name]))
    return union_all(report_dfs)


def _audit_model_counts(
    labels: dict[str, str], input_df: DataFrame, output_df: DataFrame, key: str
) -> DataFrame:
    combined_df = union_all(
        [input_df.select(F.lit(True).alias("is_input")), output_df.select(key)]
    )
    return combined_df.agg(
        *(F.lit(value).alias(name) for name, value in labels.items()),
        F.count("is_input").alias("input_rows"),
        F.count_if(F.col("is_input").isNull()).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def _count_changes(mart_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    count_diff = F.col(COUNT_DIFF_COLUMN)
    counts_df = union_all(
        [
            old_df.select(F.lit(1).alias("rows_before")),
            new_df.select(F.lit(1).alias("rows_after")),
            diff_rows(old_df, new_df).select(
                F.greatest(count_diff, F.lit(0)).alias("rows_added"),
                F.greatest(-count_diff, F.lit(0)).alias("rows_removed"),
            ),
        ]
    )
    totals = (F.zeroifnull(F.sum(column)).alias(column) for column in counts_df.columns)
    return counts_df.agg(F.lit(mart_name).alias("mart"), *totals)
