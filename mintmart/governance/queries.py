"""Access control and catalog queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from mintmart.governance.access import publish_role_views
from mintmart.governance.catalog import column_catalog
from mintmart.models.graph import Models
from mintmart.models.marts import MARTS
from mintmart.session import new_scratch_path


def secured_mart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each role's mart views and return the access audit."""
    models = Models.from_folder(spark, folder).with_materialized(MARTS)
    return publish_role_views(models, new_scratch_path(spark, "roles"))


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage, tests and value profile for every column of the six models."""
    return column_catalog(Models.from_folder(spark, folder).with_materialized())
