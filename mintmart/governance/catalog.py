"""A data catalog of the models, with column profiles computed from their data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import RAW_TABLE, Models
from mintmart.models.marts import MARTS
from mintmart.models.staging import STAGING_MODELS
from mintmart.operators.compare import union_all
from mintmart.quality.data_tests import declared_tests
from mintmart.session import create_literal_df

_COLUMN_KEY = ["model", "column_name"]
_DESCRIPTION_SCHEMA = (
    "model string, column_name string, data_type string, layer string, built_from string, "
    "tests string"
)


def column_catalog(models: Models) -> DataFrame:
    """Return one row per model column with its type, lineage, declared tests and value profile.

    `top_value_count` is the row count of the most frequent value, which helps identify skewed join
    keys. Each model is scanned once, and all counts are exact.
    """
    layers = {name: ("silver", RAW_TABLE) for name in STAGING_MODELS}
    layers |= {name: ("gold", mart.source.name) for name, mart in MARTS.items()}
    tests = declared_tests()

    def format_test_names(model: str, column: str) -> str:
        column_tests = (
            test for test in tests if (test.model, test.column) == (model, column)
        )
        return ",".join(sorted(test.rule.name for test in column_tests))

    metadata_df = create_literal_df(
        models.spark,
        (
            (model, column, data_type, *layer, format_test_names(model, column))
            for model, layer in layers.items()
            for column, data_type in models[model].dtypes
        ),
        _DESCRIPTION_SCHEMA,
    )
    count, value = F.col("count"), F.col("value")
    profile_df = (
        union_all(_unpivot_model(model, models[model]) for model in layers)
        .groupBy(*_COLUMN_KEY, value)
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count)).alias("top_value_count"),
        )
    )
    return metadata_df.join(profile_df, _COLUMN_KEY, "left").fillna(0)


def _unpivot_model(model: str, df: DataFrame) -> DataFrame:
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "value")
    return unpivoted_df.withColumn("model", F.lit(model))
