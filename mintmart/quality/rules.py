"""Generic data quality rules. Each applies to any model and column and returns its violations.

Null values fail only `NOT_NULL`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import Models
from mintmart.operators.lookup import Dimension
from mintmart.quality.anomalies import find_volume_anomalies
from mintmart.thresholds import DEFAULT_HEALTH, HealthThresholds


class Rule(Protocol):
    """A named check that returns a column's violations. An empty result means it passed."""

    name: str

    def offenders(self, df: DataFrame, column: str, models: Models) -> DataFrame: ...


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated independently for each row. Multiple row rules can share one scan."""

    name: str
    is_broken_by: Callable[[Column], Column]

    def offenders(
        self, df: DataFrame, column: str, models: Models | None = None
    ) -> DataFrame:
        return df.filter(self.is_broken_by(F.col(column)))


NOT_NULL = RowRule("not_null", lambda value: value.isNull())
NON_NEGATIVE = RowRule("non_negative", lambda value: value < 0)
BETWEEN_ZERO_AND_ONE = RowRule(
    "defect_rate_between_zero_one", lambda value: ~value.between(0, 1)
)


@dataclass(frozen=True)
class Unique:
    """Report duplicate values, with their counts in `n_records`."""

    name: str = "unique"

    def offenders(
        self, df: DataFrame, column: str, models: Models | None = None
    ) -> DataFrame:
        return _value_counts(df.dropna(subset=column), column).filter(
            F.col("n_records") > 1
        )


@dataclass(frozen=True)
class AcceptedValues:
    """Report values outside the accepted list, with their counts in `n_records`."""

    values: tuple
    name: str = "accepted_values"

    def offenders(
        self, df: DataFrame, column: str, models: Models | None = None
    ) -> DataFrame:
        return _value_counts(df.filter(~F.col(column).isin(*self.values)), column)


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity: report rows with no match in `field` of the model `to`."""

    to: str
    field: str
    name: str = "relationships"

    def offenders(self, df: DataFrame, column: str, models: Models) -> DataFrame:
        parent_keys_df = (
            models[self.to].select(F.col(self.field).alias(column)).distinct()
        )
        return Dimension(parent_keys_df, [column]).orphans(df.dropna(subset=column))


@dataclass(frozen=True)
class VolumeAnomaly:
    """Report days with an anomalous row count, based on a timestamp column."""

    thresholds: HealthThresholds = DEFAULT_HEALTH
    name: str = "volume_anomaly"

    def offenders(
        self, df: DataFrame, column: str, models: Models | None = None
    ) -> DataFrame:
        return find_volume_anomalies(df, column, self.thresholds)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"))
