"""Look up the raw table and all six models by name."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mintmart.models.marts import MARTS
from mintmart.models.staging import STAGING_MODELS
from mintmart.session import in_parallel, materialized
from mintmart.sources.tables import read_table

RAW_TABLE = "raw_events"


class Models:
    """Model registry: `models["fct_orders"]` returns the `stored` table or builds a lazy plan."""

    def __init__(
        self, raw: DataFrame, stored: Mapping[str, DataFrame] | None = None
    ) -> None:
        self.spark = raw.sparkSession
        self._stored = {RAW_TABLE: raw, **(stored or {})}
        self._plans = dict(self._stored)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Models":
        """Create the registry from the raw_events table in `folder`."""
        return cls(read_table(spark, folder, RAW_TABLE))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            if name in STAGING_MODELS:
                self._plans[name] = STAGING_MODELS[name].build(self[RAW_TABLE])
            else:
                self._plans[name] = MARTS[name].build(self[MARTS[name].source.name])
        return self._plans[name]

    def with_stored(self, tables: Mapping[str, DataFrame]) -> "Models":
        """Return a new registry that uses `tables` in place of the corresponding lazy plans."""
        return Models(self[RAW_TABLE], {**self._stored, **tables})

    def with_materialized(self, names: Iterable[str] = STAGING_MODELS) -> "Models":
        """Materialize the named models to scratch tables, for jobs that read them repeatedly."""
        plans = {name: self[name] for name in names}
        tables = in_parallel(
            self.spark, lambda name: materialized(plans[name], name), plans
        )
        return self.with_stored(dict(zip(plans, tables)))


def time_column(model_name: str) -> str:
    """Return the name of the model's column that holds the source event's inserted_at."""
    return MARTS[model_name].time_column if model_name in MARTS else "inserted_at"
