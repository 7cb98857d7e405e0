"""JDBC reader for the historical event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintmart.session import configure
from mintmart.sources.tables import SCHEMAS


def read_journal(
    spark: SparkSession, url: str, table: str, connections: int = 16, **options: str
) -> DataFrame:
    """Read the journal over JDBC, split into `connections` range partitions on `journal_id`.

    The backfill's filters on `inserted_at` are pushed down to the database. `options` are Spark
    JDBC options, such as user and password. The JDBC driver JAR must be on the classpath.
    """
    options = {"url": url, "fetchsize": "10000", **options}
    bounds_query = (
        f"SELECT min(journal_id) AS low, max(journal_id) AS high FROM {table}"
    )
    min_id, max_id = (
        configure(spark).read.load(format="jdbc", query=bounds_query, **options).first()
    )
    journal_df = spark.read.load(
        format="jdbc",
        dbtable=table,
        partitionColumn="journal_id",
        lowerBound=min_id or 0,
        upperBound=(max_id or 0) + 1,
        numPartitions=connections,
        **options,
    )
    schema = StructType.fromDDL(SCHEMAS["event_journal"])
    return journal_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
