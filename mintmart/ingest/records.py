"""Read Bronze files and parse them into records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmart.functions.computed import with_column_once
from mintmart.functions.json_text import split_json_array, get_json_value_at
from mintmart.functions.json_values import with_parsed_json
from mintmart.functions.text import parent_directory, last_index
from mintmart.functions.typed import instant
from mintmart.ingest.landing import DEFAULT_PREFIX
from mintmart.sources.files import read_lines
from mintmart.sources.objects import list_objects, read_objects


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read the object_key and content of every file in a Bronze folder, from any producer."""
    return read_objects(list_objects(spark, folder), folder)


def read_landed_records(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Read JSON Lines records, such as those written by `land`, and add their `directory`."""
    lines = read_lines(spark, f"{folder}/{prefix}").withColumnRenamed("line", "record")
    return _with_envelope(lines).withColumn(
        "directory", parent_directory(F.col("object_key"))
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse (object_key, content) files into one row per record.

    Content starting with '[' is parsed as a JSON array, anything else as JSON Lines. A file with no
    records yields one row with a null `record`. `record` and `payload` keep the original JSON text.
    `reject_reason` is 'invalid_array', 'not_object', 'bad_inserted_at' or null. Other columns of
    `files` are passed through.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    content = F.col("content")
    file_format = F.col("_form")
    is_array = F.ltrim(content, F.lit(" \t\r\n")).startswith("[")
    files = with_parsed_json(
        files, "_array", F.when(is_array, content), "array<string>"
    )
    files = with_column_once(
        files,
        "_form",
        F.when(~is_array, "lines")
        .when(F.col("_array").isNull(), "invalid")
        .otherwise("array"),
    )
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"\S"))
    raw_records = (
        F.when(file_format == "lines", lines)
        .when(file_format == "array", split_json_array(content))
        .otherwise(F.array(content))
    )
    records = files.select(
        *passthrough_columns, file_format, F.explode_outer(raw_records).alias("record")
    )
    records = _with_envelope(
        records.withColumn("record", F.rtrim("record", F.lit("\r")))
    )
    reason = F.when(file_format == "invalid", "invalid_array").otherwise(
        F.col("reject_reason")
    )
    return records.withColumn("reject_reason", reason).drop("_form")


def is_valid_record() -> Column:
    """Return a predicate matching the `parse_records` rows that hold a loadable record."""
    return F.col("record").isNotNull() & F.col("reject_reason").isNull()


def _with_envelope(records: DataFrame) -> DataFrame:
    """Extract envelope fields from `record`, using the last case-insensitive match for each key."""
    record = F.col("record")
    members = F.col("_members")
    # A map, unlike a struct or a variant, preserves every key in source order.
    parsed = with_parsed_json(records, "_members", record, "map<string, string>")
    parsed = with_column_once(
        parsed, "_names", F.transform(F.map_keys(members), lambda k: F.lower(k))
    )

    def get_field(name: str) -> Column:
        return F.get(F.map_values(members), last_index(F.col("_names"), name))

    payload = get_json_value_at(record, last_index(F.col("_names"), "payload"))
    reason = F.when(record.isNotNull() & members.isNull(), "not_object").when(
        get_field("inserted_at").isNotNull() & F.col("inserted_at").isNull(),
        "bad_inserted_at",
    )
    return with_column_once(
        parsed, "inserted_at", instant(get_field("inserted_at"))
    ).select(
        *records.columns,
        *(get_field(name).alias(name) for name in ("event_id", "source", "event_type")),
        F.when(get_field("payload").isNotNull(), payload).alias("payload"),
        "inserted_at",
        instant(get_field("ingested_at")).alias("ingested_at"),
        reason.alias("reject_reason"),
    )
