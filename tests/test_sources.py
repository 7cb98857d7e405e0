"""Test the warehouse, object storage, saved state, shared folder and JDBC journal reader."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from mintmart import session
from mintmart.session import create_literal_df
from mintmart.sources import objects
from mintmart.sources.files import read_lines
from mintmart.sources.journal import read_journal
from mintmart.sources.state import ConcurrentWriteError, SavedState
from mintmart.sources.tables import read_table
from mintmart.sources.warehouse import PARTITION_COLUMN, Warehouse
from tests.support import column, to_dicts, read_data_files

LONG_KEYS = [f"{'x' * 300}/file", "🎁%_." * 70, "looks%+/+continued"]


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def make_partitioned_df(spark, *rows):
    return create_literal_df(
        spark, rows, f"key string, value int, {PARTITION_COLUMN} string"
    )


def collect_contents(df) -> dict:
    rows = to_dicts(df)
    values_by_key = {row["key"]: row["value"] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_multi_table_update_is_atomic(spark, warehouse):
    warehouse.replace("a", make_key_value_df(spark, ("x", 1)))
    with pytest.raises(InterruptedError), warehouse.update() as update:
        update.replace("a", make_key_value_df(spark, ("x", 2)))
        update.replace("b", make_key_value_df(spark, ("y", 2)))
        assert collect_contents(update.read("a")) == {"x": 2}
        assert collect_contents(warehouse.read("a")) == {"x": 1}
        raise InterruptedError
    reopened = Warehouse(spark, warehouse.root).snapshot()
    assert list(reopened) == ["a"]
    assert collect_contents(reopened.read("a")) == {"x": 1}


def test_partitions_are_overwritten_independently_and_read_without_joins(
    spark, warehouse
):
    def overwrite_partitions(rows, cleared_partitions=()):
        with warehouse.update() as update:
            update.replace_parts(
                "t", make_partitioned_df(spark, *rows), cleared_partitions
            )
        return warehouse.snapshot()

    first_snapshot = overwrite_partitions(
        [("kept", 1, "a"), ("gone", 1, "b"), ("back", 1, "c"), (None, 1, "c")]
    )
    overwrite_partitions([(None, 2, "c")], cleared_partitions=["b"])
    overwrite_partitions([])
    last_snapshot = overwrite_partitions([("back", 3, "d")])
    assert collect_contents(last_snapshot.read("t")) == {"kept": 1, None: 2, "back": 3}
    assert collect_contents(last_snapshot.read("t", ["b", "c"])) == {None: 2}
    assert set(first_snapshot.folders()) & set(last_snapshot.folders()) == {
        first_snapshot.folders()[0]
    }
    assert "Join" not in last_snapshot.read("t")._jdf.queryExecution().toString()
    assert len(collect_contents(first_snapshot.read("t"))) == 4


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr("mintmart.sources.warehouse._ROWS_PER_FILE", 10)
    rows = [(str(i), i, "busy" if i > 5 else "quiet") for i in range(100)]
    with warehouse.update() as update:
        update.replace_parts("t", make_partitioned_df(spark, *rows))
        hot_file_count, cold_file_count = (
            len(update.read("t", [partition]).inputFiles())
            for partition in ("busy", "quiet")
        )
    assert hot_file_count > cold_file_count == 1
    assert len(collect_contents(warehouse.read("t"))) == 100


def test_consumer_offset_advances_only_on_commit(spark, warehouse):
    def consume_new_rows(consumer):
        with warehouse.update() as update:
            return collect_contents(update.take_new("t", consumer))

    for row in (("a", 1), ("b", 2)):
        with warehouse.update() as update:
            update.append("t", make_key_value_df(spark, row))
        with pytest.raises(InterruptedError), warehouse.update() as update:
            update.take_new("t", "eager")
            raise InterruptedError
        assert consume_new_rows("eager") == dict([row])
    assert consume_new_rows("eager") == {}
    assert consume_new_rows("late") == {"a": 1, "b": 2}


def test_rejects_schema_mismatch_and_concurrent_writes(spark, warehouse):
    warehouse.replace("t", make_key_value_df(spark))
    with pytest.raises(ValueError), warehouse.update() as update:
        update.append("t", make_key_value_df(spark).drop("value"))
    with pytest.raises(ConcurrentWriteError), warehouse.update() as update:
        update.append("t", make_key_value_df(spark, ("slow", 1)))
        warehouse.replace("t", make_key_value_df(spark, ("fast", 1)))
    assert collect_contents(warehouse.read("t")) == {"fast": 1}


def test_saved_state_returns_latest_version(spark, tmp_path):
    state = SavedState(spark, str(tmp_path / "state"))
    assert state.latest() == (0, None)
    for version in range(9):
        state.write(version, {"é": version})
        assert state.latest() == (version + 1, {"é": version})


def test_object_keys_round_trip_without_escaping_root_directory(spark, tmp_path):
    keys = [
        "plain/file.json",
        "../out",
        "/lead",
        "a//b",
        "_x/.y",
        "50%:ñ\n",
        "log.gz",
        "a%41",
    ]
    keys += LONG_KEYS
    files = {key: f"content of {key}" for key in keys} | {"empty": ""}
    files |= {f"many/{n}/{n}/file": "" for n in range(300)}
    root_dir = tmp_path / "objects"
    objects_df = create_literal_df(
        spark, files.items(), "object_key string, content string"
    )
    assert (
        objects.write_objects(objects_df, str(root_dir))
        == len(files)
        == len(read_data_files(root_dir))
    )
    (root_dir / "_in_progress").write_text("not listed")

    listing_df = objects.list_objects(spark, str(root_dir))
    actual = to_dicts(objects.read_objects(listing_df, str(root_dir)))
    assert {row["object_key"]: row["content"] for row in actual} == files
    assert sum(column(listing_df, "bytes")) == sum(
        len(text.encode()) for text in files.values()
    )
    assert objects.list_objects(spark, str(tmp_path / "absent")).isEmpty()


def test_skewed_source_is_listed_in_parallel(spark, tmp_path):
    small_source_dirs = [f"source={i}/type=T/dt=0/hour=0" for i in range(300)]
    large_source_dirs = [
        f"source=busy/type=T/dt={day}/hour={hour}"
        for day in range(5)
        for hour in range(24)
    ]
    for directory in small_source_dirs + large_source_dirs:
        (tmp_path / "raw/events" / directory).mkdir(parents=True)
        (tmp_path / "raw/events" / directory / "file").touch()
    listing_df = objects.list_objects(spark, str(tmp_path)).filter("path LIKE '%busy%'")
    partition_ids = column(
        listing_df.selectExpr("spark_partition_id() AS task"), "task"
    )
    assert len(partition_ids) == len(large_source_dirs)
    assert len(set(partition_ids)) >= min(4, spark.sparkContext.defaultParallelism)


def test_read_lines_preserves_object_keys(spark, tmp_path):
    keys = [
        "plain/file.json",
        "../out",
        "/lead",
        "a//b",
        "_x/.y",
        "50%:ñ\n",
        "a%41",
        "a+b c=d",
    ]
    keys += LONG_KEYS
    objects_df = create_literal_df(
        spark, [(key, "{}") for key in keys], "object_key string, content string"
    )
    root_dir = str(tmp_path / "the objects")
    objects.write_objects(objects_df, root_dir)
    assert sorted(column(read_lines(spark, root_dir), "object_key")) == sorted(keys)
    assert read_lines(spark, str(tmp_path / "absent")).isEmpty()


@pytest.mark.parametrize(
    ("lines", "count"),
    [
        ([], 1),
        ([b"{}\n", b"{}\n", b"{}"], 3),
        ([b"{}\n", b"[1]\n", b"{}"], 2),
        ([b" \n", b"[\n", b"{},\n", b"{}]"], 1),
    ],
)
def test_large_files_are_split_only_at_json_line_boundaries(lines, count):
    chunks = list(objects.pieces(lines, size=1))
    assert (b"".join(chunks), len(chunks)) == (b"".join(lines), count)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first, second = (session.new_scratch_path(spark, "label") for _ in range(2))
    assert first != second
    assert first.startswith(session.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_journal_jdbc_read_is_partitioned_by_id_range(spark, sample):
    journal_df = read_table(spark, sample, "event_journal")
    load_results = [
        create_literal_df(spark, [(5, 90)], "low bigint, high bigint"),
        journal_df,
    ]
    with mock.patch.object(
        DataFrameReader, "load", side_effect=load_results
    ) as mock_load:
        result_df = read_journal(
            spark, "jdbc:postgresql://journal.invalid/db", "events", connections=4
        )
    options = mock_load.call_args.kwargs
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        5,
        91,
        4,
    )
    assert result_df.dtypes == journal_df.dtypes
