"""Tests that incremental tables match a full build regardless of batching, failures or reruns."""

import random
from pathlib import Path

from mintmart.incremental import maintained, tables
from mintmart.incremental.tables import TABLES, merge_events, merge_loaded
from mintmart.ingest.raw_table import append_events
from mintmart.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    card,
    column,
    to_dicts,
    make_input_df,
    order,
    shuffle_write_bytes,
    stopped_at,
)

NOTE_BYTES = 40_000


def measure_shuffled_payloads(spark, warehouse, table, ids, timestamp) -> float:
    """Merge orders padded with random notes and return shuffle writes in units of NOTE_BYTES."""
    notes = {n: random.Random(n).randbytes(NOTE_BYTES // 2).hex() for n in ids}
    rows = [order(f"o{n}", timestamp, note=note) for n, note in notes.items()]
    bytes_before = shuffle_write_bytes(spark)
    merge_events(make_input_df(spark, "raw_events", rows), warehouse, [table.name])
    return (shuffle_write_bytes(spark) - bytes_before) / NOTE_BYTES


def test_incremental_batches_match_full_build(spark, warehouse, tmp_path):
    rows = list(EDGE_CASE_ROWS["raw_events"])
    full_build = Warehouse(spark, str(tmp_path / "at-once"))
    merge_events(make_input_df(spark, "raw_events", rows), full_build, TABLES)

    random.Random(7).shuffle(rows)
    for batch in (rows[:25], rows[15:]):
        merge_events(make_input_df(spark, "raw_events", batch), warehouse, TABLES)
    for name in TABLES:
        assert_same_rows(warehouse.read(name), full_build.read(name))


def test_merge_is_retryable_and_idempotent(spark, warehouse):
    revenue_table = tables.DAILY_SKU_REVENUE.name
    merge_events(
        make_input_df(spark, "raw_events", [order("a", "2024-01-01T00:00:00")]),
        warehouse,
        [revenue_table],
    )
    correction_df = make_input_df(
        spark, "raw_events", [order("a", "2024-01-02T00:00:00", sku="sku-2")]
    )
    with stopped_at("mintmart.incremental.maintained.Derived.refresh"):
        merge_events(correction_df, warehouse, [revenue_table])
    assert column(warehouse.read(tables.FCT_ORDERS.name), "sku") == ["sku-1"]

    # The revenue table is not requested here, but it already exists, so it must be refreshed too.
    merge_events(correction_df, warehouse, [tables.FCT_ORDERS.name])
    assert column(warehouse.read(revenue_table), "sku") == ["sku-2"]

    manifest_dir = Path(warehouse.root.removeprefix("file:"), "_manifest")
    manifests_before = set(manifest_dir.iterdir())
    merge_events(correction_df, warehouse, [revenue_table])
    assert set(manifest_dir.iterdir()) == manifests_before


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    def merge_orders(rows):
        with warehouse.update() as update:
            return tables.FCT_ORDERS.refresh(
                update, make_input_df(spark, "raw_events", rows)
            )

    existing_rows = [
        order(name, f"2024-01-0{day}T00:00:00")
        for day, name in enumerate("abcd", start=2)
    ]
    merge_orders([*existing_rows, order(None, None)])
    older = order("b", "2024-01-01T00:00:00")
    newer = order("c", "2024-02-01T00:00:00")
    changed_days = merge_orders(
        [
            existing_rows[0],
            older,
            newer,
            order("e", None),
            order(None, None, quantity=2),
        ]
    )
    assert changed_days == {"2024-01-04", "2024-02-01", "2024-03-05"}
    actual = to_dicts(warehouse.read(tables.FCT_ORDERS.name))
    assert sorted(
        (row["order_ts"].day, row["quantity"], row["event_id"]) for row in actual
    ) == [
        (1, 1, "c"),
        (2, 1, "a"),
        (3, 1, "b"),
        (5, 1, "d"),
        (5, 1, "e"),
        (5, 2, None),
    ]


def test_folder_and_job_counts_do_not_grow_across_runs(spark, warehouse):
    def run_merge(*rows):
        jobs_before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        merge_events(
            make_input_df(spark, "raw_events", rows),
            warehouse,
            [tables.HOURLY_SKU_REVENUE.name],
        )
        job_count = (
            spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - jobs_before
        )
        return job_count, set(warehouse.snapshot().folders())

    _, initial_folders = run_merge(
        *(order(f"o{day}", f"2024-01-0{day}T00:00:00") for day in (1, 2, 3))
    )
    runs = [run_merge(order("o3", f"2024-01-03T0{hour}:00:00")) for hour in range(1, 6)]
    assert runs[-1][0] <= runs[0][0] + 1
    for _, folders in runs:
        assert len(folders) == len(initial_folders)
        assert {folder.rpartition("=")[2] for folder in folders - initial_folders} == {
            "2024-01-03"
        }


def test_full_key_generation_is_read_but_never_rewritten(spark, warehouse, monkeypatch):
    def merge_and_list_key_folders(rows):
        merge_events(
            make_input_df(spark, "raw_events", rows),
            warehouse,
            [tables.FCT_ORDERS.name],
        )
        return {
            folder for folder in warehouse.snapshot().folders() if "_keys/" in folder
        }

    monkeypatch.setattr(maintained, "_GENERATION_KEYS", 20)
    full_generation = merge_and_list_key_folders(
        [order(f"a{n}", "2024-01-01T00:00:00") for n in range(20)]
    )
    assert full_generation < merge_and_list_key_folders(
        [order(f"b{n}", "2024-01-02T00:00:00") for n in range(20)]
    )
    assert full_generation < merge_and_list_key_folders(
        [order(name, "2024-01-03T00:00:00") for name in ("a0", "b0")]
    )
    assert full_generation < merge_and_list_key_folders(
        [order("a0", "2024-01-04T00:00:00")]
    )
    days = [ts.day for ts in column(warehouse.read(tables.FCT_ORDERS.name), "order_ts")]
    assert sorted(days) == [1] * 19 + [2] * 19 + [3, 4]


def test_events_with_new_keys_skip_the_join(spark, warehouse, as_if_large):
    table = tables.DAILY_SKU_REVENUE
    measure_shuffled_payloads(
        spark, warehouse, table, range(100), "2024-01-01T00:00:00"
    )
    # Incoming rows are shuffled for deduplication, and all rows are shuffled for the write.
    assert (
        measure_shuffled_payloads(
            spark, warehouse, table, range(99, 199), "2024-01-01T01:00:00"
        )
        < 350
    )
    assert column(warehouse.read(table.name), "orders") == [199]


def test_unchanged_rows_in_large_partitions_are_shuffled_only_for_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("mintmart.sources.warehouse._ROWS_PER_FILE", 200)
    table = tables.FCT_ORDERS
    shuffled_payloads = []
    file_counts = []
    measure_shuffled_payloads(
        spark, warehouse, table, range(100), "2024-01-01T00:00:00"
    )
    for run in range(1, 5):
        timestamp = f"2024-01-01T0{run}:00:00"
        shuffled_payloads.append(
            measure_shuffled_payloads(
                spark, warehouse, table, [run, 99 + run], timestamp
            )
        )
        file_counts.append(len(warehouse.read(table.name).inputFiles()))
    assert max(shuffled_payloads[:3]) < 50 and max(file_counts) <= 4
    hours = [ts.hour for ts in column(warehouse.read(table.name), "order_ts")]
    assert sorted(hours) == [0] * 96 + [1, 1, 2, 2, 3, 3, 4, 4]


def test_card_updates_propagate_to_enriched_orders(spark, warehouse):
    enriched_table = tables.ORDERS_WITH_CARDS.name
    runs = [
        (order("o", "2024-01-01T00:00:00"), (False, None)),
        (card("c", "2024-01-02T00:00:00"), (True, "Team One")),
        (card("c", "2024-01-03T00:00:00", sku="sku-2"), (False, None)),
    ]
    for row, expected in runs:
        merge_events(
            make_input_df(spark, "raw_events", [row]), warehouse, [enriched_table]
        )
        (actual,) = to_dicts(warehouse.read(enriched_table))
        assert (actual["has_card"], actual["team_name"]) == expected


def test_merges_loaded_rows_and_backfills_new_table(spark, warehouse):
    for row, table in (
        (order("a", None), tables.FCT_ORDERS),
        (order("b", None), tables.EVENTS),
    ):
        with warehouse.update() as update:
            append_events(update, make_input_df(spark, "raw_events", [row]))
        merge_loaded(warehouse, [table.name])
    for table in (tables.FCT_ORDERS, tables.EVENTS):
        assert sorted(column(warehouse.read(table.name), "event_id")) == ["a", "b"]
