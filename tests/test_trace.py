"""Test event tracing across layers against a row-by-row reference implementation."""

import math
from collections import defaultdict

from mintmart.models.staging import STAGING_MODELS
from mintmart.quality import queries
from tests import by_hand
from tests.support import assert_same_rows, at


def test_every_id_is_traced_to_its_furthest_layer(spark, folder, table):
    occurrences_by_id = defaultdict(lambda: {"broker": [], "bronze": [], "raw": []})
    for row in by_hand.canonical_events(table("broker_batches")):
        occurrences_by_id[row["carried_id"]]["broker"].append(row["ingested_at"])
    for file in table("bronze_files"):
        for row in by_hand.expected_raw_rows([file]):
            occurrences_by_id[row["event_id"]]["bronze"].append(file["landed_at"])
    for row in table("raw_events"):
        occurrences_by_id[row["event_id"]]["raw"].append(row["event_type"])
    del occurrences_by_id[None]

    def build_expected_trace(event_id, occurrences):
        is_staged = any(
            model.event_type in occurrences["raw"] for model in STAGING_MODELS.values()
        )
        furthest_layer = (
            "staging"
            if is_staged
            else [name for name in occurrences if occurrences[name]][-1]
        )
        waiting_seconds = None
        if furthest_layer in ("broker", "bronze"):
            waiting_seconds = math.floor(
                (at("2024-07-03") - min(occurrences[furthest_layer])).total_seconds()
            )
        return {
            "event_id": event_id,
            **{f"{name}_copies": len(values) for name, values in occurrences.items()},
            "furthest_layer": furthest_layer,
            "first_received_at": min(occurrences["broker"], default=None),
            "first_landed_at": min(occurrences["bronze"], default=None),
            "waiting_seconds": waiting_seconds,
        }

    expected = [build_expected_trace(*entry) for entry in occurrences_by_id.items()]
    assert_same_rows(queries.trace_events_across_layers(spark, folder), expected)
