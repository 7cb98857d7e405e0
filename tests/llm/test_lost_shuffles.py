"""Tests that results are unchanged when shuffle files are lost mid-job, as on executor failure."""

import threading
import time
from contextlib import contextmanager

import pytest

import corpus_pipeline
from mintmart.llm import queries
from tests.llm.support import row_multiset


@contextmanager
def losing_shuffle_files(spark):
    """Repeatedly report the only host as lost to the scheduler, invalidating all shuffle output.

    The interval grows exponentially so that a stage of any duration eventually completes.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )
            interval_seconds *= 1.2

    injector_thread = threading.Thread(target=inject_worker_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def test_shuffle_loss_reruns_completed_tasks(spark):
    call_count = spark.sparkContext.accumulator(0)
    shuffled_rdd = (
        spark.sparkContext.range(4).keyBy(lambda _: call_count.add(1)).partitionBy(2)
    )
    assert (shuffled_rdd.count(), shuffled_rdd.count(), call_count.value) == (4, 4, 4)
    with losing_shuffle_files(spark):
        time.sleep(2)
    assert (shuffled_rdd.count(), call_count.value) == (4, 8)


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.benchmark_contamination,
        queries.license_scan,
        queries.quality_scores,
        queries.simhash_groups,
        queries.token_counts,
        queries.shuffled_shards,
        queries.embedding_groups,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_shuffle_loss_does_not_affect_results(spark, sample, query):
    def run_query():
        return sorted(row_multiset(query(spark, sample)).elements())

    expected = run_query()
    with losing_shuffle_files(spark):
        actual = run_query()
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == pytest.approx(expected_row, rel=1e-5)
