"""Test that results are unchanged when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from fleetledger.llm.queries import nearest_embeddings, shard_manifest
from tests.comparing import assert_same_rows


@contextmanager
def losing_shuffles(spark, every_seconds):
    """Periodically unregister shuffle output to force Spark to recompute it."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(every_seconds):
            tracker.removeOutputsOnExecutor(
                spark.sparkContext.getConf().get("spark.executor.id")
            )

    fault_thread = threading.Thread(target=drop_shuffle_outputs)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, shard_manifest, nearest_embeddings]
)
def test_results_are_unchanged_after_stage_recomputation(spark, sample_dir, job):
    expected = job(spark, sample_dir).toArrow()
    with losing_shuffles(spark, every_seconds=0.7):
        assert_same_rows(job(spark, sample_dir).toArrow(), expected)
