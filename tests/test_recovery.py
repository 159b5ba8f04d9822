"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from casework.plans.ingestion.scans import scan_requests
from casework.plans.matching.pairs import match_one_to_one
from casework.plans.runs.end_to_end import incremental_run
from tests.compare import assert_results_equal, run_reference_sql


@contextmanager
def losing_shuffles(spark):
    """Drop each new shuffle's output once on completion. Yield the set of recomputed shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    dropped = set()
    recomputed = set()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def is_complete(shuffle_id: int) -> bool:
        missing = tracker.findMissingPartitions(shuffle_id)
        return missing.isDefined() and missing.get().isEmpty()

    def drop_completed_shuffles(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in filter(
                is_complete, get_shuffle_ids() - existing_ids - recomputed
            ):
                if shuffle_id in dropped:
                    recomputed.add(shuffle_id)
                else:
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    dropped.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_completed_shuffles, get_shuffle_ids())
        try:
            yield recomputed
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize("job", [incremental_run, match_one_to_one, scan_requests])
def test_recomputing_lost_shuffles_gives_same_result(spark, job, city_dir):
    with losing_shuffles(spark) as recomputed:
        result = job(spark, city_dir).toArrow()
    assert recomputed
    assert_results_equal(result, run_reference_sql(job, city_dir))
