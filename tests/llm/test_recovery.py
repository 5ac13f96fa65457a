"""Tests that operators return the same rows after a simulated executor loss drops shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from starwright.llm.exact_dedup import find_exact_copies
from starwright.llm.mixing import mix_sources
from starwright.llm.queries import packing_layout
from tests.llm.corpora import generate_words
from tests.support import bag, create_df


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each job, yielding the set of affected job IDs."""
    sc = spark.sparkContext
    affected_job_ids = set()
    stop_event = Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()


def count_retried_stages(spark: SparkSession, job_ids: set[int]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    return sum(
        info.currentAttemptId > 0
        for info in filter(None, map(tracker.getStageInfo, stage_ids))
    )


def create_corpus_df(spark: SparkSession) -> DataFrame:
    rows = [
        (i, " ".join(generate_words(i % 70, 40 + i % 70)), f"site{i % 9 // 4}")
        for i in range(300)
    ]
    return create_df(spark, "doc_id bigint, text string, source string", rows)


@pytest.mark.parametrize("operator", [find_exact_copies, mix_sources, packing_layout])
def test_results_are_unchanged_after_shuffle_output_loss(shuffling, operator):
    expected = bag(operator(create_corpus_df(shuffling)))
    with losing_shuffles(shuffling) as affected_job_ids:
        assert bag(operator(create_corpus_df(shuffling))) == expected
    assert count_retried_stages(shuffling, affected_job_ids)
