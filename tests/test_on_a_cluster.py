"""Test cluster-specific conditions: executor loss and storage URIs with a scheme and authority."""

import threading
from contextlib import contextmanager

import pytest

from quaywork.queries import all_queries
from quaywork.queries.plain_sql import plain_sql
from quaywork.session import settings
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


@contextmanager
def losing_shuffle_output(spark, losses: int):
    """Simulate executor loss by unregistering all shuffle output while stages are running.

    Yields the list of affected stage IDs.
    """
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    tracker = sc.statusTracker()
    stop_event = threading.Event()
    affected_stage_ids = []

    def has_just_started(stage_id: int) -> bool:
        stage = tracker.getStageInfo(stage_id)
        return bool(stage) and 0 < stage.numCompletedTasks < stage.numTasks // 4

    def inject_shuffle_loss() -> None:
        while len(affected_stage_ids) < losses and not stop_event.wait(0.01):
            if stage_ids := [
                s
                for s in tracker.getActiveStageIds()
                if s not in affected_stage_ids and has_just_started(s)
            ]:
                affected_stage_ids.extend(stage_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    ["history_merge_corrections", "ingest_and_publish", "txn_number_gaps"],
)
def test_query_recovers_from_executor_loss(spark, awkward_dir, name):
    many_tasks_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_tasks_conf), losing_shuffle_output(
        spark, losses=6
    ) as affected_stage_ids:
        result = QUERIES[name](spark, str(awkward_dir)).toArrow()
    stages = map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    assert any(stage.currentAttemptId > 0 for stage in stages if stage)
    assert_matches_sql(result, awkward_dir, plain_sql(QUERIES[name]))
