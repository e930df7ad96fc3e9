"""Collect task metrics for the Spark jobs run by a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics that is populated when the block exits.

    The keys are ``read_rows`` (input records), ``shuffled_rows`` (shuffle records written)
    and ``most_rows`` (maximum shuffle records read by a single task).
    """
    metrics = Counter()
    prior_stages = _list_stages(spark)
    last_stage_id = prior_stages.head().stageId() if prior_stages.nonEmpty() else -1
    yield metrics
    stages = _list_stages(spark).iterator()
    store = spark.sparkContext._jsc.sc().statusStore()
    while stages.hasNext() and (stage := stages.next()).stageId() > last_stage_id:
        metrics["read_rows"] += stage.inputRecords()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        tasks = store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks() + 1
        ).iterator()
        while stage.shuffleReadRecords() and tasks.hasNext():
            records_read = (
                tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
            metrics["most_rows"] = max(metrics["most_rows"], records_read)


def _list_stages(spark: SparkSession):
    """Return the stages recorded so far, newest first."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    return sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
