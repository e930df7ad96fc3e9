"""Spark session utilities."""

import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import astuple
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Config for new sessions. Daily jobs run many small plans, so keep planning and codegen cheap.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_STEPS = 8


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """A thread-safe, reference-counted version of :func:`settings`.

    The first context to enter applies the settings and the last to exit restores them, so threads
    can run concurrently without resetting a setting that another still needs.
    """

    def __init__(self, values: Mapping[str, str]):
        self._values = values
        self._lock = threading.Lock()
        self._users: Counter[str] = Counter()
        self._restore: defaultdict[str, ExitStack] = defaultdict(ExitStack)

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        session_id = spark._jsparkSession.sessionUUID()
        with self._lock:
            if not self._users[session_id]:
                self._restore[session_id].enter_context(settings(spark, self._values))
            self._users[session_id] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users[session_id] -= 1
                if not self._users[session_id]:
                    self._restore.pop(session_id).close()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same executors and settings but a fresh, empty catalog.

    ``newSession`` would share the existing catalog.
    """
    conf = spark.conf
    options = {
        key: value for key, value in conf.getAll.items() if conf.isModifiable(key)
    }
    options["spark.sql.catalogImplementation"] = "in-memory"
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    return SparkSession(
        spark.sparkContext, session_class(spark.sparkContext._jsc.sc(), options)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in a thread pool. Useful when each step uses only a few cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_report_df(spark: SparkSession, reports: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from job report dataclasses using :func:`create_small_df`."""
    return create_small_df(spark, map(astuple, reports), schema)
