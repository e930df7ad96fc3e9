"""Helpers for preparing and distributing documents for Spark expressions and Python tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

_MIN_SPLIT_BYTES = 4 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, partitioned to use all cores."""
    return spread(
        docs.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
        )
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which for files is their size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for its scan to produce one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def slices(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` plus one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        slice_ids = (np.cumsum(row_sizes) - row_sizes) // max_bytes
        _, offsets, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for offset, count in zip(offsets, counts):
            yield batch.slice(offset, count)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return the raw bytes of each string without decoding them."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def broadcast_with_worker_cache[T](
    spark: SparkSession, factory: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Broadcast plain data and return a getter caching ``factory(source)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_build
