"""Repartition DataFrames and inspect their partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.operators.counting import union_all
from quaywork.session import SharedSettings
from quaywork.storage.location import Location

_MERGE_GROUPS = 256
_SMALL_INPUT_BYTES = 16 * 1024 * 1024
_MAX_STAGED_SPLITS = 16
_COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

# ``with staged_split_settings(spark):`` stops Spark from collapsing a union of single partitions.
staged_split_settings = SharedSettings({"spark.sql.unionOutputPartitioning": "false"})


def resize_partitions(
    rows: DataFrame,
    num_partitions: int,
    *,
    shuffle: bool = True,
    staging: Location | None = None
) -> DataFrame:
    """Repartition rows evenly into ``num_partitions`` partitions, or coalesce to at most that many.

    Repartitioning is round-robin, so duplicate or skewed values cannot unbalance it. Coalescing
    (``shuffle=False``) avoids a shuffle but does not even out partition sizes.

    A low partition count means large partitions. Given a new ``staging`` directory, their rows are
    redistributed through compact Parquet files, so each task reads several times less data than
    it would from a shuffle. Evaluate that result within ``staged_split_settings``.
    """
    if num_partitions < 1:
        raise ValueError("at least one partition is needed")
    if shuffle and staging and num_partitions <= _MAX_STAGED_SPLITS:
        return _repartition_via_files(rows, num_partitions, staging)
    return (
        rows.repartition(num_partitions) if shuffle else rows.coalesce(num_partitions)
    )


def partition_sizes(rows: DataFrame) -> DataFrame:
    """Return the ``partition_no`` and ``row_count`` of each non-empty partition."""
    partition_ids = rows.select(F.spark_partition_id().alias("partition_no"))
    return partition_ids.groupBy("partition_no").agg(F.count("*").alias("row_count"))


def count_rows_per_file(rows: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``row_count`` of each file that contributes rows to a scan."""
    by_file = rows.groupBy(F.col("_metadata.file_name").alias("file_name"))
    return by_file.agg(F.count("*").alias("row_count"))


def worth_regrouping(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a scan should be shuffled by its partition columns before a partitioned write.

    Small inputs are always shuffled, which is cheap and spreads the output files across tasks.
    Large inputs are profiled by reading only the partition columns. If each task writes to few
    partitions, as when the input is already partitioned or sorted that way, a shuffle gains nothing.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not partition_by or int(str(size_bytes)) < _SMALL_INPUT_BYTES:
        return bool(partition_by)
    task_values = rows.select(F.spark_partition_id(), F.struct(*partition_by)).toDF(
        "task", "value"
    )
    counts = F.count("*"), F.count_distinct("task"), F.count_distinct("value")
    num_files, num_tasks, num_values = task_values.distinct().agg(*counts).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return num_files > 2 * (num_tasks + num_values) or 2 * num_tasks < min(
        cores, num_values
    )


def partial_sketches(
    rows: DataFrame, group_by: Sequence[str], *sketches: Column
) -> DataFrame:
    """Pre-aggregate ``sketches`` into at most a few hundred rows per group, for a final merge.

    A single-stage aggregation would leave one task to merge the sketches from all other tasks.
    """
    salted = rows.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    return salted.groupBy(*group_by, "merge_group").agg(*sketches).drop("merge_group")


def merge_sketches(partials: DataFrame, *merge_exprs: Column) -> DataFrame:
    """Merge sketches into one row. Empty input yields no rows, as a merge needs at least one sketch."""
    return partials.groupBy(F.lit(True).alias("whole")).agg(*merge_exprs).drop("whole")


def _repartition_via_files(
    rows: DataFrame, num_partitions: int, staging: Location
) -> DataFrame:
    row_index = F.monotonically_increasing_id() % (1 << 33)
    with_split_id = rows.withColumn(
        "dealt_share_no", (row_index + F.spark_partition_id()) % num_partitions
    )
    with_split_id.write.options(**_COMPACT_PARQUET).partitionBy(
        "dealt_share_no"
    ).parquet(staging.uri)
    reader = rows.sparkSession.read.schema(rows.schema)
    splits = [
        reader.parquet((staging / name).literal).coalesce(1) for name in staging.names()
    ]
    return union_all(splits) if splits else rows.limit(0)
