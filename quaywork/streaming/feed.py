"""File stream sources and helpers shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quaywork.catalog.staged import StagedAppends
from quaywork.catalog.tables import create_table, read_table, sql_name
from quaywork.errors import DestinationExists
from quaywork.operators.merge import ConflictResolver, merge_into
from quaywork.progress import StepCallback, log_step
from quaywork.session import settings
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location

BatchWriter = Callable[[DataFrame, int], None]

# By default Spark ignores files a week older than the newest. Raise the limit so none are skipped.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamRun:
    """Runtime configuration for a streaming job.

    ``checkpoint`` is the checkpoint directory, which is tied to the job's output tables.
    Without ``interval``, the job processes the input available at startup and then stops. With a
    trigger interval such as ``"1 minute"``, it polls for new files until stopped. Jobs that write
    per micro-batch report ``batch_written`` to ``on_step`` before the batch is committed.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    on_step: StepCallback = log_step

    def read(self, spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
        """Read a directory of incoming Parquet files as a stream."""
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(Location(spark, feed).required().literal)

    def claim(self, spark: SparkSession, *tables: str) -> None:
        """Raise ``DestinationExists`` if the checkpoint is empty but any table already has rows.

        Batch IDs would restart at 0, so new batches would be mistaken for replays of old ones.
        """
        if Location(spark, self.checkpoint).names():
            return
        for table in tables:
            exists = spark.catalog.tableExists(sql_name(table))
            if exists and not read_table(spark, table).isEmpty():
                raise DestinationExists(
                    f"{table} has rows, but {self.checkpoint} has no progress"
                )

    def append_to_tables(
        self,
        stream_df: DataFrame,
        route_rows: Callable[[DataFrame], dict[str, DataFrame]],
        partition_by: str,
    ) -> None:
        """Append a stream exactly once to regular partitioned tables that other jobs can also use.

        ``route_rows`` takes a DataFrame and returns the rows to append, keyed by table name.
        """
        spark, appenders = stream_df.sparkSession, {}
        for table, table_df in route_rows(stream_df).items():
            create_table(spark, table, table_df.schema, [partition_by])
            appenders[table] = StagedAppends(spark, table, partition_by)
        journal = Journal(spark, (Location(spark, self.checkpoint) / "staged").uri)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table, table_df in route_rows(batch_df).items():
                appenders[table].append(table_df, journal, f"{table}.{batch_id}")

        self.for_each_batch(stream_df, write_batch)

    def for_each_batch(self, df: DataFrame, write_fn: BatchWriter) -> None:
        """Call ``write_fn`` with each micro-batch and its ID. The callback must be idempotent."""
        _await_termination(self._batch_writer(df, write_fn).start())

    def for_each_update(
        self, df: DataFrame, write_fn: BatchWriter, state_partitions: int
    ) -> None:
        """Run like :meth:`for_each_batch`, passing only the updated rows of a streaming aggregate.

        Each state partition writes files in every batch, so use few partitions for small state.
        """
        with settings(
            df.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
        ):
            query = self._batch_writer(df, write_fn).outputMode("update").start()
        _await_termination(query)

    def _batch_writer(self, df: DataFrame, write_fn: BatchWriter) -> DataStreamWriter:
        def write_and_report(batch_df: DataFrame, batch_id: int) -> None:
            write_fn(batch_df, batch_id)
            self.on_step("batch_written", str(batch_id))

        checkpoint_dir = Location(df.sparkSession, self.checkpoint) / "query-0"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", checkpoint_dir.uri
        ).trigger(**trigger)
        return writer.foreachBatch(write_and_report)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID as a ``batch_id`` column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def upsert_batch(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
    resolver: ConflictResolver,
) -> list:
    """Idempotently upsert a batch containing one row per key into ``table``.

    Each stored row tracks the last ``batch_id`` applied to it, so replaying a batch has no effect.
    Returns the affected partitions.
    """

    def resolve_if_newer(stored: Column, incoming: Column) -> Column:
        merged = resolver(stored, incoming).withField("batch_id", incoming.batch_id)
        return F.when(stored.batch_id >= incoming.batch_id, stored).otherwise(merged)

    return merge_into(df, table, keys, partition_col, resolve=resolve_if_newer)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
