"""Exactly-once appends that are safe to interrupt and retry.

Rows are first written to a hidden staging directory under the table, and its path is recorded in a
journal. The append then moves the staged files into their partitions. Each file is either moved or
still pending, so a retry completes the append without rewriting or duplicating data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quaywork.catalog.tables import (
    TableInfo,
    add_partitions,
    to_storage_format,
    describe_partitioned,
    align_to_table_schema,
)
from quaywork.errors import IncompatibleTableError
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location, TempFolder, move_in_batches

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")


class StagedAppends:
    """Stage and commit exactly-once appends to a table with a single partition column."""

    def __init__(self, spark: SparkSession, name: str, partition_by: str):
        self._name = name
        self.table: TableInfo = describe_partitioned(spark, name, [partition_by])
        if self.table.file_format.lower() not in _FILE_FORMATS:
            raise IncompatibleTableError(
                f"files cannot be moved into {name}, which is not made of files"
            )

    def write(self, rows: DataFrame, staged: Location) -> None:
        """Write rows to a new staging directory in the table's format, matching columns by name."""
        output_df = to_storage_format(
            align_to_table_schema(rows, self._name), self._name, self.table
        )
        options = {
            key: value for key, value in self.table.options.items() if key != "path"
        }
        writer = output_df.write.format(self.table.file_format).options(**options)
        writer.partitionBy(*self.table.partition_by).save(staged.uri)

    def move(
        self,
        staged: Location,
        partitions: Sequence[str],
        on_move: Callable[[], None] | None = None,
    ) -> None:
        """Move the pending files of ``partitions`` into the table and register the partitions."""
        moves = []
        for partition in partitions:
            source, target = (
                staged / partition,
                (self.table.location / partition).make_folder(),
            )
            # Object stores move by copy and delete, so a crash can leave a file in both places.
            pending_files = (
                name for name in source.names() if not (target / name).exists()
            )
            moves += [(source / name, target / name) for name in pending_files]
        for _ in move_in_batches(moves):
            if on_move:
                on_move()
        add_partitions(staged.spark, self.table.storage, partitions)

    def append(self, rows: DataFrame, journal: Journal, idempotency_key: str) -> None:
        """Append ``rows``, or resume the earlier append if the journal has ``idempotency_key``."""
        if idempotency_key in journal:
            staged = self.table.location / journal[idempotency_key]
            self.move(staged, staged.names())
            return
        with TempFolder(self.table.location, "_staged-") as temp_dir:
            staged = temp_dir / "rows"
            self.write(rows, staged)
            temp_dir.keep_on_failure()
            journal.record(idempotency_key, f"{temp_dir.name}/{staged.name}")
            self.move(staged, staged.names())
