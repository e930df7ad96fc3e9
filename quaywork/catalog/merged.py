"""Merge-on-read tables with one row per key, where write cost scales with the size of the change.

Changes are appended to the table ``<name>_changes``, and the view ``<name>`` merges them by key at
read time. Once they make up a large enough share of the table, they are compacted into a *base*.
Each batch of changes and each base is one ``segment`` partition: batch n is segment 2n, and a base
compacted through batch n is segment 2n + 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    create_table,
    describe,
    drop_partitions,
    list_partition_values,
    read_table,
    replace_partitions,
    sql_name,
)
from quaywork.errors import IncompatibleTableError
from quaywork.operators.lookup import prefilter_by_keys
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

_MIN_BATCHES_TO_COMPACT = 8
_MAX_UNCOMPACTED_BATCHES = 512


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table defined by SQL expressions.

    ``combine`` maps each stored column to an aggregate that must be safe to reapply to its own
    output and may order by ``segment``. Merged rows that fail the ``keep`` predicate are treated
    as deleted, and the view selects the ``shown`` expressions from the remaining rows.
    """

    spark: SparkSession
    name: str
    key: str
    combine: Mapping[str, str]
    shown: Sequence[str]
    keep: str = "true"

    @property
    def changes_table(self) -> str:
        return f"{self.name}_changes"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(sql_name(self.changes_table))

    def add(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch with at most one change per key. Idempotent when ``batch_id`` is given."""
        if not self.exists():
            if self.spark.catalog.tableExists(sql_name(self.name)):
                raise IncompatibleTableError(f"{self.name} is another kind of table")
            schema = _with_segment(changes, 0).schema
            create_table(self.spark, self.changes_table, schema, ["segment"])
        base, batches = self._segments()
        segment = 2 * (max([base, *batches]) // 2 + 1 if batch_id is None else batch_id)
        if segment > base:
            self._write(changes, segment)
            batches = sorted({*batches, segment})
        if self._is_worth_folding(base, batches):
            self._write(self.combined(), batches[-1] + 1)
            base = batches[-1] + 1
        self._show(base)

    def combined(self) -> DataFrame:
        """Return the current merged values of the stored columns for every key."""
        self.spark.catalog.refreshTable(sql_name(self.changes_table))
        return self.spark.sql(self._combining(self._segments()[0]))

    def combined_for(
        self, lookup_keys: MaterializedFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return :meth:`combined` rows for at least the integer ``lookup_keys`` and the null key.

        Other keys are prefiltered during the scan, before any shuffle, though some may remain.
        """
        changes = read_table(self.spark, self.changes_table)
        null_key_df = changes.filter(F.isnull(self.key))
        filtered_df = prefilter_by_keys(changes, lookup_keys, self.key, scratch).union(
            null_key_df
        )
        return self.spark.sql(
            self._combining(self._segments()[0], "{rows}"), rows=filtered_df
        )

    def _segments(self) -> tuple[int, list[int]]:
        """Return the latest base segment (-1 if none) and the batch segments after it."""
        segments = sorted(
            map(int, list_partition_values(self.spark, self.changes_table))
        )
        base = max((segment for segment in segments if segment % 2), default=-1)
        return base, [segment for segment in segments if segment > base]

    def _is_worth_folding(self, base: int, batches: list[int]) -> bool:
        if len(batches) < _MIN_BATCHES_TO_COMPACT:
            return False
        table_dir = describe(self.spark, self.changes_table).location
        base_dir = table_dir / f"segment={base if base > 0 else batches[0]}"
        return (
            len(batches) >= _MAX_UNCOMPACTED_BATCHES
            or table_dir.size() >= 1.5 * base_dir.size()
        )

    def _write(self, rows: DataFrame, segment: int) -> None:
        segment_df = _with_segment(rows, segment)
        replace_partitions(segment_df, self.changes_table, ["segment"], regroup=False)

    def _combining(self, base: int, source: str | None = None) -> str:
        source = source or sql_name(self.changes_table)
        aggregates = ", ".join(
            f"{sql} AS {column}" for column, sql in self.combine.items()
        )
        return (
            f"SELECT * FROM (SELECT {self.key}, {aggregates} FROM {source}"
            f" WHERE segment = {base} OR segment > {base} AND segment % 2 = 0"
            f" GROUP BY {self.key}) WHERE {self.keep}"
        )

    def _show(self, base: int) -> None:
        """Atomically point the view at ``base``, and only then drop the superseded segments."""
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(sql_name(self.name)) else "CREATE"
        )
        query = f"SELECT {', '.join(self.shown)} FROM ({self._combining(base)})"
        self.spark.sql(f"{ddl_command} VIEW {sql_name(self.name)} AS {query}")
        if base > 0:
            segments = list_partition_values(self.spark, self.changes_table)
            drop_partitions(
                self.spark, self.changes_table, [s for s in segments if int(s) < base]
            )


def _with_segment(rows: DataFrame, segment: int) -> DataFrame:
    return rows.withColumn("segment", F.lit(segment).cast("long"))
