"""The daily history cycle: stage, append and export the day's file, then archive old partitions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    describe,
    describe_partitioned,
    list_partition_values,
    read_table,
)
from quaywork.catalog.text_tables import TextTable
from quaywork.functions.dates import TimestampFormat
from quaywork.functions.numbers import amount_sum
from quaywork.operators.date_states import compute_partition_stats
from quaywork.operators.reconcile import require_equal
from quaywork.plans.history.loads import append_staged
from quaywork.plans.history.maintenance import archive_expired
from quaywork.plans.transfers.exports import export_changed_dates
from quaywork.progress import StepCallback, log_step
from quaywork.schemas import HISTORY, TRANSACTION
from quaywork.session import Result
from quaywork.sources.parquet import read_parquet
from quaywork.sources.plain_text import parse_plain_text
from quaywork.sources.transactions import date_folder_name, list_load_dates
from quaywork.storage.journal import Journal, Ledger
from quaywork.storage.location import Location


@dataclass(frozen=True)
class DayReport:
    """The state of the landing folder, history table and archive at the end of a daily run."""

    load_dt: str
    waiting_files: int
    staged_rows: int
    exported_rows: int
    partition_count: int
    live_rows: int
    live_amount: float | None
    archived_rows: int


def run_history_cycle(
    spark: SparkSession,
    source_root: str,
    staging_table: str,
    history_table: str,
    export_root: str,
    archive_root: str,
    journal: str,
    load_dt: date,
    *,
    keep_days: int = 30,
    on_step: StepCallback = log_step,
) -> DayReport:
    """Move the day's file into staging, append and export it, and archive expired partitions.

    The history table must exist and be partitioned by ``load_dt``; its definition is not changed.
    Each completed step is checkpointed in the ``journal`` folder, and a failure aborts the run.
    A rerun skips completed steps. Incomplete earlier runs are resumed first, since staging may
    hold the only copy of their input file. The journal also caches per-partition totals, so the
    report scans only partitions whose files have changed.

    Reports the steps ``begun``, ``staged``, ``appended``, ``exported``, ``archived`` and ``done``.
    """
    describe_partitioned(spark, history_table, ["load_dt"])
    staging = TextTable(spark, staging_table, TRANSACTION)
    staging.create()
    step_journal = Journal(spark, journal)
    stats_cache = Ledger(spark, f"{journal}/_counted")
    source = Location(spark, source_root)
    archive = Location(spark, archive_root).make_folder()
    cycle = _HistoryCycle(
        source,
        staging,
        history_table,
        export_root,
        archive,
        keep_days,
        step_journal,
        stats_cache,
        on_step,
    )

    completed_steps = set(step_journal.keys())
    started_days = {key.partition(".")[0] for key in completed_steps}
    for day in sorted(
        day for day in started_days if f"{day}.done" not in completed_steps
    ):
        cycle.complete(day)
    return cycle.complete(TimestampFormat.LOAD_DATE.text(load_dt))


@dataclass(frozen=True)
class _HistoryCycle:
    source: Location
    staging: TextTable
    history: str
    export_root: str
    archive: Location
    keep_days: int
    journal: Journal
    counted: Ledger
    on_step: StepCallback

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def complete(self, day: str) -> DayReport:
        def run_step_once(step: str, action: Callable[..., Result], *args) -> Result:
            key = f"{day}.{step}"
            if key not in self.journal:
                self.journal.record(key, action(day, *args))
                self.on_step(step, day)
            return self.journal[key]

        initial_count = run_step_once("begun", self._begin)
        staged_count = run_step_once("staged", self._stage)
        run_step_once("appended", self._append, initial_count, staged_count)
        exported_count = run_step_once(
            "exported", self._export, initial_count + staged_count
        )
        run_step_once("archived", self._archive)
        metrics = run_step_once("done", self._measure)
        return DayReport(
            staged_rows=staged_count, exported_rows=exported_count, **metrics
        )

    def _live_states(self, day: str | None = None) -> list[dict]:
        """Return ``rows`` and ``amount`` totals for each history partition, or only for ``day``."""
        table_info = describe(self.spark, self.history)
        df = read_table(self.spark, table_info.storage)
        if table_info.separator:
            # Parse the raw lines directly because the typed view hides source file metadata.
            schema = read_table(self.spark, self.history).drop("load_dt").schema
            df = parse_plain_text(df, schema, table_info.separator)
        df = df.filter(F.col("load_dt") == day) if day else df
        return list(
            compute_partition_stats(df, self.counted, amount=amount_sum()).values()
        )

    def _rows_of(self, day: str) -> int:
        return sum(stats["rows"] for stats in self._live_states(day))

    def _begin(self, day: str) -> int:
        (self.source / date_folder_name(day)).fully_visible()
        return self._rows_of(day)

    def _stage(self, day: str) -> int:
        landing_dir = self.source / date_folder_name(day)
        if landing_dir.exists() or not self.staging.moved_in(landing_dir.name).exists():
            self.staging.load(landing_dir.uri, move=True)
        return self.staging.lines().count()

    def _append(self, day: str, initial_count: int, staged_count: int) -> None:
        # Use the row count to detect an append that succeeded but was never checkpointed.
        if self._rows_of(day) == initial_count:
            append_staged(self.staging, self.history, date.fromisoformat(day))
        require_equal(
            f"rows of {day} in {self.history}",
            initial_count + staged_count,
            self._rows_of(day),
        )

    def _export(self, day: str, rows: int) -> int:
        """Export the partition and return the row count read back from the export.

        If the export is up to date, return ``rows``, since it was validated when written.
        """
        exports = export_changed_dates(
            self.spark, self.history, self.export_root, [day], counted=self.counted
        )
        return exports[day].rows if exports else rows

    def _archive(self, day: str) -> list[str]:
        archive_root = self.archive.uri
        return archive_expired(
            self.spark,
            self.history,
            archive_root,
            keep_days=self.keep_days,
            last_day=day,
        )

    def _measure(self, day: str) -> dict:
        live_stats = self._live_states()
        amounts = [
            stats["amount"] for stats in live_stats if stats["amount"] is not None
        ]
        archive_stats = compute_partition_stats(
            read_parquet(self.spark, self.archive.uri, HISTORY), self.counted
        )
        return {
            "load_dt": day,
            "waiting_files": len(list_load_dates(self.spark, self.source.uri)),
            "partition_count": len(list_partition_values(self.spark, self.history)),
            "live_rows": sum(stats["rows"] for stats in live_stats),
            "live_amount": sum(amounts) if amounts else None,
            "archived_rows": sum(stats["rows"] for stats in archive_stats.values()),
        }
