"""The daily customer cycle: copy the drop, refresh the table, export it."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import SparkSession

from quaywork.functions.dates import TimestampFormat
from quaywork.operators.reconcile import require_equal
from quaywork.plans.customers.refresh import loaded_file, refresh_table
from quaywork.plans.transfers.copies import copy_outbound
from quaywork.plans.transfers.exports import export_table
from quaywork.progress import StepCallback, log_step
from quaywork.schemas import CUSTOMER
from quaywork.sources.csv import read_csv_export
from quaywork.sources.drops import drop_name
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location


@dataclass(frozen=True, order=True)
class Run:
    """A scheduled run of the cycle. Runs sort by timestamp, then by id."""

    run_ts: datetime
    run_id: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``TIME`` or ``ID@TIME`` (ISO 8601). The id defaults to the numeric timestamp."""
        run_id, _, iso_timestamp = text.rpartition("@")
        run_ts = datetime.fromisoformat(iso_timestamp)
        return cls(run_ts, int(run_id or TimestampFormat.SNAPSHOT.text(run_ts)))


@dataclass(frozen=True)
class RunReport:
    """Summary of one run. ``copy_status`` is ``copied``, ``present`` or ``absent``."""

    run_id: int
    copy_status: str
    loaded_file: str | None
    table_rows: int
    export_name: str
    export_rows: int


def run_cycle(
    spark: SparkSession,
    runs: list[Run],
    source_root: str,
    copy_root: str,
    table: str,
    export_root: str,
    journal: str,
    *,
    copy_files: int = 1,
    export_files: int = 2,
    on_step: StepCallback = log_step,
) -> list[RunReport]:
    """For each run, copy the day's drop, refresh the customer table and export it.

    Each completed step is checkpointed with its result in the ``journal`` folder. A restart with
    the same runs skips completed steps and returns the same reports as an uninterrupted cycle.
    A file count of 0 writes one file per input split, which suits large datasets.

    Reports the steps ``looked``, ``copied``, ``refreshed`` and ``exported`` to ``on_step``.
    """
    source = Location(spark, source_root)
    copies = Location(spark, copy_root)
    exports = Location(spark, export_root)
    step_journal = Journal(spark, journal)
    file_counts = copy_files, export_files
    cycle = _CustomerCycle(
        spark, source, copies, table, exports, *file_counts, step_journal, on_step
    )
    return [cycle.complete(run) for run in sorted(runs)]


@dataclass(frozen=True)
class _CustomerCycle:
    spark: SparkSession
    source: Location
    copies: Location
    table: str
    exports: Location
    copy_files: int
    export_files: int
    journal: Journal
    on_step: StepCallback

    def complete(self, run: Run) -> RunReport:
        # Checkpoint the drop's status first, so a restarted run never mistakes its own copy for an
        # earlier run's, and a drop that lands during an outage is never loaded without a copy.
        status = self._once(run, "looked", self._look)
        self._once(run, "copied", self._copy, status)
        source_file = self._once(run, "refreshed", self._refresh, status)
        return RunReport(
            run.run_id, status, source_file, **self._once(run, "exported", self._export)
        )

    def _once(self, run: Run, step: str, action, *args):
        key = f"{run.run_id}.{step}"
        if key in self.journal:
            return self.journal[key]
        result = action(run, *args)
        self.journal.record(key, result)
        self.on_step(step, f"run {run.run_id}")
        return result

    def _look(self, run: Run) -> str:
        file_name = drop_name(run.run_ts)
        if not (self.source / file_name).exists():
            return "absent"
        return "present" if (self.copies / file_name).exists() else "copied"

    def _copy(self, run: Run, status: str) -> None:
        if status == "copied" and not (self.copies / drop_name(run.run_ts)).exists():
            roots = self.source.uri, self.copies.uri
            copy_outbound(self.spark, *roots, run.run_ts, files=self.copy_files)

    def _refresh(self, run: Run, status: str) -> str | None:
        if status != "absent":
            refresh_table(self.spark, self.source.uri, self.table, run.run_ts)
        return loaded_file(self.spark, self.table)

    def _export(self, run: Run) -> dict:
        export = export_table(
            self.spark,
            self.table,
            self.exports.uri,
            run.run_ts,
            files=self.export_files,
        )
        folder = self.exports / export.folder
        actual_count = read_csv_export(self.spark, folder.uri, CUSTOMER).count()
        require_equal(f"rows in {folder.uri}", export.rows, actual_count)
        return {
            "table_rows": export.rows,
            "export_name": export.folder,
            "export_rows": actual_count,
        }
