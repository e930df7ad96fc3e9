"""An isolated scratch directory and database for each query, with helpers to stage its inputs."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork import schemas
from quaywork.catalog.tables import create_database, overwrite_table, read_table
from quaywork.errors import JobStopped
from quaywork.functions.delimited import split_csv_line
from quaywork.operators.partitions import worth_regrouping
from quaywork.plans.customers.cycle import Run
from quaywork.progress import StopAfter
from quaywork.session import Result
from quaywork.sinks.lines import (
    encode_file_name,
    write_named_lines,
    write_partitioned_lines,
)
from quaywork.sources.lines import filter_non_blank
from quaywork.sources.parquet import read_parquet
from quaywork.sources.snapshots import SUCCESS_MARKER
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace

# Run timestamp for all queries that need one, fixed to keep results reproducible.
RUN_TS = datetime(2024, 3, 5, 10, 20, 45, 678000)

# Input tables, each stored as <name>.parquet in the data directory.
INPUT_SCHEMAS = {
    "cust_drop_lines": schemas.CUSTOMER_LINES,
    "txn_drop_lines": schemas.TRANSACTION_LINES,
    "cust_snapshot_lines": schemas.SNAPSHOT_LINES,
    "cust_master": schemas.CUSTOMER,
    "txn_history": schemas.HISTORY,
    "txn_replica": schemas.HISTORY,
    "run_calendar": schemas.RUN_CALENDAR,
}


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` with a database in it.

    Results are read from it lazily, so its files stay until the Spark application ends.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data = Location(spark, data_dir)

    @cached_property
    def folder(self) -> ScratchSpace:
        return ScratchSpace(self.spark)

    @cached_property
    def database(self) -> str:
        create_database(self.spark, self.folder.name, self.path("warehouse"))
        return self.folder.name

    def path(self, name: str) -> str:
        return (self.folder / name).uri

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def input_location(self, name: str) -> Location:
        return self._data / f"{name}.parquet"

    def input(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_parquet(
            self.spark, self.input_location(name).uri, INPUT_SCHEMAS[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read a catalog table from the workspace database."""
        return read_table(self.spark, self.table(name))

    def runs(self) -> list[Run]:
        """Return the scheduled runs sorted by start time."""
        return sorted(
            Run(run.run_ts, run.run_id) for run in self.input("run_calendar").collect()
        )

    def customer_files(self) -> str:
        """Write the customer files to a landing directory and return its path."""
        root = self.path("landing")
        write_named_lines(self.input("cust_drop_lines"), root, "file_name")
        return root

    def earliest_line_width(self) -> int:
        """Return the field count of the earliest non-blank customer line, or 0 if there is none."""
        earliest_df = (
            filter_non_blank(self.input("cust_drop_lines")).orderBy("line_id").limit(1)
        )
        return (earliest_df.select(F.size(split_csv_line("line"))).first() or [0])[0]

    def transaction_files(self) -> str:
        """Write pending transaction files partitioned by load date and return the root path."""
        root = self.path("waiting")
        write_partitioned_lines(self.input("txn_drop_lines"), root, "load_dt")
        return root

    def snapshot_files(self) -> str:
        """Write JSON snapshots, add success markers to complete ones and return the root path."""
        root = self.folder / "snapshots"
        lines_df = self.input("cust_snapshot_lines")
        write_named_lines(lines_df, root.uri, "folder")
        for name, finished in (
            lines_df.groupBy("folder").agg(F.bool_and("finished")).collect()
        ):
            if finished:
                (root / encode_file_name(name) / SUCCESS_MARKER).write_text("")
        return root.uri

    def hold(self, name: str, partition_by: Sequence[str] = ()) -> str:
        """Save an input as a catalog table of the same name and return its qualified name."""
        df, table = self.input(name), self.table(name)
        overwrite_table(
            df, table, partition_by, regroup=worth_regrouping(df, partition_by)
        )
        return table


def run_with_restart(
    job: Callable[..., Result], step: str, occurrence: int = 1
) -> Result:
    """Run a job, interrupt it after the given occurrence of ``step``, then rerun it."""
    with suppress(JobStopped):
        job(on_step=StopAfter(step, occurrence))
    return job()
