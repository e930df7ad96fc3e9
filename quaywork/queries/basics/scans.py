"""File and table scans, row counts and run metadata columns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.functions.dates import TimestampFormat
from quaywork.operators.counting import row_counts, union_all
from quaywork.plans.audits.inspection import inspect_dataset
from quaywork.plans.history import loads
from quaywork.plans.history.reads import preview_newest, read_latest_days
from quaywork.queries.workspace import RUN_TS, Workspace
from quaywork.schemas import CUSTOMER, TRANSACTION_COLUMNS
from quaywork.session import create_small_df
from quaywork.sources.csv import read_raw_csv, read_typed_csv
from quaywork.sources.drops import DROP_PREFIX, read_drop_if_present
from quaywork.sources.snapshots import SNAPSHOT_PREFIX
from quaywork.sources.transactions import read_transaction_lines

_log = logging.getLogger(__name__)


def csv_scan_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the landing directory's non-blank lines untyped; the first sets the column count."""
    return read_raw_csv(spark, Workspace(spark, sf_dir).customer_files())


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read well-formed customer records from the landing directory."""
    return read_typed_csv(spark, Workspace(spark, sf_dir).customer_files(), CUSTOMER)


def dated_scan_if_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the customer file drop for each scheduled run, skipping runs without one."""
    workspace = Workspace(spark, sf_dir)
    landing_dir = workspace.customer_files()
    dfs = [create_small_df(spark, [], f"run_id bigint, {CUSTOMER.toDDL()}")]
    for run in workspace.runs():
        df = read_drop_if_present(spark, landing_dir, run.run_ts, CUSTOMER)
        if df is not None:
            dfs.append(df.withColumn("run_id", F.lit(run.run_id).cast("long")))
    return union_all(dfs)


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read an age-partitioned customer table by name, with the partition column last."""
    workspace = Workspace(spark, sf_dir)
    workspace.hold("cust_master", ["custage"])
    return workspace.read("cust_master")


def table_scan_pruned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest week of the history table using partition pruning."""
    history_table = Workspace(spark, sf_dir).hold("txn_history", ["load_dt"])
    return read_latest_days(spark, history_table, days=7)


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each file set and table using its own reader."""
    workspace = Workspace(spark, sf_dir)
    landing_dir = workspace.customer_files()
    return row_counts(
        {
            "customers_untyped": read_raw_csv(spark, landing_dir),
            "customers_typed": read_typed_csv(spark, landing_dir, CUSTOMER),
            "transactions_text": read_transaction_lines(
                spark, workspace.transaction_files()
            ),
            **{
                name: workspace.input(name)
                for name in ("cust_master", "txn_history", "txn_replica")
            },
        }
    )


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of the latest history load and log its schema."""
    result = preview_newest(Workspace(spark, sf_dir).input("txn_history"), count=10)
    _log.info("columns: %s", result.columns)
    return result.rows


def dataset_inspect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the columns, parts and three sample rows of raw and typed landing files and a table."""
    workspace = Workspace(spark, sf_dir)
    landing_dir = workspace.customer_files()
    reports = {
        "raw_files": inspect_dataset(
            spark, landing_dir, width=workspace.earliest_line_width()
        ),
        "typed_files": inspect_dataset(spark, landing_dir, schema=CUSTOMER),
        "table": inspect_dataset(spark, workspace.hold("cust_master")),
    }
    return union_all(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in reports.items()
    )


def project_with_load_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the history table's transaction columns and add the run date as the load date."""
    history_df = Workspace(spark, sf_dir).input("txn_history")
    return loads.project_with_load_date(history_df, TRANSACTION_COLUMNS, RUN_TS.date())


def run_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a drop name, load date and snapshot name from each transaction line's arrival time."""
    lines_df = Workspace(spark, sf_dir).input("txn_drop_lines")
    arrival_ts = F.col("arrived_at")
    return lines_df.select(
        "line_id",
        TimestampFormat.DAY.column(arrival_ts, DROP_PREFIX).alias("drop_name"),
        TimestampFormat.LOAD_DATE.column(arrival_ts).alias("load_date"),
        TimestampFormat.SNAPSHOT.column(arrival_ts, SNAPSHOT_PREFIX).alias(
            "snapshot_name"
        ),
    )
