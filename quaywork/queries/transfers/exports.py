"""Queries that export the customer table and the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import append_rows
from quaywork.plans.transfers.exports import (
    export_changed_dates,
    export_number_ranges,
    export_table,
)
from quaywork.queries.workspace import RUN_TS, Workspace
from quaywork.schemas import CUSTOMER
from quaywork.session import create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT
from quaywork.sources.csv import read_csv_export
from quaywork.sources.transactions import history_rows


def daily_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the customer table twice for the same date and return the exported records."""
    workspace = Workspace(spark, sf_dir)
    table = workspace.hold("cust_master")
    bucket = workspace.folder / "bucket"
    export_table(spark, table, bucket.uri, RUN_TS.date(), files=FILE_PER_SPLIT)
    export = export_table(spark, table, bucket.uri, RUN_TS.date(), files=FILE_PER_SPLIT)
    exported_df = read_csv_export(spark, (bucket / export.folder).uri, CUSTOMER)
    return exported_df.select(F.lit(export.folder).alias("folder"), "*")


def history_incremental_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the output of three incremental exports: one before loading new lines, two after."""
    workspace = Workspace(spark, sf_dir)
    history_table = workspace.hold("txn_history", ["load_dt"])
    bucket = workspace.path("bucket")
    runs = [export_changed_dates(spark, history_table, bucket)]
    append_rows(history_rows(workspace.input("txn_drop_lines")), history_table)
    runs += [export_changed_dates(spark, history_table, bucket) for _ in range(2)]
    report = [
        (run_no, load_dt, export.folder, export.rows)
        for run_no, exports in enumerate(runs, start=1)
        for load_dt, export in exports.items()
    ]
    return create_small_df(
        spark, report, "run_no int, load_dt string, folder string, row_count bigint"
    )


def balanced_range_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the history in ten transaction number ranges and return the manifest."""
    workspace = Workspace(spark, sf_dir)
    return export_number_ranges(
        workspace.input("txn_history"), workspace.path("ranges"), ranges=10
    )
