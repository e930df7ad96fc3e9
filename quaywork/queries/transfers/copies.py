"""Queries that copy the landing directory or its daily files and migrate tables."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.operators.counting import union_all
from quaywork.plans.audits.profiles import measure_columns
from quaywork.plans.transfers import copies
from quaywork.plans.transfers.migration import migrate_tables
from quaywork.plans.transfers.sync import LINES_PER_CHUNK, sync_folder
from quaywork.queries.workspace import RUN_TS, Workspace, run_with_restart
from quaywork.session import create_report_df, create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT
from quaywork.sources.csv import split_csv
from quaywork.sources.lines import filter_non_blank, percent_decode, read_lines


def transfer_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the landing directory using its earliest line's field count and reconcile row counts."""
    workspace = Workspace(spark, sf_dir)
    landing_path = workspace.customer_files()
    width = workspace.earliest_line_width()
    report = copies.transfer_validated(
        spark,
        landing_path,
        workspace.path("custdata_"),
        RUN_TS,
        files=FILE_PER_SPLIT,
        width=width,
    )
    schema = "destination string, width int, source_rows long, target_rows long, matched boolean"
    return create_report_df(spark, [report], schema)


def daily_inbound_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the inbound drop for each scheduled run and return all copied rows."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.customer_files()
    target = (workspace.folder / "store").make_folder().uri
    run_dates = [run.run_ts.date() for run in workspace.runs()]
    copies.copy_backlog(spark, source, target, run_dates, files=FILE_PER_SPLIT)
    value_columns = [f"c{position}" for position in range(5)]
    copied_df = split_csv(read_lines(spark, target), value_columns)
    return copied_df.select(
        "file_name", F.col("field_count").alias("width"), *value_columns
    )


def daily_outbound_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the outbound file for each scheduled run and report each run's status."""
    workspace = Workspace(spark, sf_dir)
    source = workspace.customer_files()
    bucket = (workspace.folder / "bucket").make_folder().uri
    schedule = workspace.runs()
    run_dates = [run.run_ts.date() for run in schedule]
    results = copies.copy_backlog(
        spark, source, bucket, run_dates, outbound=True, files=FILE_PER_SPLIT
    )
    run_results = zip(schedule, results)
    runs_df = create_small_df(
        spark,
        [
            (run.run_id, result.file_name, result.status, result.width)
            for run, result in run_results
        ],
        "run_id bigint, file_name string, status string, width int",
    )
    counts_df = filter_non_blank(read_lines(spark, bucket)).groupBy("file_name").count()
    rows_copied = F.when(F.col("status") == "copied", F.zeroifnull("count")).alias(
        "rows_copied"
    )
    return runs_df.join(counts_df, "file_name", "left").select(
        *runs_df.columns, rows_copied
    )


def verbatim_folder_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy all landing files unchanged and verify them, restarting once partway through a file."""
    workspace = Workspace(spark, sf_dir)
    line_counts_df = workspace.input("cust_drop_lines").groupBy("file_name").count()
    num_files, max_lines = line_counts_df.agg(
        F.count("*"), F.zeroifnull(F.max("count"))
    ).first()
    # Use two batches and split the longest file into chunks so the job can be interrupted mid-file.
    job = partial(
        sync_folder,
        spark,
        workspace.customer_files(),
        workspace.path("copy"),
        batch_files=max(1, math.ceil(num_files / 2)),
        piece_lines=min(LINES_PER_CHUNK, max(1, math.ceil(max_lines / 2))),
    )
    report_df = run_with_restart(job, "partly_copied")
    return report_df.withColumn("file_name", percent_decode(F.col("file_name")))


def catalog_tables_migrate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the customer and history tables to a new database and profile their columns.

    The job is interrupted and restarted between the two tables.
    """
    workspace = Workspace(spark, sf_dir)
    job = partial(
        migrate_tables,
        spark,
        [workspace.hold("cust_master"), workspace.hold("txn_history", ["load_dt"])],
        workspace.path("bucket"),
        f"{workspace.database}_migrated",
        location=workspace.path("migrated"),
    )
    return union_all(
        measure_columns(spark, table) for table in run_with_restart(job, "imported")
    )
