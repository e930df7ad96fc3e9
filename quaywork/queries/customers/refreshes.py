"""Refresh and publish the customer table."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.published import publish
from quaywork.errors import DataValidationError
from quaywork.operators.counting import collect_row_counts, union_all
from quaywork.plans.customers import snapshots
from quaywork.plans.customers.cycle import run_cycle
from quaywork.plans.customers.refresh import (
    refresh_guarded,
    refresh_table,
    refresh_under_readers,
)
from quaywork.queries.workspace import RUN_TS, Workspace, run_with_restart
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS
from quaywork.session import create_report_df, create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT
from quaywork.sources.csv import read_csv_export
from quaywork.sources.drops import list_landing
from quaywork.sources.json_lines import read_json_export
from quaywork.sources.lines import percent_decode
from quaywork.sources.snapshots import SNAPSHOT_PREFIX

_CSV_COPY = "cust_csv"


def daily_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the customer table on every scheduled run and return its final contents."""
    workspace = Workspace(spark, sf_dir)
    landing_dir = workspace.customer_files()
    table = workspace.hold("cust_master")
    for run in workspace.runs():
        refresh_table(spark, landing_dir, table, run.run_ts.date())
    return workspace.read("cust_master")


def guarded_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the guarded refresh on every file drop and return the decision for each."""
    workspace = Workspace(spark, sf_dir)
    decisions = refresh_guarded(
        spark,
        workspace.customer_files(),
        workspace.hold("cust_master"),
        workspace.path("decisions"),
    )
    return create_small_df(
        spark,
        [(drop_date, *astuple(decision)) for drop_date, decision in decisions.items()],
        "drop_date date, good_rows bigint, bad_rows bigint, decision string, table_rows bigint",
    )


def table_refresh_under_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each file drop through a view swap and report the row counts seen by three readers.

    One reader queries during the refresh, one starts before the swap and finishes after it, and one
    queries afterwards. The first two see the complete old table; the third sees the complete new one.
    """
    workspace = Workspace(spark, sf_dir)
    landing_dir = workspace.customer_files()
    view = workspace.table("customers")
    publish(workspace.input("cust_master"), view)
    counts: dict[str, int] = {}

    def count_during_refresh(step: str, _version: str) -> None:
        if step == "written":
            counts["during"] = spark.table(view).count()

    report = []
    for drop_date in list_landing(spark, landing_dir).drop_dates:
        pre_swap_df = spark.table(view)
        try:
            status = refresh_under_readers(
                spark, landing_dir, view, drop_date, on_step=count_during_refresh
            ).status
        except DataValidationError:
            status = "rejected_empty"
        counts |= collect_row_counts(
            {"across": pre_swap_df, "after": spark.table(view)}
        )
        report.append(
            (drop_date, status, counts["during"], counts["across"], counts["after"])
        )
    schema = "drop_date date, status string, rows_during long, rows_across long, rows_after long"
    return create_small_df(spark, report, schema)


def daily_customer_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily cycle over the full schedule, restarting halfway, and report each run."""
    workspace = Workspace(spark, sf_dir)
    runs = workspace.runs()
    job = partial(
        run_cycle,
        spark,
        runs,
        source_root=workspace.customer_files(),
        copy_root=workspace.path("store"),
        table=workspace.hold("cust_master"),
        export_root=workspace.path("bucket"),
        journal=workspace.path("journal"),
        copy_files=FILE_PER_SPLIT,
        export_files=FILE_PER_SPLIT,
    )
    return create_report_df(
        spark,
        run_with_restart(job, "copied", occurrence=len(runs) // 2 + 1),
        "run_id bigint, copy_status string, loaded_file string, table_rows bigint,"
        " export_name string, export_rows bigint",
    )


def ingest_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, load and publish the landing files, and return the table, CSV and JSON rows."""
    workspace = Workspace(spark, sf_dir)
    publish_result = snapshots.ingest_and_publish(
        spark,
        workspace.customer_files(),
        workspace.table("customers"),
        workspace.path(SNAPSHOT_PREFIX),
        workspace.path(_CSV_COPY),
        RUN_TS,
        files=FILE_PER_SPLIT,
    )
    outputs = _read_published_outputs(workspace, [publish_result]).values()
    return union_all(
        df.select(F.lit(sink).alias("sink"), *CUSTOMER_COLUMNS)
        for sink, df in zip(("table", "csv", "json"), outputs, strict=True)
    )


def republish_each_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and publish each file drop in turn, then count rows by age in every output."""
    workspace = Workspace(spark, sf_dir)
    publish_results = snapshots.republish_drops(
        spark,
        workspace.customer_files(),
        workspace.table("customers"),
        workspace.path(SNAPSHOT_PREFIX),
        workspace.path(_CSV_COPY),
        RUN_TS.time(),
        files=FILE_PER_SPLIT,
    )
    if not publish_results:
        return create_small_df(
            spark, [], "target string, custage smallint, row_count bigint"
        )
    ages_df = union_all(
        df.select(F.lit(target).alias("target"), "custage")
        for target, df in _read_published_outputs(workspace, publish_results).items()
    )
    return ages_df.groupBy("target", "custage").agg(F.count("*").alias("row_count"))


def snapshot_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the customer table from the latest complete snapshot and return its rows."""
    workspace = Workspace(spark, sf_dir)
    restore_result = snapshots.restore_snapshot(
        spark,
        workspace.snapshot_files(),
        workspace.table("customers"),
        workspace.table("rejected"),
        prefix="",
    )
    if not restore_result:
        return create_small_df(spark, [], f"folder string, {CUSTOMER.toDDL()}")
    folder_column = percent_decode(F.lit(restore_result.snapshot)).alias("folder")
    return workspace.read("customers").select(folder_column, *CUSTOMER_COLUMNS)


def _read_published_outputs(
    workspace: Workspace, publish_results: list[snapshots.PublishResult]
) -> dict[str, DataFrame]:
    """Return the table, the CSV export and every snapshot, keyed by name."""
    spark = workspace.spark
    table_df = workspace.read("customers")
    csv_df = read_csv_export(
        spark, workspace.path(_CSV_COPY), table_df.schema, line_breaks=False
    )
    names = (result.snapshot for result in publish_results)
    json_dfs = {
        name: read_json_export(spark, workspace.path(name), table_df.schema)
        for name in names
    }
    return {"table": table_df, _CSV_COPY: csv_df, **json_dfs}
