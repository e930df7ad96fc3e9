"""Strategies for loading pending transaction files into the history table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import create_table
from quaywork.functions.delimited import PLAIN_NULL
from quaywork.functions.numbers import amount_sum
from quaywork.plans.history.cycle import run_history_cycle
from quaywork.plans.history.loads import (
    attach_history,
    catch_up,
    file_by_sale_day,
    load_day,
    reload_dates,
    text_history_table,
)
from quaywork.plans.history.merges import (
    append_new_only,
    merge_corrections,
    with_change_type,
)
from quaywork.queries.workspace import Workspace, run_with_restart
from quaywork.schemas import HISTORY
from quaywork.session import create_report_df
from quaywork.sources.transactions import (
    date_folder_name,
    history_rows,
    list_load_dates,
)

# These options preserve whitespace and distinguish empty strings from null in a CSV table.
_LOSSLESS_CSV = {
    "nullValue": PLAIN_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def daily_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and append pending files by load date, and return the external history table."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    staging_table = workspace.table("staging")
    history_table = text_history_table(
        spark, workspace.table("history"), workspace.path("history")
    )
    history_table.create()
    for day in list_load_dates(spark, pending_dir):
        source = f"{pending_dir}/{date_folder_name(day)}"
        load_day(
            spark,
            source,
            staging_table,
            history_table.name,
            history_table.location,
            date.fromisoformat(day),
        )
    return history_table.read()


def daily_history_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily cycle on an existing CSV table for all pending files, with one restart."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    history_table = workspace.table("history")
    table_options = {
        "file_format": "csv",
        "options": _LOSSLESS_CSV,
        "location": workspace.path("history"),
    }
    create_table(spark, history_table, HISTORY, ["load_dt"], **table_options)

    output_dirs = [workspace.path(name) for name in ("exports", "archive", "journal")]
    cycle = partial(
        run_history_cycle,
        spark,
        pending_dir,
        workspace.table("staging"),
        history_table,
        *output_dirs,
    )
    runs = [
        partial(cycle, date.fromisoformat(day))
        for day in list_load_dates(spark, pending_dir)
    ]
    restart_index = len(runs) // 2
    return create_report_df(
        spark,
        [
            run_with_restart(run, "staged") if i == restart_index else run()
            for i, run in enumerate(runs)
        ],
        "load_dt string, waiting_files bigint, staged_rows bigint, exported_rows bigint,"
        " partition_count bigint, live_rows bigint, live_amount double, archived_rows bigint",
    )


def history_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill pending files, restarting partway through a load date, and return per-date totals."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    history_table = workspace.hold("txn_history", ["load_dt"])
    job = partial(
        catch_up, spark, pending_dir, history_table, workspace.path("journal")
    )
    run_with_restart(
        job, "file_moved", occurrence=len(list_load_dates(spark, pending_dir)) // 2 + 1
    )
    job()
    by_load_date = workspace.read("txn_history").groupBy("load_dt")
    return by_load_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("txnno").alias("distinct_txnno"),
        amount_sum(),
    )


def external_table_reattach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the external history table, recreate it over its files, and return per-date totals."""
    workspace = Workspace(spark, sf_dir)
    history_table = text_history_table(
        spark, workspace.table("history"), workspace.transaction_files()
    )
    attach_history(spark, history_table.name, history_table.location)
    history_table.drop()
    attach_history(spark, history_table.name, history_table.location)
    history_table.create()
    by_load_date = history_table.read().groupBy("load_dt")
    return by_load_date.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("txnno")).alias("null_txnno"),
        amount_sum(),
    )


def insert_dynamic_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert history rows, then pending rows, into a table partitioned by sale date and return it."""
    workspace = Workspace(spark, sf_dir)
    file_by_sale_day(workspace.input("txn_history"), workspace.table("sales"))
    file_by_sale_day(
        history_rows(workspace.input("txn_drop_lines")), workspace.table("sales")
    )
    return workspace.read("sales")


def history_partition_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pending files twice, overwriting their date partitions, and return the history table."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    history_table = workspace.hold("txn_history", ["load_dt"])
    reload_dates(spark, pending_dir, history_table)
    reload_dates(spark, pending_dir, history_table)
    return workspace.read("txn_history")


def history_append_new_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows appended by two runs that each skip existing transaction numbers."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    history_table = workspace.hold("txn_history", ["load_dt"])
    job = partial(
        append_new_only, spark, pending_dir, history_table, workspace.table("rejected")
    )
    return job().rows.union(job().rows)


def history_merge_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert pending rows by transaction number and return the history with each row's change type."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    history_table = workspace.hold("txn_history", ["load_dt"])
    changes = merge_corrections(
        spark, pending_dir, history_table, workspace.table("rejected")
    )
    return with_change_type(
        workspace.read("txn_history"), changes, list_load_dates(spark, pending_dir)
    )
