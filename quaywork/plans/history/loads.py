"""Load transaction files into the history table: append, overwrite, or exactly-once append."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.staged import StagedAppends
from quaywork.catalog.tables import (
    append_rows,
    create_table,
    describe_partitioned,
    align_to_table_schema,
    replace_partitions,
    sql_name,
)
from quaywork.catalog.text_tables import TextTable
from quaywork.functions.dates import TimestampFormat, sale_date
from quaywork.progress import StepCallback, log_step
from quaywork.schemas import HISTORY, HISTORY_COLUMNS, TRANSACTION, TRANSACTION_COLUMNS
from quaywork.sources.transactions import (
    date_folder_name,
    history_rows,
    list_load_dates,
    read_transaction_lines,
)
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location


def project_with_load_date(
    df: DataFrame, columns: Sequence[str], load_dt: date
) -> DataFrame:
    """Select ``columns`` and append the load date as the string column ``load_dt``."""
    if not isinstance(load_dt, date):
        raise TypeError(f"the load date must be a date, not {load_dt!r}")
    return df.select(
        *columns, F.lit(TimestampFormat.LOAD_DATE.text(load_dt)).alias("load_dt")
    )


def text_history_table(spark: SparkSession, table: str, location: str) -> TextTable:
    """Return the external text table definition for the history, partitioned by ``load_dt``."""
    return TextTable(spark, table, TRANSACTION, ("load_dt",), location)


def load_day(
    spark: SparkSession,
    source: str,
    staging_table: str,
    history_table: str,
    location: str,
    load_dt: date,
    *,
    replace: bool = False,
    move: bool = False,
) -> None:
    """Stage a daily transaction file and append it to the history table.

    If the history table does not exist, it is created as an external text table at ``location``.
    Otherwise it may be any transaction table partitioned by ``load_dt``. Reloading a date appends
    duplicates unless ``replace`` is set. With ``move``, the file is moved into staging instead of
    copied. Any failed step aborts the job, so stale staging rows are never appended.
    """
    if not spark.catalog.tableExists(sql_name(history_table)):
        text_history_table(spark, history_table, location).create()
    staging = TextTable(spark, staging_table, TRANSACTION)
    staging.create()
    staging.load(source, move=move)
    append_staged(staging, history_table, load_dt, replace=replace)


def append_staged(
    staging: TextTable, table: str, load_dt: date, *, replace: bool = False
) -> None:
    """Write staged rows to the history table, skipping parsing if both share a text format."""
    table_info = describe_partitioned(staging.spark, table, ["load_dt"])
    if table_info.separator == staging.sep:
        df = project_with_load_date(staging.lines(), ["line"], load_dt)
        table = table_info.storage
    else:
        typed_df = project_with_load_date(staging.read(), TRANSACTION_COLUMNS, load_dt)
        df = align_to_table_schema(typed_df, table)
    if replace:
        partition_values = [TimestampFormat.LOAD_DATE.text(load_dt)]
        replace_partitions(
            df, table, ["load_dt"], covering=partition_values, regroup=False
        )
    else:
        append_rows(df, table, regroup=False)


def attach_history(spark: SparkSession, table: str, location: str) -> None:
    """Create the external history table over existing text files and recover its partitions."""
    Location(spark, location).required()
    text_table = text_history_table(spark, table, location)
    text_table.create()
    text_table.recover_partitions()


def reload_dates(
    spark: SparkSession,
    source_root: str,
    table: str,
    load_dates: list[str] | None = None,
) -> list[str]:
    """Load transaction files by overwriting their partitions, and return the load dates.

    The load is idempotent: a redelivered file replaces its partition, a rerun adds no duplicates,
    and the files of all other partitions are untouched.
    """
    dates = list_load_dates(spark, source_root) if load_dates is None else load_dates
    create_table(spark, table, HISTORY, ["load_dt"])
    df = align_to_table_schema(
        history_rows(read_transaction_lines(spark, source_root, dates)), table
    )
    replace_partitions(df, table, ["load_dt"], covering=dates, regroup=False)
    return dates


def catch_up(
    spark: SparkSession,
    source_root: str,
    table: str,
    journal: str,
    *,
    on_step: StepCallback = log_step,
) -> list[str]:
    """Append each pending transaction file exactly once, resuming any interrupted run.

    A single job stages all pending dates in a hidden folder under the table, then each date's files
    are moved into its partition. A restart completes a partially loaded date without duplicates.
    The ``journal`` folder checkpoints each date as staged and then as loaded.

    Reports the steps ``file_moved`` and ``loaded``, and returns the dates completed by this run.
    """
    checkpoints = Journal(spark, journal)
    create_table(spark, table, HISTORY, ["load_dt"])
    appends = StagedAppends(spark, table, "load_dt")
    pending_dates = [
        day
        for day in list_load_dates(spark, source_root)
        if f"{day}.loaded" not in checkpoints
    ]

    if unstaged_dates := [
        day for day in pending_dates if f"{day}.staged" not in checkpoints
    ]:
        staging_folder = f"_staged-{uuid.uuid4().hex}"
        df = history_rows(read_transaction_lines(spark, source_root, unstaged_dates))
        appends.write(df, appends.table.location / staging_folder)
        for day in unstaged_dates:
            checkpoints.record(f"{day}.staged", staging_folder)

    for day in pending_dates:
        staging_dir = (appends.table.location / checkpoints[f"{day}.staged"]).required()
        appends.move(
            staging_dir, [date_folder_name(day)], partial(on_step, "file_moved", day)
        )
        checkpoints.record(f"{day}.loaded", True)
        on_step("loaded", day)
    return pending_dates


def file_by_sale_day(transactions: DataFrame, table: str) -> None:
    """Append history rows to a table partitioned by sale date (``sale_dt``).

    All dates are written in one pass, and late-arriving rows are appended to existing partitions.
    Rows without a valid ``txndate`` go to the null partition.
    """
    df = transactions.select(
        *HISTORY_COLUMNS, sale_date().cast("string").alias("sale_dt")
    )
    create_table(df.sparkSession, table, df.schema, ["sale_dt"])
    append_rows(df, table)
