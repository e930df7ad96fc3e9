"""Queries that deduplicate, compact, archive and repair the transaction history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.published import list_versions
from quaywork.catalog.tables import read_table
from quaywork.functions.numbers import amount_sum
from quaywork.plans.history.maintenance import (
    archive_expired,
    compact_to_columnar,
    deduplicate,
    repair_replica,
)
from quaywork.queries.workspace import Workspace, run_with_restart
from quaywork.schemas import HISTORY, HISTORY_COLUMNS
from quaywork.sinks.lines import write_partitioned_lines
from quaywork.sources.parquet import read_parquet


def history_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the current row for each transaction."""
    workspace = Workspace(spark, sf_dir)
    deduplicate(workspace.input("txn_history"), workspace.table("cleaned"))
    return workspace.read("cleaned").select(*HISTORY_COLUMNS, "first_load_dt", "copies")


def history_compact_to_columnar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact hourly text files into a columnar table and return before/after stats per date."""
    workspace = Workspace(spark, sf_dir)
    hour = F.concat_ws("T", F.to_date("arrived_at"), F.hour("arrived_at"))
    hourly_df = workspace.input("txn_drop_lines").withColumn("hour", hour)
    write_partitioned_lines(hourly_df, workspace.path("hourly"), "load_dt", "hour")

    before_df = compact_to_columnar(
        spark, workspace.path("hourly"), workspace.table("history")
    )
    compacted_df = read_table(
        spark, list_versions(spark, workspace.table("history"))[-1]
    )
    after_df = compacted_df.groupBy("load_dt").agg(
        F.count_distinct("_metadata.file_name").alias("files_after"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("spendby")).alias("null_spendby"),
        F.count_if(F.col("spendby") == "").alias("empty_spendby"),
        amount_sum(),
    )
    return before_df.select("load_dt", "files_before").join(after_df, "load_dt")


def history_retention_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive expired partitions and return live and archived totals per load date.

    The job is interrupted and restarted before the expired partitions are dropped.
    """
    workspace = Workspace(spark, sf_dir)
    archive_path = (workspace.folder / "archive").make_folder().uri
    job = partial(
        archive_expired, spark, workspace.hold("txn_history", ["load_dt"]), archive_path
    )
    run_with_restart(job, "verified")
    live_df = workspace.read("txn_history").withColumn("place", F.lit("live"))
    archived_df = read_parquet(spark, archive_path, HISTORY).withColumn(
        "place", F.lit("archive")
    )
    grouped = live_df.union(archived_df).groupBy("load_dt", "place")
    return grouped.agg(F.count("*").alias("row_count"), amount_sum())


def replica_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the replica from the history and report the action taken for each load date."""
    workspace = Workspace(spark, sf_dir)
    return repair_replica(
        workspace.input("txn_history"), workspace.hold("txn_replica", ["load_dt"])
    )
