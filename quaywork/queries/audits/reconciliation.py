"""Reconcile the history table with its replica, and the customer table with its snapshots."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.operators import reconcile
from quaywork.plans.audits import copies
from quaywork.queries.workspace import Workspace
from quaywork.sources.lines import percent_decode


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the row counts of the history table and its replica."""
    return reconcile.reconcile_counts(*_read_history_and_replica(spark, sf_dir))


def reconcile_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and how the replica differs from the history table for each load date."""
    return copies.reconcile_partitions(*_read_history_and_replica(spark, sf_dir))


def reconcile_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows whose occurrence counts differ between the history table and its replica."""
    return copies.reconcile_rows(*_read_history_and_replica(spark, sf_dir))


def reconcile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, added and changed values in the replica by load date and column."""
    return copies.reconcile_columns(*_read_history_and_replica(spark, sf_dir))


def reconcile_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each published snapshot's completeness and staleness against the customer master."""
    workspace = Workspace(spark, sf_dir)
    customers_df = workspace.input("cust_master")
    snapshot_root = workspace.snapshot_files()
    report_df = copies.reconcile_snapshots(customers_df, snapshot_root, prefix="")
    return report_df.withColumn("folder", percent_decode(report_df.folder))


def _read_history_and_replica(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, sf_dir)
    return workspace.input("txn_history"), workspace.input("txn_replica")
