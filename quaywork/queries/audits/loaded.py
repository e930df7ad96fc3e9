"""Exact audits and profiles of the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.audits.loads import (
    audit_repeated_loads,
    find_number_gaps,
    find_orphans,
    report_late_arrivals,
)
from quaywork.plans.audits.profiles import profile_columns, score_drift
from quaywork.queries.workspace import Workspace


def repeated_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each load date for signs of a duplicate append or rows replayed from an earlier day."""
    return audit_repeated_loads(Workspace(spark, sf_dir).input("txn_history"))


def txn_number_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in transaction numbers and count the missing numbers present in pending files."""
    workspace = Workspace(spark, sf_dir)
    return find_number_gaps(
        workspace.input("txn_history"), workspace.input("txn_drop_lines")
    )


def orphan_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer numbers in the history table that are missing from the customer master."""
    workspace = Workspace(spark, sf_dir)
    return find_orphans(
        *map(workspace.input, ("txn_history", "cust_master", "cust_drop_lines"))
    )


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report transaction load delays by sale date."""
    return report_late_arrivals(Workspace(spark, sf_dir).input("txn_history"))


def history_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every transaction column per load date and overall."""
    return profile_columns(Workspace(spark, sf_dir).input("txn_history"))


def load_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each day's distribution drift against the preceding week."""
    return score_drift(Workspace(spark, sf_dir).input("txn_history"))
