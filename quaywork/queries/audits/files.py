"""Audits of customer and transaction files."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.audits.customer_files import (
    audit_arrivals,
    audit_export_fidelity,
    find_key_conflicts,
    infer_layouts,
)
from quaywork.plans.audits.transaction_files import (
    audit_parse_losses,
    draw_audit_sample,
    load_repairing_quotes,
)
from quaywork.queries.workspace import Workspace
from quaywork.schemas import TRANSACTION_COLUMNS


def drop_arrival_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each run's file drop arrived on time and which files match no run."""
    workspace = Workspace(spark, sf_dir)
    return audit_arrivals(
        workspace.input("cust_drop_lines"), workspace.input("run_calendar")
    )


def customer_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate IDs within each customer file."""
    return find_key_conflicts(Workspace(spark, sf_dir).input("cust_drop_lines"))


def drop_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every field of each customer file and infer its type."""
    return infer_layouts(Workspace(spark, sf_dir).input("cust_drop_lines"))


def export_fidelity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer values that a CSV or plain text export would alter."""
    return audit_export_fidelity(Workspace(spark, sf_dir).input("cust_master"))


def txn_parse_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per line, the data that permissive transaction parsing would silently lose."""
    workspace = Workspace(spark, sf_dir)
    audit_parse_losses(workspace.input("txn_drop_lines"), workspace.table("losses"))
    return workspace.read("losses").select("line_id", "load_dt", "issue", "raw_value")


def txn_quoted_comma_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pending transactions, repairing fields that contain quoted commas."""
    workspace = Workspace(spark, sf_dir)
    lines_df = workspace.input("txn_drop_lines")
    load_repairing_quotes(
        lines_df, workspace.table("transactions"), workspace.table("suspect")
    )
    return workspace.read("transactions").select(
        "line_id", "load_dt", "outcome", *TRANSACTION_COLUMNS
    )


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each day's transaction lines."""
    return draw_audit_sample(Workspace(spark, sf_dir).input("txn_drop_lines"))
