"""Enriched transactions and spending reports."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.reports.enrichment import customers_as_of_sale, publish_enriched
from quaywork.plans.reports.spending import (
    export_sales_rollup,
    refresh_spending,
    refresh_spending_from_files,
)
from quaywork.queries.workspace import RUN_TS, Workspace


def enriched_transactions_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the history with each customer's name, age and profession."""
    workspace = Workspace(spark, sf_dir)
    history_df = workspace.input("txn_history")
    customers_df = workspace.input("cust_master")
    publish_enriched(
        history_df, customers_df, workspace.table("enriched"), broadcast_megabytes=128
    )
    enriched_df = workspace.read("enriched")
    return enriched_df.select(
        *history_df.columns, *enriched_df.drop(*history_df.columns).columns
    )


def transactions_as_of_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join pending transactions to their customer records as of the sale date."""
    workspace = Workspace(spark, sf_dir)
    return customers_as_of_sale(
        workspace.input("txn_drop_lines"), workspace.input("cust_drop_lines")
    )


def customer_spend_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer spending summary from the history, then update it from pending files."""
    workspace = Workspace(spark, sf_dir)
    tables = workspace.table("spending"), workspace.table("daily_spending")
    refresh_spending(workspace.input("txn_history"), *tables)
    refresh_spending_from_files(spark, workspace.transaction_files(), *tables)
    return workspace.read("spending")


def spend_rollup_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return the sales rollup by month, state and category, including subtotals."""
    workspace = Workspace(spark, sf_dir)
    return export_sales_rollup(
        workspace.input("txn_history"), workspace.path("sales_"), RUN_TS
    )
