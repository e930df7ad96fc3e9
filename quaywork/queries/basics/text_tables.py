"""Create, load and read tables backed by delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.catalog.text_tables import TextTable
from quaywork.plans.history.loads import attach_history, text_history_table
from quaywork.queries.workspace import Workspace
from quaywork.schemas import TRANSACTION
from quaywork.sources.transactions import history_rows


def text_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read pending transaction files through a text table, one row per line."""
    workspace = Workspace(spark, sf_dir)
    attach_history(
        spark, workspace.table("transactions"), workspace.transaction_files()
    )
    return workspace.read("transactions")


def create_text_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate a managed text table, then create it again to show that its rows are preserved."""
    workspace = Workspace(spark, sf_dir)
    staging_table = TextTable(spark, workspace.table("staging"), TRANSACTION)
    staging_table.create()
    staging_table.append(
        history_rows(workspace.input("txn_drop_lines")).drop("load_dt")
    )
    staging_table.create()
    return staging_table.read()


def create_external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate, drop and reattach an external partitioned text table, preserving its rows."""
    workspace = Workspace(spark, sf_dir)
    history_table = text_history_table(
        spark, workspace.table("history"), workspace.path("history")
    )
    history_table.create()
    history_table.append(history_rows(workspace.input("txn_drop_lines")))
    history_table.drop()
    attach_history(spark, history_table.name, history_table.location)
    return history_table.read()


def load_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending files into a staging table twice; the second load overwrites the first."""
    workspace = Workspace(spark, sf_dir)
    pending_dir = workspace.transaction_files()
    staging_table = TextTable(spark, workspace.table("staging"), TRANSACTION)
    staging_table.create()
    staging_table.load(pending_dir)
    staging_table.load(pending_dir)
    return staging_table.read()
