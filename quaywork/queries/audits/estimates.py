"""Sketch-based approximate queries over the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.audits import sketches
from quaywork.queries.workspace import Workspace


def approx_distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per load date, per week and overall from stored daily sketches."""
    workspace = Workspace(spark, sf_dir)
    sketches.sketch_customers(
        workspace.input("txn_history"), workspace.table("sketches")
    )
    return sketches.estimate_customers(spark, workspace.table("sketches"))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles per load date and overall."""
    return sketches.estimate_amount_percentiles(
        Workspace(spark, sf_dir).input("txn_history")
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters in the history table's candidate key columns."""
    return sketches.find_heavy_keys(Workspace(spark, sf_dir).input("txn_history"))


def approx_already_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check pending transaction numbers against a stored membership filter of loaded numbers."""
    workspace = Workspace(spark, sf_dir)
    sketches.summarise_numbers(workspace.input("txn_history"), workspace.path("filter"))
    return sketches.screen_numbers(
        workspace.input("txn_drop_lines"), workspace.path("filter")
    )
