"""Queries for outlier detection, imputation, customer segmentation and record linkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.models.ages import impute_ages
from quaywork.models.amount_limits import derive_amount_limits
from quaywork.models.linkage import link_customers
from quaywork.models.load_volume import flag_load_volumes
from quaywork.models.payment import payment_label, score_cash, train_cash_model
from quaywork.models.segments import segment_customers
from quaywork.queries.workspace import Workspace
from quaywork.schemas import CUSTOMER
from quaywork.sources.csv import well_formed


def amount_limits_clipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lower and upper bounds on plausible amounts for each category."""
    return derive_amount_limits(Workspace(spark, sf_dir).input("txn_history"))


def load_volume_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each load's volume with the volume expected from its weekday and the trend."""
    return flag_load_volumes(Workspace(spark, sf_dir).input("txn_history"))


def spendby_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each transaction's probability of cash payment, training with a 20% holdout."""
    workspace = Workspace(spark, sf_dir)
    is_holdout = F.coalesce(F.col("txnno") % 5 == 0, F.lit(False)).alias("held_out")
    history_df = workspace.input("txn_history").select("*", payment_label(), is_holdout)
    train_cash_model(history_df.filter(~F.col("held_out")), workspace.path("model"))
    df = history_df.select(
        "txnno", "load_dt", "amount", "category", "state", "label", "held_out"
    )
    return score_cash(df, workspace.path("model"))


def customer_age_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's known, estimated and imputed age."""
    workspace = Workspace(spark, sf_dir)
    impute_ages(
        workspace.input("cust_master"),
        workspace.input("txn_history"),
        workspace.table("customers"),
    )
    columns = "id", "known_age", "held_out", "estimated_age", "filled_age"
    return workspace.read("customers").select(*columns)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the metrics and assigned segment (one of six) for each customer with purchases."""
    workspace = Workspace(spark, sf_dir)
    return segment_customers(
        workspace.input("txn_history"), workspace.table("segment_model"), segments=6
    )


def customer_fuzzy_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each customer ID in the master table and landing files to a person."""
    workspace = Workspace(spark, sf_dir)
    landing_df = well_formed(
        workspace.input("cust_drop_lines").select("line"), CUSTOMER
    )
    customers_df = workspace.input("cust_master").union(landing_df)
    link_customers(
        customers_df, workspace.table("persons"), workspace.table("linkage_model")
    )
    return workspace.read("persons")
