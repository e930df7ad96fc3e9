"""Streaming queries that each run several micro-batches and restart once from a checkpoint."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.functions.numbers import amount_sum
from quaywork.operators.counting import union_all
from quaywork.queries.streams.replay import Replay
from quaywork.queries.workspace import Workspace
from quaywork.schemas import CUSTOMER_COLUMNS
from quaywork.streaming.closing import close_sale_days
from quaywork.streaming.customers import ingest_customers, upsert_customers
from quaywork.streaming.replica import reconcile_continuously
from quaywork.streaming.totals import count_hourly_intake, total_sale_days
from quaywork.streaming.transactions import load_history, pass_on_once


def stream_customer_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest customer drops as they arrive and return the valid records."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "cust_drop_lines")
    tables = workspace.table("customers"), workspace.table("rejected")
    replay.play(partial(ingest_customers, spark, *replay.feeds, *tables))
    return workspace.read("customers").select("line_id", "drop_date", *CUSTOMER_COLUMNS)


def stream_customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all customer drops and return the latest record for each customer."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "cust_drop_lines")
    replay.play(
        partial(upsert_customers, spark, *replay.feeds, workspace.table("customers"))
    )
    columns = *CUSTOMER_COLUMNS, "drop_date", "first_drop_date", "sightings"
    return workspace.read("customers").select(*columns)


def stream_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append transaction lines as they arrive and return the resulting history."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "txn_drop_lines")
    replay.play(partial(load_history, spark, *replay.feeds, workspace.table("history")))
    return workspace.read("history")


def stream_txn_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate incoming transactions against the history and earlier lines in the stream."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "txn_drop_lines")
    tables = workspace.table("emitted"), workspace.table("rejected")
    replay.play(
        partial(pass_on_once, workspace.input("txn_history"), *replay.feeds, *tables)
    )
    return workspace.read("emitted").drop("batch_id")


def stream_sale_day_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final totals by sale date and customer profession."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "txn_drop_lines")
    customers_df = workspace.input("cust_master")
    replay.play(
        partial(total_sale_days, customers_df, *replay.feeds, workspace.table("totals"))
    )
    return workspace.read("totals").select(
        "sale_date", "custprofession", "row_count", "amount_sum"
    )


def stream_hourly_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transaction feed's final counts by arrival hour."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "txn_drop_lines")
    replay.play(
        partial(count_hourly_intake, spark, *replay.feeds, workspace.table("intake"))
    )
    return workspace.read("intake").drop("arrival_month")


def stream_replica_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the differences that remain once the history and its replica are fully loaded."""
    workspace = Workspace(spark, sf_dir)
    replay = Replay(
        workspace, "txn_history", "txn_replica", order_by=("load_dt", "txnno")
    )
    tables = workspace.table("differences"), workspace.table("counts")
    replay.play(partial(reconcile_continuously, spark, *replay.feeds, *tables))
    return workspace.read("differences").select(
        "load_dt", "txnno", "source_rows", "target_rows"
    )


def stream_close_sale_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts and amount totals by sale date and outcome.

    The ``outcome`` is ``published``, ``open`` (the date is still within its grace period), or the
    reason the rows were diverted: ``late``, ``future`` or ``undated``.
    """
    workspace = Workspace(spark, sf_dir)
    replay = Replay(workspace, "txn_drop_lines")
    outcomes = {
        "published": F.lit("published"),
        "open": F.lit("open"),
        "diverted": F.col("reason"),
    }
    replay.play(
        partial(close_sale_days, spark, *replay.feeds, *map(workspace.table, outcomes))
    )
    df = union_all(
        workspace.read(table).select("sale_date", outcome.alias("outcome"), "amount")
        for table, outcome in outcomes.items()
    )
    return df.groupBy("sale_date", "outcome").agg(
        F.count("*").alias("row_count"), amount_sum()
    )
