"""Publish each sale date partition once, after its grace period expires."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    drop_partitions,
    list_partition_values,
    read_table,
    replace_partitions,
)
from quaywork.functions.columns import first_matching_label, literal
from quaywork.functions.dates import sale_date
from quaywork.schemas import HISTORY_COLUMNS, TRANSACTION_LINES
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace
from quaywork.streaming.feed import StreamRun, with_batch_id


def close_sale_days(
    spark: SparkSession,
    feed: str,
    closed_table: str,
    open_table: str,
    diverted_table: str,
    run: StreamRun,
    grace_days: int = 3,
) -> None:
    """Buffer transactions by sale date and publish each date once its grace period expires.

    The cutoff is driven by the latest arrival date, so a mistyped sale date cannot close a
    partition early. Rows are staged in ``open_table``, which holds at most ``grace_days`` + 1
    dates. Expired partitions move to ``closed_table``, where they are immutable.

    Rather than being silently dropped, as with a watermark, rejected rows go to ``diverted_table``
    with a ``reason``: ``undated``, ``future`` (sale date after arrival date) or ``late``.
    """
    run.claim(spark, closed_table, open_table, diverted_table)
    # Maps each batch ID to the earliest sale date still open after that batch.
    cutoffs = Journal(spark, (Location(spark, run.checkpoint) / "open-from").uri)

    def route_rows(df: DataFrame, cutoff: date) -> None:
        lag_days = F.datediff("arrival_date", "sale_date")
        is_late = (lag_days > grace_days) | (F.col("sale_date") < literal(cutoff))
        reason = first_matching_label(
            {"undated": F.isnull("sale_date"), "future": lag_days < 0, "late": is_late}
        )
        replace_partitions(
            df.filter(reason.isNull()), open_table, ["sale_date", "batch_id"]
        )
        rejected_df = df.withColumn("reason", reason).filter(F.isnotnull("reason"))
        replace_partitions(rejected_df, diverted_table, ["batch_id"])

    def publish_partitions(cutoff: date, new_cutoff: date) -> None:
        date_col = F.col("sale_date")
        is_expired = (date_col >= literal(cutoff)) & (date_col < literal(new_cutoff))
        expired_df = read_table(spark, open_table).filter(is_expired).drop("batch_id")
        replace_partitions(expired_df, closed_table, ["sale_date"])

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        cutoff = (
            date.fromisoformat(cutoffs[str(batch_id - 1)]) if batch_id else date.min
        )
        transactions_df = parse_transactions(lines).select(
            "line_id",
            *HISTORY_COLUMNS,
            F.to_date("arrived_at").alias("arrival_date"),
            sale_date()
        )
        with ScratchSpace(spark) as scratch:
            batch_df = scratch.store(with_batch_id(transactions_df, batch_id)).rows
            route_rows(batch_df, cutoff)
            max_arrival = batch_df.agg(F.max("arrival_date")).first()[0]
        new_cutoff = (
            max(cutoff, max_arrival - timedelta(grace_days)) if max_arrival else cutoff
        )
        publish_partitions(cutoff, new_cutoff)
        cutoffs.record(str(batch_id), new_cutoff.isoformat())

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in cutoffs:
            process_batch(lines, batch_id)
        # Drop published partitions only after journaling the cutoff, so a replay never needs them.
        cutoff = cutoffs[str(batch_id)]
        published_dates = [
            day for day in list_partition_values(spark, open_table) if day < cutoff
        ]
        drop_partitions(spark, open_table, published_dates)

    run.for_each_batch(run.read(spark, feed, TRANSACTION_LINES), write_batch)
