"""Running aggregates over the transaction feed, upserted into tables after every micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.functions.dates import load_date, sale_date
from quaywork.functions.numbers import null_safe_add, amount_sum
from quaywork.operators.merge import merge_into
from quaywork.schemas import TRANSACTION, TRANSACTION_LINES
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.scratch import ScratchSpace
from quaywork.streaming.feed import StreamRun, upsert_batch, with_batch_id


def total_sale_days(
    customers: DataFrame, feed: str, table: str, run: StreamRun
) -> None:
    """Maintain sales totals by sale date and customer profession, including late-arriving rows.

    The profession lookup is snapshotted at startup. Each batch is pre-aggregated by customer and
    date, so even a high-volume customer contributes only one row per date to the join.
    """
    spark = customers.sparkSession
    run.claim(spark, table)
    keys = ["sale_date", "custprofession"]
    by_id = customers.groupBy(F.col("id").alias("custno"))
    with ScratchSpace(spark) as job_scratch:
        professions = job_scratch.store(
            by_id.agg(F.min("custprofession").alias("custprofession"))
        )

        def write_batch(lines: DataFrame, batch_id: int) -> None:
            totals_df = (
                parse_transactions(lines)
                .groupBy("custno", sale_date())
                .agg(F.count("*").alias("row_count"), amount_sum())
                .join(professions.rows, "custno", "left")
                .groupBy(*keys)
                .agg(
                    F.sum("row_count").alias("row_count"),
                    F.sum("amount_sum").alias("amount_sum"),
                )
                .withColumn("sale_month", F.trunc("sale_date", "month"))
            )
            with ScratchSpace(spark) as batch_scratch:
                updates_df = batch_scratch.store(
                    with_batch_id(totals_df, batch_id)
                ).rows
                upsert_batch(updates_df, table, keys, "sale_month", _merge_totals)

        run.for_each_batch(run.read(spark, feed, TRANSACTION_LINES), write_batch)


def count_hourly_intake(
    spark: SparkSession, feed: str, table: str, run: StreamRun
) -> None:
    """Count lines per arrival hour: total, wrong field count, null ``txnno`` and late-arriving.

    No watermark is set, so late data is never dropped. The streaming state holds one row per hour,
    and each batch upserts the counts for the hours it changed.
    """
    run.claim(spark, table)
    hourly_counts_df = (
        parse_transactions(run.read(spark, feed, TRANSACTION_LINES))
        .groupBy(
            F.to_date("arrived_at").alias("arrival_date"),
            F.hour("arrived_at").alias("arrival_hour"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.size("fields") != len(TRANSACTION)).alias("misshapen_lines"),
            F.count_if(F.isnull("txnno")).alias("null_txnno"),
            F.count_if(sale_date() < load_date()).alias("late_lines"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with_month_df = batch_df.withColumn(
            "arrival_month", F.trunc("arrival_date", "month")
        )
        with ScratchSpace(spark) as scratch:
            updates_df = scratch.store(with_month_df).rows
            merge_into(
                updates_df, table, ["arrival_date", "arrival_hour"], "arrival_month"
            )

    run.for_each_update(hourly_counts_df, write_batch, state_partitions=4)


def _merge_totals(stored: Column, incoming: Column) -> Column:
    return stored.withField(
        "row_count", stored.row_count + incoming.row_count
    ).withField("amount_sum", null_safe_add(stored.amount_sum, incoming.amount_sum))
