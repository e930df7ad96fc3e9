"""Streaming ingestion of customer file drops from a directory of customer line records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.merged import MergedTable
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS, CUSTOMER_LINES
from quaywork.sources.csv import parse_csv
from quaywork.sources.drops import parse_drop_customers, filter_to_drop_files
from quaywork.streaming.feed import StreamRun


def ingest_customers(
    spark: SparkSession, feed: str, table: str, quarantine: str, run: StreamRun
) -> None:
    """Append valid customers to ``table`` and malformed lines to ``quarantine`` as they arrive.

    Both tables are partitioned by ``drop_date``. Lines that are not from drop files are ignored.
    """
    run.claim(spark, table, quarantine)

    def route_rows(df: DataFrame) -> dict[str, DataFrame]:
        valid_df = df.filter(F.isnull("defect")).select(
            "line_id", *CUSTOMER_COLUMNS, "drop_date"
        )
        malformed_df = df.filter(F.isnotnull("defect")).select(
            "line_id", F.col("defect").alias("reason"), "line", "drop_date"
        )
        return {table: valid_df, quarantine: malformed_df}

    lines = filter_to_drop_files(run.read(spark, feed, CUSTOMER_LINES))
    run.append_to_tables(parse_csv(lines, CUSTOMER), route_rows, "drop_date")


def upsert_customers(
    spark: SparkSession, feed: str, table: str, run: StreamRun
) -> None:
    """Upsert the latest record for each customer from file drops that may arrive out of order.

    Records are ordered by drop date, then line position, so a late-arriving older drop only
    increments ``sightings`` and may lower ``first_drop_date``. Each batch writes only the customers
    it contains.
    """
    run.claim(spark, table)
    customer_table = MergedTable(
        spark,
        table,
        key="id",
        combine={
            "latest": "max(latest)",
            "first_drop_date": "min(first_drop_date)",
            "sightings": "sum(sightings)",
        },
        shown=["id", "latest.*", "first_drop_date", "sightings"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy("id").agg(
            F.max(F.struct("drop_date", "line_id", *CUSTOMER_COLUMNS[1:])).alias(
                "latest"
            ),
            F.min("drop_date").alias("first_drop_date"),
            F.count("*").alias("sightings"),
        )
        customer_table.add(updates_df, batch_id)

    stream_df = parse_drop_customers(run.read(spark, feed, CUSTOMER_LINES))
    run.for_each_batch(stream_df.filter(F.isnotnull("id")), write_batch)
