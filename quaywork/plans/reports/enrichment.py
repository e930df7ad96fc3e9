"""Enrich transactions with customer attributes without dropping or duplicating transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import overwrite_table, read_table
from quaywork.functions.dates import sale_date
from quaywork.operators.as_of import as_of_join
from quaywork.operators.lookup import fits_broadcast, lookup_join
from quaywork.operators.partitions import worth_regrouping
from quaywork.operators.picking import deduplicate_by_key
from quaywork.operators.reconcile import reconcile_counts
from quaywork.plans.customers.changes import customers_by_day
from quaywork.schemas import CUSTOMER_COLUMNS
from quaywork.session import settings
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.scratch import ScratchSpace


def publish_enriched(
    history: DataFrame,
    customers: DataFrame,
    table: str,
    *,
    broadcast_megabytes: int | None = None,
) -> None:
    """Join customer attributes to the history and write the result partitioned by load date.

    Customers are deduplicated by id, keeping the row that sorts first, and ``known_customer`` flags
    matched transactions. The skewed walk-in account key is never concentrated in a single task.
    The join avoids shuffling the history if the customers fit within ``broadcast_megabytes``, which
    defaults to the session's broadcast threshold. Otherwise a single shuffle covers both the join
    and the clustering by date.
    """
    spark = history.sparkSession
    customer_attributes_df = deduplicate_by_key(customers, "id").select(
        F.col("id").alias("custno"),
        F.lit(True).alias("known_customer"),
        *CUSTOMER_COLUMNS[1:],
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": f"{broadcast_megabytes}m"}
    with ScratchSpace(spark) as scratch, settings(
        spark, broadcast_conf if broadcast_megabytes else {}
    ):
        lookup = scratch.store(customer_attributes_df)
        enriched_df = lookup_join(history, lookup, ["custno"], grouped_by="load_dt")
        enriched_df = enriched_df.fillna({"known_customer": False})
        should_rebalance = fits_broadcast(lookup) and worth_regrouping(
            history, ["load_dt"]
        )
        overwrite_table(enriched_df, table, ["load_dt"], regroup=should_rebalance)
    reconcile_counts(history, read_table(spark, table), strict=True)


def customers_as_of_sale(
    transaction_lines: DataFrame, drop_lines: DataFrame
) -> DataFrame:
    """Enrich each transaction line with the customer's age and profession as of the sale date.

    Values come from the latest file drop on or before that date that contains the customer.
    """
    scratch = ScratchSpace(transaction_lines.sparkSession)
    sales_df = parse_transactions(transaction_lines).select(
        "line_id", "txnno", "txndate", "custno", sale_date()
    )
    snapshots_df = customers_by_day(drop_lines).select(
        F.col("id").alias("custno"), "drop_date", "custage", "custprofession"
    )
    joined_df = as_of_join(
        scratch.store(sales_df).rows,
        snapshots_df,
        "custno",
        "sale_date",
        "drop_date",
        scratch,
    )
    return joined_df.drop("sale_date")
