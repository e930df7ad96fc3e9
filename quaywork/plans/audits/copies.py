"""Reconcile history replicas and published snapshots against their sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.functions.numbers import amount_sum
from quaywork.operators.reconcile import (
    union_source_and_target,
    compare_groups,
    differing_partitions,
    row_differences,
    source_target_counts,
)
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from quaywork.session import create_small_df
from quaywork.sources.json_lines import parse_json_lines
from quaywork.sources.snapshots import (
    SNAPSHOT_PREFIX,
    list_snapshots,
    read_snapshot_lines,
)

_ROWS_PER_TASK = 250_000
_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 500


def reconcile_partitions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two copies of the history per load date, by counts, totals and content.

    Content is compared by fingerprint, so both sides are scanned once and no raw rows are shuffled.
    """
    return compare_groups(source, target, ["load_dt"], amount_sum()).select(
        "load_dt",
        F.zeroifnull("source.row_count").alias("source_rows"),
        F.zeroifnull("target.row_count").alias("target_rows"),
        F.col("source.amount_sum").alias("source_amount"),
        F.col("target.amount_sum").alias("target_amount"),
        "verdict",
    )


def reconcile_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two copies of the history.

    Load dates with matching fingerprints are filtered out before the shuffle. A changed row
    appears twice, once with its source values and once with its target values.
    """
    date_differs = _differing_dates_filter(source, target)
    differences = row_differences(
        source.filter(date_differs), target.filter(date_differs)
    )
    return differences.toDF(*source.columns, "source_copies", "target_copies")


def reconcile_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the values lost, gained or changed from source to target, per load date and column.

    Rows are matched on load date and transaction number where that key is unique on each side.
    Matching uses an aggregate instead of a join, so duplicate keys cannot cause a fan-out.
    For dates with matching fingerprints, only the keys are shuffled, to count the pairs.

    Rows are repartitioned before they are sorted, and the partition count scales with the row
    count, so per-task memory does not grow with the history.
    """
    columns = TRANSACTION_COLUMNS[1:]
    values = F.col("values")
    in_source = F.col("in_source")
    date_differs = _differing_dates_filter(source, target)
    combined = union_source_and_target(source, target).filter(
        F.isnotnull("txnno") & (date_differs | ~date_differs & in_source)
    )
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    pairs = (
        _drop_hot_keys(combined)
        .select(
            "load_dt",
            "txnno",
            in_source,
            F.when(date_differs, F.struct(*columns)).alias("values"),
        )
        .repartition(
            max(parallelism, combined.count() // _ROWS_PER_TASK), "load_dt", "txnno"
        )
        .groupBy("load_dt", "txnno")
        .agg(
            *source_target_counts(),
            F.first(F.when(in_source, values), ignorenulls=True).alias("sent"),
            F.first(F.when(~in_source, values), ignorenulls=True).alias("received"),
        )
        .filter(
            (F.col("source_rows") == 1) & (~date_differs | (F.col("target_rows") == 1))
        )
    )

    def count_differences(name: str) -> Column:
        source_value = F.col("sent")[name]
        target_value = F.col("received")[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("pairs"),
            F.count_if(source_value.isNotNull() & target_value.isNull()).alias("lost"),
            F.count_if(source_value.isNull() & target_value.isNotNull()).alias(
                "gained"
            ),
            F.count_if(source_value != target_value).alias("changed"),
        )

    daily_counts = pairs.groupBy("load_dt").agg(
        F.array(*map(count_differences, columns)).alias("tallies")
    )
    return daily_counts.select("load_dt", F.inline("tallies"))


def reconcile_snapshots(
    customers: DataFrame, snapshot_root: str, *, prefix: str = SNAPSHOT_PREFIX
) -> DataFrame:
    """Compare every JSON snapshot, complete or not, with the customer table row by row."""
    spark = customers.sparkSession
    folders = list_snapshots(spark, snapshot_root, prefix)
    parsed = parse_json_lines(
        read_snapshot_lines(spark, snapshot_root, list(folders)), CUSTOMER
    )

    # A malformed line becomes a null struct, while an all-null customer is a struct of nulls.
    customer_struct = F.struct(*CUSTOMER_COLUMNS)
    snapshot_counts = (
        parsed.filter(F.col("verdict") != "blank")
        .groupBy(
            "folder",
            F.when(F.col("verdict") == "sound", customer_struct).alias("customer"),
        )
        .agg(F.count("*").alias("lines"))
    )
    table_counts = customers.groupBy(customer_struct.alias("customer")).agg(
        F.count("*").alias("held")
    )
    totals = (
        snapshot_counts.join(table_counts, "customer", "left")
        .groupBy("folder")
        .agg(
            F.sum(F.when(F.isnull("customer"), F.col("lines"))).alias(
                "malformed_lines"
            ),
            F.sum(F.when(F.isnotnull("customer"), F.col("lines"))).alias(
                "snapshot_rows"
            ),
            F.sum(F.least("lines", F.zeroifnull("held"))).alias("matching_rows"),
        )
    )
    folders_df = create_small_df(
        spark, folders.items(), "folder string, finished boolean"
    )
    unmatched_counts = {
        "only_in_snapshot": F.col("snapshot_rows") - F.col("matching_rows"),
        "only_in_table": customers.count() - F.col("matching_rows"),
    }
    return (
        folders_df.join(totals, "folder", "left")
        .fillna(0)
        .withColumns(unmatched_counts)
    )


def _differing_dates_filter(source: DataFrame, target: DataFrame) -> Column:
    return F.col("load_dt").isin(list(differing_partitions(source, target, "load_dt")))


def _drop_hot_keys(rows: DataFrame) -> DataFrame:
    """Drop the hottest keys that a sample shows are duplicated on a side and cannot be paired."""
    keys = ["load_dt", "txnno"]
    sample = rows.select(*keys, "in_source").sample(_SAMPLE_FRACTION, seed=0)
    duplicates = sample.groupBy(*sample.columns).count().filter(F.col("count") > 1)
    hot_keys = duplicates.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select(*keys)
    collected_hot_keys = create_small_df(
        rows.sparkSession, hot_keys.collect(), hot_keys.schema
    )
    return rows.join(F.broadcast(collected_hot_keys), keys, "anti")
