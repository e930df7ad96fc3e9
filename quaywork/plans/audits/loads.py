"""Audit the history for duplicate loads, sequence gaps, orphan records and late-arriving rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.functions.dates import load_date, sale_date
from quaywork.functions.numbers import amount_sum, greatest_common_divisor
from quaywork.operators.reconcile import HASH_COLUMNS, content_hashes, fingerprint
from quaywork.operators.sequences import compress_to_ranges, with_preceding_max
from quaywork.schemas import TRANSACTION_COLUMNS
from quaywork.sources.drops import parse_drop_customers
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.scratch import ScratchSpace


def audit_repeated_loads(history: DataFrame) -> DataFrame:
    """Detect load dates that were appended twice or that received an earlier day's rows.

    ``times_loaded`` is the GCD of the occurrence counts of a date's distinct rows. ``seen_before``
    counts the distinct rows that also appear on an earlier date, and ``same_as`` is the earliest
    prior date with exactly the same distinct rows. Rows are shuffled as 128-bit hashes.
    """
    hashed = history.withColumns(content_hashes(TRANSACTION_COLUMNS))
    hash_counts = hashed.groupBy(*HASH_COLUMNS, "load_dt").agg(
        F.count("*").alias("copies")
    )
    first_seen = F.min("load_dt").over(Window.partitionBy(*HASH_COLUMNS))
    # For n rows the distinct counts sum to at most n, so collect_set holds under sqrt(2n) values.
    daily_stats = (
        hash_counts.withColumn("is_repeat", first_seen < F.col("load_dt"))
        .groupBy("load_dt")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            greatest_common_divisor(F.collect_set("copies")).alias("times_loaded"),
            F.count_if("is_repeat").alias("seen_before"),
            fingerprint(),
        )
    )
    first_match_dt = F.min("load_dt").over(
        Window.partitionBy("distinct_rows", "fingerprint")
    )
    return daily_stats.withColumn(
        "same_as", F.when(first_match_dt < F.col("load_dt"), first_match_dt)
    ).drop("fingerprint")


def find_number_gaps(history: DataFrame, waiting_lines: DataFrame) -> DataFrame:
    """Find the ranges of transaction numbers that are missing from the history.

    ``waiting_count`` is how many of a gap's numbers appear in the pending ``waiting_lines``.
    Missing numbers are never enumerated, so a gap may have any length.
    """
    ranges = compress_to_ranges(
        history.select("txnno"), parse_transactions(waiting_lines).select("txnno")
    )
    scratch = ScratchSpace(history.sparkSession)
    is_present = F.col("is_present")
    ordered_ranges = with_preceding_max(
        scratch.store(ranges).rows,
        "low",
        F.when(is_present, F.col("high")),
        "last_present",
        scratch,
    )
    # Each group holds the pending ranges that follow a loaded range, plus the next loaded range.
    candidate_gaps = ordered_ranges.groupBy("last_present").agg(
        F.min(F.when(is_present, F.col("low"))).alias("next_present"),
        F.sum(F.when(is_present, 0).otherwise(F.col("high") - F.col("low") + 1)).alias(
            "waiting"
        ),
    )
    start = F.try_add("last_present", F.lit(1))
    end = F.try_subtract("next_present", F.lit(1))
    return candidate_gaps.filter(start <= end).select(
        start.alias("gap_start"),
        end.alias("gap_end"),
        F.try_subtract(end, F.col("last_present")).alias("missing_count"),
        F.col("waiting").alias("waiting_count"),
    )


def find_orphans(
    history: DataFrame, customers: DataFrame, drop_lines: DataFrame
) -> DataFrame:
    """Aggregate the transactions whose customer number is missing from the customer table.

    ``first_drop_date`` is the date of the earliest file drop containing the customer. All three
    inputs are reduced to one row per customer before they are joined.
    """
    customer_totals = history.groupBy("custno").agg(
        F.count("*").alias("row_count"),
        amount_sum(),
        F.min(load_date()).cast("string").alias("first_load_dt"),
        F.max(load_date()).cast("string").alias("last_load_dt"),
    )
    custno = F.col("id").alias("custno")
    drops_by_customer = parse_drop_customers(drop_lines).groupBy(custno)
    return customer_totals.join(
        customers.select(custno).distinct(), "custno", "anti"
    ).join(
        drops_by_customer.agg(F.min("drop_date").alias("first_drop_date")),
        "custno",
        "left",
    )


def report_late_arrivals(history: DataFrame) -> DataFrame:
    """Report the lag in days between sale and load for each sale date.

    ``lag_p95`` is the exact 95th percentile of the lag. It is computed from a histogram
    with one row per sale date and load date.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    histogram = (
        history.groupBy("txndate", "load_dt")
        .count()
        .groupBy(sale_date(), F.datediff(load_date(), sale_date()).alias("lag"))
        .agg(F.sum("count").alias("rows"))
    )
    date_window = Window.partitionBy("sale_date")
    reaches_p95 = (
        F.sum(row_count).over(date_window.orderBy("lag")) * 100
        >= F.sum(row_count).over(date_window) * 95
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        histogram.withColumn("mostly_in", reaches_p95)
        .groupBy("sale_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(lag < 0).alias("early_rows"),
            count_rows_where(lag == 0).alias("same_day_rows"),
            count_rows_where(lag > 0).alias("late_rows"),
            F.max(lag).alias("max_lag"),
            F.min(F.when(F.col("mostly_in"), lag)).alias("lag_p95"),
        )
    )
