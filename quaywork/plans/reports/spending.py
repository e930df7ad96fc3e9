"""Recurring spending reports: a per-customer summary and a sales rollup."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.merged import MergedTable
from quaywork.catalog.tables import (
    create_table,
    describe,
    read_table,
    replace_partitions,
    set_properties,
)
from quaywork.functions.dates import TimestampFormat, sale_date
from quaywork.functions.numbers import null_safe_add, amount_sum, finite_or_null
from quaywork.operators.counting import count_by
from quaywork.progress import StepCallback, log_step
from quaywork.sinks.files import write_json
from quaywork.sources.json_lines import read_json_export
from quaywork.sources.transactions import (
    history_rows,
    list_load_dates,
    read_transaction_lines,
)
from quaywork.storage.scratch import ScratchSpace

_PENDING_DATES_PROPERTY = "quaywork.unfinished_dates"

# Top days kept per customer, by max amount and by recency, as fallbacks when a date is replaced.
_TOP_DAYS_LIMIT = 4

# A remainder below this fraction of the subtracted amount has lost too much precision.
_MIN_REMAINDER = 1e-5


def refresh_spending(
    transactions: DataFrame,
    summary_table: str,
    daily_table: str,
    *,
    load_dates: list[str] | None = None,
    on_step: StepCallback = log_step,
) -> None:
    """Incrementally refresh the per-customer spending summary from complete load dates.

    ``transactions`` replace all previous data for their dates. ``load_dates`` defaults to the dates
    they contain. ``daily_table`` stores daily aggregates per customer, and only those for these
    dates are read: the old values are subtracted from the summary and the new ones added.
    A maximum cannot be retracted, so each customer's top days by amount and by recency are kept as
    fallbacks. A customer is recomputed from all dates only if those are exhausted or the sum loses
    precision. The summary is filtered to the affected customers before it is shuffled.

    The daily aggregates are written first, reported as step ``shares_written``. After an
    interruption, the next run recomputes the customers of the pending dates to avoid double
    counting.
    """
    spark = transactions.sparkSession
    summary = _summary_table(spark, summary_table)
    dates = (
        list(count_by(transactions, "load_dt")) if load_dates is None else load_dates
    )
    spend_df = transactions.select(
        "custno", F.lit(1).alias("rows"), "amount", "load_dt"
    )
    create_table(
        spark, daily_table, _aggregate_daily_spend(spend_df).schema, ["load_dt"]
    )
    pending_dates = (
        describe(spark, daily_table).properties.get(_PENDING_DATES_PROPERTY, "").split()
    )
    affected_dates = sorted({*dates, *pending_dates})
    set_properties(
        spark, daily_table, {_PENDING_DATES_PROPERTY: " ".join(affected_dates)}
    )

    with ScratchSpace(spark) as scratch:
        previous_df = scratch.write(
            read_table(spark, daily_table).filter(F.col("load_dt").isin(dates))
        )
        # A zero-count tombstone keeps a customer removed from a replaced date visible to refreshes.
        tombstones_df = previous_df.select("custno", F.lit(0), F.lit(None), "load_dt")
        replace_partitions(
            _aggregate_daily_spend(spend_df.union(tombstones_df)),
            daily_table,
            ["load_dt"],
        )
        on_step("shares_written", daily_table)

        daily_df = read_table(spark, daily_table)
        states_df = _aggregate_customer_states(
            daily_df.filter(F.col("load_dt").isin(affected_dates))
        )
        if summary.exists():
            if pending_dates:
                states_df = states_df.withColumn("is_stale", F.lit(True))
            else:
                stored_df = summary.combined_for(
                    scratch.store(states_df.select("custno")), scratch
                )
                states_df = _apply_daily_deltas(
                    stored_df, _aggregate_customer_states(previous_df), states_df, dates
                )
            states_df = _recompute_stale_states(scratch.write(states_df), daily_df)
        summary.add(states_df)
    set_properties(spark, daily_table, {_PENDING_DATES_PROPERTY: ""})


def refresh_spending_from_files(
    spark: SparkSession,
    source_root: str,
    summary_table: str,
    daily_table: str,
    load_dates: list[str] | None = None,
) -> None:
    """Apply daily transaction files to the per-customer spending summary."""
    dates = list_load_dates(spark, source_root) if load_dates is None else load_dates
    transactions = history_rows(read_transaction_lines(spark, source_root, dates))
    refresh_spending(transactions, summary_table, daily_table, load_dates=dates)


def sales_rollup(history: DataFrame) -> DataFrame:
    """Roll up row counts, distinct customers and amounts by sale month, state and category.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null value.
    The history is pre-aggregated per customer at the finest grain before the rollup expands it
    into four grouping sets.
    """
    dimensions = ["sale_month", "state", "category"]
    month = F.when(sale_date().isNotNull(), F.substring("txndate", 1, 7))
    grouped = history.withColumn("sale_month", month).groupBy(*dimensions, "custno")
    rollup_df = (
        grouped.agg(F.count("*").alias("row_count"), amount_sum())
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct("custno").alias("customers"),
            F.sum("amount_sum").alias("amount_sum"),
        )
    )
    return rollup_df.select(
        "depth", *dimensions, "row_count", "customers", "amount_sum"
    )


def export_sales_rollup(
    history: DataFrame, destination_prefix: str, run_ts: datetime
) -> DataFrame:
    """Write the sales rollup as JSON Lines to a new timestamped folder, and read it back."""
    report_df = sales_rollup(history)
    folder = TimestampFormat.SNAPSHOT.text(run_ts, destination_prefix)
    write_json(report_df, folder)
    return read_json_export(history.sparkSession, folder, report_df.schema)


def _aggregate_daily_spend(df: DataFrame) -> DataFrame:
    return df.groupBy("custno", "load_dt").agg(
        F.sum("rows").alias("row_count"),
        amount_sum(),
        F.max(finite_or_null("amount")).alias("max_amount"),
    )


def _summary_table(spark: SparkSession, table: str) -> MergedTable:
    return MergedTable(
        spark,
        table,
        key="custno",
        combine={"state": "max_by(state, segment)"},
        keep="state.row_count > 0",
        shown=[
            "custno",
            "state.row_count AS row_count",
            "state.amount_sum AS amount_sum",
            "get(state.highest, 0).max_amount AS max_amount",
            "state.load_days AS load_days",
            "get(state.latest, 0).load_dt AS last_load_dt",
        ],
    )


def _top_days(days: Column) -> Column:
    return F.slice(F.sort_array(days, asc=False), 1, _TOP_DAYS_LIMIT)


def _aggregate_customer_states(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily rows (at most one per customer and date) into a ``state`` per ``custno``."""
    is_active = F.col("row_count") > 0
    state = F.struct(
        F.sum("row_count").alias("row_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.count_if(is_active).alias("load_days"),
        *(
            _top_days(F.collect_list(F.when(is_active, F.struct(*sort_columns)))).alias(
                name
            )
            for name, sort_columns in (
                ("highest", ["max_amount", "load_dt"]),
                ("latest", ["load_dt"]),
            )
        ),
    )
    return daily_df.groupBy("custno").agg(state.alias("state"))


def _apply_daily_deltas(
    stored_df: DataFrame, removed_df: DataFrame, added_df: DataFrame, dates: list[str]
) -> DataFrame:
    """Return the updated ``state`` and an ``is_stale`` flag for each customer in ``added_df``."""

    def with_join_key(states_df: DataFrame, alias: str) -> DataFrame:
        return states_df.select(
            F.struct("custno").alias("key"), F.col("state").alias(alias)
        )

    stored = F.col("old")
    removed = F.col("gone")
    added = F.col("new")
    remaining_rows, remaining_sum, remaining_days = (
        F.zeroifnull(stored[field]) - F.zeroifnull(removed[field])
        for field in ("row_count", "amount_sum", "load_days")
    )

    def get_retained_days(field: str) -> Column:
        return F.coalesce(
            F.filter(stored[field], lambda day: ~day.load_dt.isin(dates)), F.array()
        )

    def merge_top_days(field: str) -> Column:
        # A day outside the stored top days may outrank any new day below the last stored entry.
        is_complete = F.size(get_retained_days(field)) == remaining_days
        cutoff = F.try_element_at(stored[field], F.lit(-1))
        candidates = F.filter(
            F.concat(get_retained_days(field), added[field]),
            lambda day: is_complete | (day >= cutoff),
        )
        return _top_days(candidates).alias(field)

    has_amounts = F.get(get_retained_days("highest"), 0).max_amount.isNotNull()
    state = F.struct(
        (remaining_rows + added.row_count).alias("row_count"),
        null_safe_add(F.when(has_amounts, remaining_sum), added.amount_sum).alias(
            "amount_sum"
        ),
        (remaining_days + added.load_days).alias("load_days"),
        merge_top_days("highest"),
        merge_top_days("latest"),
    )
    is_exhausted = (remaining_days > 0) & (
        F.least(
            F.size(get_retained_days("highest")), F.size(get_retained_days("latest"))
        )
        == 0
    )
    is_imprecise = F.isnan(remaining_sum) | (
        F.abs(remaining_sum) < _MIN_REMAINDER * F.abs(removed.amount_sum)
    )
    is_stale = is_exhausted | (has_amounts & is_imprecise).eqNullSafe(True)
    return (
        with_join_key(added_df, "new")
        .join(with_join_key(stored_df, "old"), "key", "left")
        .join(with_join_key(removed_df, "gone"), "key", "left")
        .select("key.custno", state.alias("state"), is_stale.alias("is_stale"))
    )


def _recompute_stale_states(states_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    current_df = states_df.filter(~F.col("is_stale")).drop("is_stale")
    stale_keys_df = states_df.filter("is_stale").selectExpr("custno AS stale")
    if stale_keys_df.isEmpty():
        return current_df
    matched_daily_df = daily_df.join(
        stale_keys_df, F.col("custno").eqNullSafe(F.col("stale")), "semi"
    )
    return current_df.union(_aggregate_customer_states(matched_daily_df))
