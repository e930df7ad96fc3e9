"""History table maintenance: deduplication, compaction, archiving and replica repair."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.published import publish
from quaywork.catalog.tables import (
    describe_partitioned,
    drop_partitions,
    overwrite_table,
    list_partition_values,
    read_table,
    rebalance_by_partition,
    replace_partitions,
)
from quaywork.functions.dates import window_start_date, load_date
from quaywork.functions.numbers import amount_sum
from quaywork.operators.counting import count_by
from quaywork.operators.lookup import split_by_keys
from quaywork.operators.partitions import worth_regrouping
from quaywork.operators.picking import first_per_key, nulls_last
from quaywork.operators.reconcile import (
    compare_groups,
    fingerprints,
    require_equal,
    require_matching_partitions,
)
from quaywork.progress import StepCallback, log_step
from quaywork.schemas import HISTORY_COLUMNS, TRANSACTION_COLUMNS
from quaywork.session import create_small_df
from quaywork.sinks.parquet import replace_folders
from quaywork.sources.parquet import read_parquet
from quaywork.sources.transactions import history_rows, read_transaction_lines
from quaywork.storage.journal import Ledger
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace

_REPAIR_ACTIONS = {
    "equal": "kept",
    "missing_in_target": "copied",
    "missing_in_source": "dropped",
    "count_differs": "replaced",
    "content_differs": "replaced",
}
_REPAIR_REPORT_SCHEMA = "load_dt string, repair string, rows_before bigint, rows_after bigint, amount_after double"


def deduplicate(history: DataFrame, table: str) -> None:
    """Deduplicate the history by transaction number and write the result to a new table.

    Keeps the most recently loaded row, adding ``first_load_dt`` and the occurrence count
    ``copies``. Rows with a null ``txnno`` cannot be matched and are all kept. The sum of ``copies``
    must equal the input row count.

    Duplicate keys are detected from ``txnno`` alone, and only their rows are shuffled by key.
    """
    df = history.select(*HISTORY_COLUMNS)
    input_count = history.count()
    with ScratchSpace(history.sparkSession) as scratch:
        key_counts_df = df.filter(F.isnotnull("txnno")).groupBy("txnno").count()
        duplicate_keys = scratch.store(
            key_counts_df.filter(F.col("count") > 1).select("txnno")
        )
        candidates_df, unique_df = split_by_keys(df, duplicate_keys, "txnno", scratch)
        latest_df = first_per_key(
            candidates_df,
            ["txnno"],
            [-F.unix_date(load_date()), *nulls_last(TRANSACTION_COLUMNS[1:])],
            F.min("load_dt").alias("first_load_dt"),
            F.count("*").alias("copies"),
        )
        should_rebalance = worth_regrouping(df, ["load_dt"])
        latest_df = (
            latest_df
            if should_rebalance
            else rebalance_by_partition(latest_df, ["load_dt"])
        )
        deduplicated_df = latest_df.union(unique_df.select("*", "load_dt", F.lit(1)))
        overwrite_table(deduplicated_df, table, ["load_dt"], regroup=should_rebalance)

    total_copies = (
        read_table(history.sparkSession, table).agg(F.sum("copies")).first()[0]
    )
    require_equal("kept and removed rows", input_count, total_copies or 0)


def compact_to_columnar(
    spark: SparkSession, source_root: str, view: str, *, file_megabytes: int = 256
) -> DataFrame:
    """Compact each load date's small text files into fewer columnar files.

    Each date gets one file per ``file_megabytes`` of source text, rounded up. ``view`` is switched
    to the new table only after its row counts match the source for every date. Returns
    ``files_before``, ``line_count`` and ``text_bytes`` per date.
    """
    lines_df = read_transaction_lines(spark, source_root)
    source_file = F.substring_index("line_id.piece", "/", 2)
    stats_df = lines_df.groupBy("load_dt").agg(
        F.count_distinct(source_file).alias("files_before"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("text_bytes"),
    )
    stats = stats_df.collect()

    file_counts = {
        row.load_dt: math.ceil(row.text_bytes / (file_megabytes * 2**20))
        for row in stats
    }
    # Safe to broadcast: there is only one small row per load date.
    file_counts_df = create_small_df(
        spark, file_counts.items(), "load_dt string, files int"
    )
    repartitioned_df = (
        lines_df.join(F.broadcast(file_counts_df), "load_dt")
        .select(
            "load_dt", F.pmod(F.xxhash64("line_id"), "files").alias("file_no"), "line"
        )
        .repartition(max(1, sum(file_counts.values())), "load_dt", "file_no")
    )

    def validate_row_counts(compacted_df: DataFrame) -> None:
        expected_counts = {row.load_dt: row.line_count for row in stats}
        require_equal(
            "compacted rows", expected_counts, count_by(compacted_df, "load_dt")
        )

    publish(
        history_rows(repartitioned_df), view, ["load_dt"], check=validate_row_counts
    )
    return create_small_df(spark, stats, stats_df.schema)


def archive_expired(
    spark: SparkSession,
    table: str,
    archive_root: str,
    *,
    keep_days: int = 30,
    last_day: str | None = None,
    on_step: StepCallback = log_step,
) -> list[str]:
    """Move partitions older than the ``keep_days`` retention window to an archive folder.

    The window ends on ``last_day``, which defaults to the latest load date. A partition is dropped
    only after its archived copy is read back with matching row count and content. Dropping deletes
    the files of a managed table, but not of an external table. A verified copy is never
    overwritten: if an archived date reappears with different rows, the job fails and keeps both.

    Reports the steps ``copied``, ``verified`` and ``dropped``, and returns the archived dates.
    """
    dates = list_partition_values(
        spark, describe_partitioned(spark, table, ["load_dt"]).storage
    )
    expired_dates = [
        day
        for day in dates
        if day < window_start_date(last_day or dates[-1], keep_days)
    ]
    if not expired_dates:
        return []
    history = read_table(spark, table)
    verified_store = Ledger(spark, (Location(spark, archive_root) / "_verified").uri)
    date_range = f"{expired_dates[0]} to {expired_dates[-1]}"

    if unverified_dates := [
        day for day in expired_dates if day not in verified_store.entries
    ]:
        unverified_df = history.filter(F.col("load_dt").isin(unverified_dates))
        replace_folders(unverified_df, archive_root, "load_dt", regroup=False)
        on_step("copied", date_range)

    is_expired = F.col("load_dt").isin(expired_dates)
    archive_df = read_parquet(spark, archive_root, history.schema)
    require_matching_partitions(
        "archive", history.filter(is_expired), archive_df.filter(is_expired), "load_dt"
    )
    verified_store.update(dict.fromkeys(unverified_dates, True))
    on_step("verified", date_range)

    drop_partitions(spark, table, expired_dates)
    on_step("dropped", date_range)
    return expired_dates


def repair_replica(source: DataFrame, table: str) -> DataFrame:
    """Sync a history replica with its source, rewriting only the partitions that differ.

    The repaired table is read back and reconciled. Returns one row per load date with ``repair``
    (``kept``, ``copied``, ``replaced`` or ``dropped``), ``rows_before``, ``rows_after`` and
    ``amount_after``.
    """
    spark = source.sparkSession
    comparisons = compare_groups(
        source, read_table(spark, table), ["load_dt"]
    ).collect()
    if mismatched_dates := [
        row.load_dt for row in comparisons if row.verdict != "equal"
    ]:
        df = source.filter(F.col("load_dt").isin(mismatched_dates))
        should_rebalance = worth_regrouping(df, ["load_dt"])
        replace_partitions(
            df, table, ["load_dt"], covering=mismatched_dates, regroup=should_rebalance
        )

    repaired_df = read_table(spark, table).select(*source.columns)
    stats_df = fingerprints(repaired_df, ["load_dt"], amount_sum())
    repaired_stats = {row.load_dt: row for row in stats_df.collect()}
    require_equal(
        f"content of {table}",
        {
            row.load_dt: (row.source.row_count, row.source.fingerprint)
            for row in comparisons
            if row.source
        },
        {
            load_dt: (row.row_count, row.fingerprint)
            for load_dt, row in repaired_stats.items()
        },
    )

    def build_report_row(comparison) -> tuple:
        stats = repaired_stats.get(comparison.load_dt)
        rows_before = comparison.target.row_count if comparison.target else 0
        metrics = (stats.row_count, stats.amount_sum) if stats else (0, None)
        return (
            comparison.load_dt,
            _REPAIR_ACTIONS[comparison.verdict],
            rows_before,
            *metrics,
        )

    return create_small_df(
        spark, map(build_report_row, comparisons), _REPAIR_REPORT_SCHEMA
    )
