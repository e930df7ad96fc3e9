"""Merge transaction files into the history by transaction number: insert-only or upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.quarantine import quarantine_lines
from quaywork.catalog.tables import (
    append_rows,
    create_table,
    align_to_table_schema,
    read_table,
    rebalance_by_partition,
    replace_partitions,
)
from quaywork.functions.columns import null_safe_isin
from quaywork.operators.counting import count_by
from quaywork.operators.lookup import lookup_join, prefilter_by_keys, split_by_keys
from quaywork.operators.picking import first_per_key, last_per_key
from quaywork.schemas import HISTORY, HISTORY_COLUMNS
from quaywork.sources.transactions import (
    list_load_dates,
    parse_transactions,
    read_transaction_lines,
)
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

_DELIVERY_ORDER = ["load_dt", "line_id"]


def append_new_only(
    spark: SparkSession,
    source_root: str,
    table: str,
    quarantine: str,
    load_dates: list[str] | None = None,
) -> MaterializedFrame:
    """Append and return the transactions whose ``txnno`` is not yet in the history.

    For duplicate keys, the first line delivered is kept. Lines without a ``txnno`` are
    quarantined. Existing rows are never modified, and a rerun appends nothing.
    """
    create_table(spark, table, HISTORY, ["load_dt"])
    valid_df = _quarantine_missing_keys(spark, source_root, quarantine, load_dates)
    with ScratchSpace(spark) as scratch:
        incoming = scratch.store(
            first_per_key(valid_df, ["txnno"], _DELIVERY_ORDER).drop("line_id")
        )
        existing_keys_df = prefilter_by_keys(
            read_table(spark, table).select("txnno"), incoming, "txnno", scratch
        )
        inserts = ScratchSpace(spark).store(
            incoming.rows.join(existing_keys_df.distinct(), "txnno", "anti")
        )
    if inserts.count:
        append_rows(align_to_table_schema(inserts.rows, table), table)
    return inserts


def merge_corrections(
    spark: SparkSession,
    source_root: str,
    table: str,
    quarantine: str,
    load_dates: list[str] | None = None,
) -> MaterializedFrame:
    """Upsert new and corrected transactions across load dates.

    The last line delivered for a ``txnno`` replaces all history rows with that key, unless one of
    them has a later load date. Only partitions that gain or lose a row are rewritten. Lines
    without a ``txnno`` are quarantined.

    Returns ``txnno`` and ``change_kind`` (``inserted`` or ``replaced``) for each upserted row.
    """
    create_table(spark, table, HISTORY, ["load_dt"])
    history = read_table(spark, table)
    valid_df = _quarantine_missing_keys(spark, source_root, quarantine, load_dates)
    with ScratchSpace(spark) as scratch:
        incoming = scratch.store(
            last_per_key(valid_df, ["txnno"], _DELIVERY_ORDER).drop("line_id")
        )
        existing_df = prefilter_by_keys(
            history.select("txnno", "load_dt"), incoming, "txnno", scratch
        ).distinct()
        # Each list has at most one entry per load date, however many duplicates the key has.
        existing_df = existing_df.groupBy("txnno").agg(
            F.collect_list("load_dt").alias("held_on")
        )
        is_new = F.isnull("held_on")
        should_upsert = is_new | (F.array_max("held_on") <= F.col("load_dt"))
        upserts_df = scratch.store(
            incoming.rows.join(existing_df, "txnno", "left").filter(should_upsert)
        ).rows
        _rewrite_affected_partitions(history, upserts_df, table, scratch)
        change_kind = F.when(is_new, "inserted").otherwise("replaced")
        return ScratchSpace(spark).store(
            upserts_df.select("txnno", change_kind.alias("change_kind"))
        )


def with_change_type(
    history: DataFrame, changes: MaterializedFrame, load_dates: list[str]
) -> DataFrame:
    """Add ``change_kind`` from the ``changes`` of merging ``load_dates``, defaulting to ``kept``.

    A changed key exists only in its incoming line's partition, so other partitions skip the join.
    """
    # An empty load date is stored as null.
    is_merged_date = null_safe_isin("load_dt", [*load_dates, None])
    flagged_df = lookup_join(history.filter(is_merged_date), changes, ["txnno"])
    combined_df = flagged_df.unionByName(
        history.filter(~is_merged_date), allowMissingColumns=True
    )
    return combined_df.fillna({"change_kind": "kept"})


def _rewrite_affected_partitions(
    history: DataFrame, upserts_df: DataFrame, table: str, scratch: ScratchSpace
) -> None:
    """Rewrite partitions that receive an upserted row or already contain its key (``held_on``)."""
    dates = F.array_append(F.coalesce("held_on", F.array()), F.col("load_dt"))
    affected_dates = list(
        count_by(upserts_df.select(F.explode(dates).alias("load_dt")), "load_dt")
    )
    corrected_keys = upserts_df.filter(F.isnotnull("held_on")).selectExpr(
        "txnno", "true AS corrected"
    )
    corrected_keys = scratch.store(corrected_keys)

    affected_df = history.filter(F.col("load_dt").isin(affected_dates))
    candidates_df, unchanged_df = split_by_keys(
        affected_df, corrected_keys, "txnno", scratch, drop_certain=True
    )
    flagged_df = lookup_join(candidates_df, corrected_keys, ["txnno"])
    unmatched_df = flagged_df.filter(F.isnull("corrected")).select(*history.columns)
    aligned_df = align_to_table_schema(upserts_df.select(*HISTORY_COLUMNS), table)
    # unchanged_df is still clustered by load date, so only the other rows need a shuffle.
    merged_df = unchanged_df.union(
        rebalance_by_partition(unmatched_df.union(aligned_df), ["load_dt"])
    )
    replace_partitions(
        merged_df, table, ["load_dt"], covering=affected_dates, regroup=False
    )


def _quarantine_missing_keys(
    spark: SparkSession, source_root: str, quarantine: str, load_dates: list[str] | None
) -> DataFrame:
    """Quarantine lines without a ``txnno``; return the rest as history rows with ``line_id``."""
    dates = list_load_dates(spark, source_root) if load_dates is None else load_dates
    parsed_df = parse_transactions(read_transaction_lines(spark, source_root, dates))
    missing_key_df = parsed_df.filter(F.isnull("txnno"))
    quarantine_lines(
        missing_key_df, quarantine, "load_dt", "missing_txnno", covering=dates
    )
    return parsed_df.filter(F.isnotnull("txnno")).select(*HISTORY_COLUMNS, "line_id")
