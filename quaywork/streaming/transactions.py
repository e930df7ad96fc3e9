"""Streaming ingestion of transactions from a directory of transaction line records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.quarantine import quarantine_lines
from quaywork.catalog.tables import (
    append_rows,
    create_table,
    describe,
    read_table,
    replace_partitions,
    set_properties,
)
from quaywork.operators.counting import count_by
from quaywork.operators.lookup import prefilter_by_keys
from quaywork.operators.merge import BLOCK_COLUMN, DEFAULT_BLOCKS, with_key_block
from quaywork.operators.reconcile import union_source_and_target
from quaywork.schemas import HISTORY_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_LINES
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.scratch import ScratchSpace
from quaywork.streaming.feed import StreamRun, with_batch_id

_HISTORY_INDEXED_PROPERTY = "quaywork.history_indexed"
_BOOTSTRAP_BATCH_ID = -1


def load_history(spark: SparkSession, feed: str, table: str, run: StreamRun) -> None:
    """Append each incoming line exactly once to a history table partitioned by ``load_dt``."""
    run.claim(spark, table)
    parsed_df = parse_transactions(run.read(spark, feed, TRANSACTION_LINES))
    history_df = parsed_df.select("line_id", *HISTORY_COLUMNS)
    run.append_to_tables(history_df, lambda df: {table: df}, "load_dt")


def pass_on_once(
    history: DataFrame,
    feed: str,
    table: str,
    quarantine: str,
    run: StreamRun,
    block_keys: int = 16_384,
    blocks: int = DEFAULT_BLOCKS,
) -> None:
    """Deduplicate the transaction stream, dropping exact duplicates but keeping corrections.

    A row is emitted unless an identical row exists in ``history`` or any earlier batch, regardless
    of age. Rows are tracked in the index table ``<table>_seen``, which is bootstrapped from
    ``history`` on the first run. The index is partitioned into blocks of ``block_keys`` transaction
    numbers, and each batch reads only the affected blocks. Choose ``blocks`` so that together they
    cover the ``txnno`` range of ``history``. Index rows are prefiltered to the batch's keys before
    the shuffle and full-row comparison. Lines with a null ``txnno`` are quarantined.
    """
    spark = history.sparkSession
    index_table = f"{table}_seen"
    run.claim(spark, table, quarantine)

    def prepare_batch(df: DataFrame, batch_id: int) -> DataFrame:
        valid_df = df.filter(F.isnotnull("txnno")).select(*TRANSACTION_COLUMNS)
        return with_batch_id(valid_df, batch_id)

    def with_index_block(df: DataFrame) -> DataFrame:
        return with_key_block(df, index_table, "txnno", block_keys, blocks)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed_df = parse_transactions(lines)
        null_key_df = with_batch_id(parsed_df.filter(F.isnull("txnno")), batch_id)
        quarantine_lines(null_key_df, quarantine, "batch_id", "missing_txnno")
        with ScratchSpace(spark) as scratch:
            batch = scratch.store(with_index_block(prepare_batch(parsed_df, batch_id)))
            block_filter = F.col(BLOCK_COLUMN).isin(
                list(count_by(batch.rows, BLOCK_COLUMN))
            )
            seen_df = read_table(spark, index_table).filter(
                block_filter & (F.col("batch_id") < batch_id)
            )
            seen_df = with_batch_id(
                prefilter_by_keys(seen_df, batch, "txnno", scratch), batch_id
            )
            new_df = scratch.write(_find_new_rows(batch.rows, seen_df))
            replace_partitions(new_df, table, ["batch_id"], regroup=False)
            append_rows(new_df, index_table)

    bootstrap_df = prepare_batch(history, _BOOTSTRAP_BATCH_ID)
    create_table(spark, table, bootstrap_df.schema, ["batch_id"])
    index_df = with_index_block(bootstrap_df)
    # An interrupted append may leave duplicate rows in the index, which is harmless.
    if _HISTORY_INDEXED_PROPERTY not in describe(spark, index_table).properties:
        append_rows(index_df, index_table)
        set_properties(spark, index_table, {_HISTORY_INDEXED_PROPERTY: True})
    run.for_each_batch(run.read(spark, feed, TRANSACTION_LINES), write_batch)


def _find_new_rows(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Compute ``batch_df.subtract(seen_df)`` in a single shuffle, with map-side deduplication."""
    grouped = union_source_and_target(batch_df, seen_df).groupBy(*batch_df.columns)
    return (
        grouped.agg(F.bool_and("in_source").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
