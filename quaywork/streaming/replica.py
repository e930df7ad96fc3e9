"""Reconcile source and target clusters while both are still loading data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import read_table, replace_partitions
from quaywork.operators.merge import BLOCK_COLUMN, DEFAULT_BLOCKS, with_key_block
from quaywork.operators.reconcile import union_source_and_target, source_target_counts
from quaywork.schemas import HISTORY
from quaywork.storage.scratch import ScratchSpace
from quaywork.streaming.feed import StreamRun, upsert_batch, with_batch_id

_KEY_COLUMNS = ("load_dt", "txnno")


def reconcile_continuously(
    spark: SparkSession,
    source_feed: str,
    target_feed: str,
    table: str,
    counts_table: str,
    run: StreamRun,
    block_keys: int = 1_000_000,
    blocks: int = DEFAULT_BLOCKS,
) -> None:
    """Maintain a table of transactions whose source and target row counts differ.

    ``counts_table`` holds both counts per ``load_dt`` and ``txnno``. Both tables are partitioned
    by date and key block (a range of ``block_keys`` transaction numbers), and each batch updates
    only the affected blocks. A mismatch is removed once the lagging side catches up. Both feeds are
    directories of history rows.
    """
    run.claim(spark, table, counts_table)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        counts_df = with_batch_id(
            df.groupBy(*_KEY_COLUMNS).agg(*source_target_counts()), batch_id
        )
        with ScratchSpace(spark) as scratch:
            updates_df = with_key_block(
                counts_df, counts_table, "txnno", block_keys, blocks, ["load_dt"]
            )
            partitions = upsert_batch(
                scratch.write(updates_df),
                counts_table,
                _KEY_COLUMNS,
                BLOCK_COLUMN,
                _merge_counts,
            )
        is_mismatch = F.col(BLOCK_COLUMN).isin(partitions) & (
            F.col("source_rows") != F.col("target_rows")
        )
        mismatches_df = (
            read_table(spark, counts_table).filter(is_mismatch).drop("batch_id")
        )
        replace_partitions(
            mismatches_df, table, [BLOCK_COLUMN], covering=partitions, regroup=False
        )

    streams = (
        run.read(spark, feed, HISTORY).select(*_KEY_COLUMNS)
        for feed in (source_feed, target_feed)
    )
    run.for_each_batch(union_source_and_target(*streams), write_batch)


def _merge_counts(stored: Column, incoming: Column) -> Column:
    return stored.withField(
        "source_rows", stored.source_rows + incoming.source_rows
    ).withField("target_rows", stored.target_rows + incoming.target_rows)
