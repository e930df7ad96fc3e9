"""Upsert and delete by key in plain partitioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    create_table,
    describe,
    read_table,
    replace_partitions,
)
from quaywork.errors import IncompatibleTableError
from quaywork.functions.columns import null_safe_isin
from quaywork.operators.counting import count_by

BLOCK_COLUMN = "key_block"
DEFAULT_BLOCKS = 256

_BLOCKS_PROPERTY = "quaywork.key_blocks"

# Takes the existing and incoming rows for a key as structs and returns the struct to keep.
ConflictResolver = Callable[[Column, Column], Column]


def with_key_block(
    df: DataFrame,
    table: str,
    key: str,
    block_keys: int,
    blocks: int,
    prefix_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``key_block``, the partition column of ``table``, derived from a sequential ``key``.

    Each block holds ``block_keys`` consecutive keys, so new keys affect few partitions. Block
    numbers wrap around after ``blocks`` blocks, which bounds the partition count. Each combination
    of ``prefix_cols`` values has its own blocks. A missing table is created with these settings;
    an existing table keeps its stored settings.
    """
    spark = df.sparkSession
    schema = df.withColumn(BLOCK_COLUMN, F.lit("")).schema
    properties = {_BLOCKS_PROPERTY: f"{block_keys} {blocks}"}
    create_table(spark, table, schema, [BLOCK_COLUMN], properties=properties)
    if not (block_config := describe(spark, table).properties.get(_BLOCKS_PROPERTY)):
        raise IncompatibleTableError(f"{table} exists but is not kept in key blocks")
    block_keys, blocks = map(int, block_config.split())
    block_id = F.expr(
        f"coalesce(string(pmod(`{key}` DIV {block_keys}, {blocks})), 'none')"
    )
    return df.withColumn(BLOCK_COLUMN, F.concat_ws("_", *prefix_cols, block_id))


def merge_into(
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
    *,
    resolve: ConflictResolver | None = None,
    keep: Column | None = None,
) -> list:
    """Upsert ``changes`` (one row per key) into a table, rewriting only the affected partitions.

    Key comparison is null-safe, and a key must always map to the same ``partition_col`` value. An
    incoming row replaces the existing row unless ``resolve`` decides otherwise, and rows that fail
    the ``keep`` predicate are deleted. ``changes`` is read twice, so materialize it first if it is
    expensive to compute. Returns the affected partition values.
    """
    spark = changes.sparkSession
    create_table(spark, table, changes.schema, [partition_col])
    affected_partitions = list(count_by(changes, partition_col))
    if not affected_partitions:
        return affected_partitions

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*changes.columns).alias(alias)
        )

    existing = read_table(spark, table).filter(
        null_safe_isin(partition_col, affected_partitions)
    )
    joined = pack_structs(existing, "old").join(
        pack_structs(changes, "new"), "key", "full"
    )
    old, new = F.col("old"), F.col("new")
    resolved = resolve(old, new) if resolve else new
    row = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(resolved)
    merged = joined.select(row.alias("row")).select("row.*")
    if keep is None:
        replace_partitions(merged, table, [partition_col])
    else:
        replace_partitions(
            merged.filter(keep), table, [partition_col], covering=affected_partitions
        )
    return affected_partitions
