"""Quarantine tables for lines rejected during a load."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import replace_partitions


def quarantine_lines(
    lines: DataFrame,
    table: str,
    partition_col: str,
    reason: Column | str,
    *,
    covering: Iterable = (),
    regroup: bool = True,
) -> None:
    """Write ``line_id``, ``line`` and ``reason`` to ``table``, partitioned by ``partition_col``.

    Reloading a source (a file or a date) overwrites its partition, so reruns are idempotent.
    ``covering`` lists the sources loaded; those with no rejected lines have their partition
    dropped.
    """
    rejected_df = lines.select(
        "line_id", F.lit(reason).alias("reason"), "line", partition_col
    )
    replace_partitions(
        rejected_df, table, [partition_col], covering=covering, regroup=regroup
    )
