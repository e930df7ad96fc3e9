"""Deterministic stratified sampling with an exact sample size per group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace

_BAND_BITS = 16


def sample_per_group(
    df: DataFrame,
    group_column: str,
    id_column: str,
    size_func: Callable[[Column], Column],
    scratch: ScratchSpace,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size_func(n)`` of each non-null group's n rows and add their ``weight``.

    The rows with the lowest hashes of the unique ``id_column`` are selected, so the sample does not
    depend on row order or partitioning. To avoid sorting whole groups, a histogram over hash ranges
    (bands) locates the cutoff band, and rows are ranked only within a band.
    """
    row_hash = F.xxhash64(F.lit(seed), id_column)
    banded = df.withColumn("band", F.shiftright(row_hash, 64 - _BAND_BITS))

    group_window = Window.partitionBy(group_column)
    histogram = banded.groupBy(group_column, "band").count()
    histogram = histogram.withColumns(
        {
            "total": F.sum("count").over(group_window),
            "below": F.sum("count").over(group_window.orderBy("band")) - F.col("count"),
        }
    )
    sample_size = F.least(size_func(F.col("total")), F.col("total"))
    remaining_count = sample_size - F.col("below")
    cutoff_bands = histogram.filter(remaining_count.between(1, F.col("count"))).select(
        group_column,
        F.col("band").alias("last_band"),
        remaining_count.alias("from_last_band"),
        (F.col("total") / sample_size).alias("weight"),
    )

    rank = F.row_number().over(
        Window.partitionBy(group_column, "band").orderBy(row_hash, id_column)
    )
    return (
        lookup_join(banded, scratch.store(cutoff_bands), [group_column])
        .filter(F.col("band") <= F.col("last_band"))
        .withColumn("place", rank)
        .filter(
            (F.col("band") < F.col("last_band"))
            | (F.col("place") <= F.col("from_last_band"))
        )
        .select(*df.columns, "weight")
    )
