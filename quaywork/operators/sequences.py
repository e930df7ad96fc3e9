"""Operations on globally ordered 64-bit integers that avoid a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.operators.partitions import merge_sketches, partial_sketches
from quaywork.storage.scratch import ScratchSpace

# At this size the rank error of a quantile sketch stays below about 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def compress_to_ranges(present: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compress two single-column sets of integers into disjoint ranges ``[low, high]``.

    ``is_present`` is true for ranges from ``present`` and false for those only in ``candidates``.
    Values are packed into 64-bit bitmap words, so consecutive values shrink 64-fold before the
    shuffle. Ranges are split at word boundaries, so two ranges may be adjacent.
    """
    numbers = (
        present.toDF("number")
        .withColumn("is_present", F.lit(True))
        .union(candidates.toDF("number").withColumn("is_present", F.lit(False)))
        .dropna()
    )
    bit_mask = F.expr("shiftleft(1L, int(number & 63))")
    bitmaps = numbers.groupBy(F.col("number").bitwiseAND(-64).alias("base")).agg(
        F.bit_or(F.when(F.col("is_present"), bit_mask).otherwise(0)).alias(
            "present_bits"
        ),
        F.bit_or(bit_mask).alias("all_bits"),
    )
    unpivoted = bitmaps.selectExpr(
        "base",
        "stack(2, true, present_bits, false, all_bits ^ present_bits) AS (is_present, bits)",
    ).filter(F.col("bits") != 0)

    bits = F.col("bits")
    starts = _set_bit_positions(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))
    ends = _set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    )
    ranges = F.inline(F.arrays_zip(starts.alias("low"), ends.alias("high")))
    return unpivoted.select("is_present", "base", ranges).selectExpr(
        "is_present", "base + low AS low", "base + high AS high"
    )


def with_preceding_max(
    df: DataFrame,
    order_by: str,
    value: Column,
    output_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_column``, the maximum ``value`` over all preceding rows in ``order_by`` order.

    Rows are range-partitioned and scanned in parallel. The maximum carried over from earlier
    partitions is computed from one row per partition. The partitioned data is materialized because
    range boundaries are sampled and must be the same for both steps.
    """
    partitioned = df.repartitionByRange(order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = scratch.store(partitioned).rows

    preceding_frame = Window.unboundedPreceding, -1
    range_window = Window.orderBy("range_no").rowsBetween(*preceding_frame)
    row_window = (
        Window.partitionBy("range_no").orderBy(order_by).rowsBetween(*preceding_frame)
    )
    carryover = (
        partitioned.groupBy("range_no")
        .agg(F.max(value).alias("greatest"))
        .select("range_no", F.max("greatest").over(range_window).alias("inherited"))
    )
    preceding_max = F.greatest(F.max(value).over(row_window), F.col("inherited"))
    return partitioned.join(carryover, "range_no").select(
        *df.columns, preceding_max.alias(output_column)
    )


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending upper bounds that split an integer column into similarly sized ranges.

    The sketch uses 64-bit integers, so large values lose no precision. Duplicate values can produce
    duplicate boundaries. The result is empty if the column has no non-null values.
    """
    if num_ranges < 2:
        return []
    sketch = F.kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE).alias("sketch")
    partials = partial_sketches(df.select(column).dropna(), [], sketch)
    merged = merge_sketches(
        partials, F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    ).toDF("sketch")
    probabilities = F.lit([i / num_ranges for i in range(1, num_ranges)])
    result = merged.select(
        F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    ).first()
    return result[0] if result else []


def _set_bit_positions(bits: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
