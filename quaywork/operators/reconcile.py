"""Compare two datasets by count, by content fingerprint or row by row.

In every comparison null equals null, NaN equals NaN, strings must match exactly, row order is
ignored, and duplicate rows must occur the same number of times on both sides.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.errors import DataValidationError
from quaywork.functions.columns import first_matching_label
from quaywork.functions.text import is_blank
from quaywork.operators.counting import count_by, union_all

HASH_COLUMNS = ("content_hash_high", "content_hash_low")


@dataclass(frozen=True)
class LineCounts:
    """Number of lines a load accepted, rejected and skipped as blank."""

    accepted: int
    rejected: int
    blank: int


def union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both datasets, adding a boolean ``in_source`` column that marks each row's origin."""
    tagged_source = source.withColumn("in_source", F.lit(True))
    return tagged_source.unionByName(target.withColumn("in_source", F.lit(False)))


def source_target_counts() -> list[Column]:
    """Build ``source_rows`` and ``target_rows`` aggregates for :func:`union_source_and_target`."""
    in_source = F.col("in_source")
    return [
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("target_rows"),
    ]


def reconcile_counts(
    source: DataFrame, target: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Compare row counts, returning one row of ``source_rows``, ``target_rows`` and ``matched``.

    A mismatch raises ``DataValidationError`` only if ``strict`` is set.
    """
    counts = union_source_and_target(source.select(), target.select()).agg(
        *source_target_counts()
    )
    comparison = counts.withColumn(
        "matched", F.col("source_rows") == F.col("target_rows")
    )
    if not strict:
        return comparison
    result = comparison.toArrow()
    require_equal(
        "rows", result["source_rows"][0].as_py(), result["target_rows"][0].as_py()
    )
    return source.sparkSession.createDataFrame(result)


def require_equal(label: str, expected: object, actual: object) -> None:
    """Raise ``DataValidationError`` on a mismatch. For mappings, report only differing entries."""
    if expected == actual:
        return
    if isinstance(expected, Mapping) and isinstance(actual, Mapping):
        keys = [
            key
            for key in {**expected, **actual}
            if expected.get(key) != actual.get(key)
        ]
        expected, actual = (
            {key: side.get(key) for key in keys} for side in (expected, actual)
        )
    raise DataValidationError(f"{label}: expected {expected}, found {actual}")


def reconcile_line_counts(
    lines: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> LineCounts:
    """Return a load's line counts, raising unless accepted plus rejected equals non-blank lines."""
    labeled_dfs = [
        lines.select(
            F.when(is_blank(F.col("line")), "blank").otherwise("filled").alias("kind")
        ),
        accepted.select(F.lit("accepted").alias("kind")),
        rejected.select(F.lit("rejected").alias("kind")),
    ]
    counts = Counter(count_by(union_all(labeled_dfs), "kind"))
    require_equal(
        "lines stored", counts["filled"], counts["accepted"] + counts["rejected"]
    )
    return LineCounts(counts["accepted"], counts["rejected"], counts["blank"])


def content_hashes(columns: Sequence[str]) -> dict[str, Column]:
    """Build a 128-bit hash of ``columns``, split across the two ``HASH_COLUMNS``."""
    values = [F.col(f"`{name}`") for name in columns]
    # Spark's hash skips nulls, so without null flags (null, 'a') would collide with ('a', null).
    null_flags = [column.isNull() for column in values]
    return {
        name: F.xxhash64(F.lit(name), *null_flags, *values) for name in HASH_COLUMNS
    }


def fingerprint() -> Column:
    """Build the ``fingerprint`` aggregate, which sums a group's :func:`content_hashes`.

    Equal content always gives equal fingerprints; different content matches only on a hash
    collision. The sums run over 16-bit slices, which cannot overflow below 2**47 rows.
    """
    slice_sums = [
        F.sum(F.shiftrightunsigned(name, shift).bitwiseAND(0xFFFF))
        for name in HASH_COLUMNS
        for shift in range(0, 64, 16)
    ]
    return F.concat_ws("-", *slice_sums).alias("fingerprint")


def fingerprints(
    df: DataFrame, keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Compute each group's ``row_count``, ``fingerprint`` of non-key columns and ``aggregates``.

    The input is scanned once and only partial aggregates are shuffled.
    """
    hashed = df.withColumns(
        content_hashes([name for name in df.columns if name not in keys])
    )
    return hashed.groupBy(*keys).agg(
        F.count("*").alias("row_count"), fingerprint(), *aggregates
    )


def compare_groups(
    source: DataFrame, target: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compare each group, returning a ``verdict`` and ``source`` and ``target`` metric structs.

    The verdict is ``missing_in_target``, ``missing_in_source``, ``count_differs``,
    ``content_differs`` or ``equal``.
    """
    summaries = fingerprints(
        union_source_and_target(source, target), [*keys, "in_source"], *aggregates
    )
    metrics = F.struct(*summaries.columns[len(keys) + 1 :])
    paired = summaries.groupBy(*keys).agg(
        F.max(F.when(F.col("in_source"), metrics)).alias("source"),
        F.max(F.when(~F.col("in_source"), metrics)).alias("target"),
    )
    verdict = first_matching_label(
        {
            "missing_in_target": F.col("target").isNull(),
            "missing_in_source": F.col("source").isNull(),
            "count_differs": F.col("source.row_count") != F.col("target.row_count"),
            "content_differs": F.col("source.fingerprint")
            != F.col("target.fingerprint"),
        },
        default="equal",
    )
    return paired.withColumn("verdict", verdict)


def differing_partitions(
    source: DataFrame, target: DataFrame, column: str
) -> dict[str, str]:
    """Return a mapping of partition value to verdict for the partitions that differ."""
    comparison = compare_groups(source, target, [column]).select(column, "verdict")
    return dict(comparison.filter(F.col("verdict") != "equal").collect())


def require_matching_partitions(
    label: str, source: DataFrame, target: DataFrame, column: str
) -> None:
    """Raise ``DataValidationError`` if any partition differs between source and target."""
    if mismatches := differing_partitions(source, target, column):
        raise DataValidationError(f"{label} differs from its source: {mismatches}")


def row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``source_rows`` and ``target_rows`` counts differ."""
    counts = (
        union_source_and_target(source, target)
        .groupBy(*source.columns)
        .agg(*source_target_counts())
    )
    return counts.filter(F.col("source_rows") != F.col("target_rows"))
