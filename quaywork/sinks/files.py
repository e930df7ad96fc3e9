"""Writers for headerless CSV and JSON Lines with a configurable number of output files."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quaywork.catalog.tables import partitioned_write
from quaywork.errors import DestinationExists
from quaywork.operators.partitions import resize_partitions, staged_split_settings
from quaywork.storage.location import Location, TempFolder

# Sentinel file count: write one file per task, avoiding a shuffle or a single-task bottleneck.
FILE_PER_SPLIT = 0


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    files: int = FILE_PER_SPLIT,
    replace: bool = False,
    **options,
) -> int:
    """Write headerless CSV and return the row count.

    Strings are trimmed, and quoted if they contain a delimiter, quote or line break. ``options``
    are passed to Spark's CSV writer. See :func:`write_folder` for ``files`` and ``replace``.
    """
    if len(rows.columns) < 2:
        # A single null would produce a blank line, which readers skip. An empty string is quoted.
        rows = rows.select(F.concat_ws("", *rows.columns).alias("value"))
    return write_folder(rows, path, "csv", files=files, replace=replace, **options)


def write_json(
    rows: DataFrame, path: str, *, files: int = FILE_PER_SPLIT, replace: bool = False
) -> int:
    """Write JSON Lines, omitting null fields, and return the row count."""
    return write_folder(
        rows, path, "json", files=files, replace=replace, ignoreNullFields=True
    )


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str,
    *,
    files: int = FILE_PER_SPLIT,
    replace: bool = False,
    **options,
) -> int:
    """Write ``files`` evenly sized files (one per task by default) and return the row count.

    Unless ``replace`` is set, an existing ``path`` is an error, and output is written to a hidden
    directory that is renamed on success, so a failed write leaves nothing to block a retry.
    Row order is not preserved when a file count is specified, even if it is 1.
    """
    spark = rows.sparkSession
    target = Location(rows.sparkSession, path)
    if not replace and target.exists():
        raise DestinationExists(path)
    with ExitStack() as stack:
        if files != FILE_PER_SPLIT and file_format == "parquet":
            stack.enter_context(staged_split_settings(spark))
            staging_dir = (
                stack.enter_context(TempFolder(target.parent, "_dealing-")) / "shares"
            )
            with partitioned_write(spark):
                rows = resize_partitions(rows, files, staging=staging_dir)
        elif files != FILE_PER_SPLIT:
            # Shuffle even for one file: coalescing would move scan and parsing into the write task.
            rows = resize_partitions(rows, files)
        # Count rows in the write stage, where Spark does not double-count retried tasks.
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.format(file_format).options(**options)
        if replace:
            writer.mode("overwrite").save(path)
        else:
            temp_dir = stack.enter_context(TempFolder(target.parent, "_writing-"))
            writer.save((temp_dir / "rows").uri)
            (temp_dir / "rows").move_to(target)
    return observation.get["rows"]
