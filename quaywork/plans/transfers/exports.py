"""Export catalog tables to folders by date or key range."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    describe_partitioned,
    list_partition_values,
    partitioned_write,
    read_table,
)
from quaywork.errors import DestinationExists
from quaywork.functions.columns import null_safe_isin
from quaywork.functions.dates import TimestampFormat
from quaywork.operators.counting import count_by
from quaywork.operators.date_states import compute_partition_stats
from quaywork.operators.reconcile import require_equal
from quaywork.operators.sequences import compute_range_boundaries
from quaywork.session import create_small_df
from quaywork.sinks.files import write_csv, write_json
from quaywork.sources.drops import drop_name
from quaywork.sources.parquet import read_parquet
from quaywork.storage.journal import Ledger
from quaywork.storage.location import Location, TempFolder

_FOLDER_PREFIX = "txns_"


@dataclass(frozen=True)
class ExportResult:
    """The name and row count of an exported folder."""

    folder: str
    rows: int


def export_table(
    spark: SparkSession,
    table: str,
    destination_root: str,
    run_date: date,
    *,
    files: int = 2,
) -> ExportResult:
    """Export the customer table as headerless CSV to the run date's folder.

    The export is idempotent: it overwrites any previous export for the same date and leaves other
    dates untouched. ``files`` is the number of similarly sized output files; 0 writes one per
    input split, which suits large tables.
    """
    target = Location(spark, destination_root) / drop_name(run_date)
    rows_written = write_csv(
        read_table(spark, table), target.uri, files=files, replace=True
    )
    return ExportResult(target.name, rows_written)


def export_folder_name(load_dt: str) -> str:
    """Return the export folder name for a load date."""
    return TimestampFormat.DAY.text(date.fromisoformat(load_dt), _FOLDER_PREFIX)


def export_changed_dates(
    spark: SparkSession,
    table: str,
    destination_root: str,
    load_dates: list[str] | None = None,
    *,
    counted: Ledger | None = None,
) -> dict[str, ExportResult]:
    """Incrementally export new or changed history partitions as JSON Lines.

    A partition has changed if its row count or set of data files differs. Counts are cached in
    ``_counted``, or in the caller's ``counted`` store, so partitions with unchanged files are not
    scanned. Each date is written to ``txns_`` plus MMddyy, and is recorded in ``_exported`` only
    after its folder is read back with the expected count. ``load_dates`` limits the dates checked.
    Returns the export results keyed by load date.
    """
    destination = Location(spark, destination_root)
    exported_store = Ledger(spark, (destination / "_exported").uri)
    storage_table = describe_partitioned(spark, table, ["load_dt"]).storage
    history = read_table(spark, table)
    storage_df = history if storage_table == table else read_table(spark, storage_table)
    storage_df = (
        storage_df.filter(null_safe_isin("load_dt", load_dates))
        if load_dates
        else storage_df
    )
    partition_stats = compute_partition_stats(
        storage_df, counted or Ledger(spark, (destination / "_counted").uri)
    )
    changed_partitions = {
        day: stats
        for day, stats in partition_stats.items()
        if exported_store.entries.get(day) != stats
    }
    if not changed_partitions:
        return {}

    folder_by_date = {
        day: export_folder_name(day) for day in list_partition_values(spark, table)
    }
    dates_by_folder = {folder_by_date[day]: [] for day in changed_partitions}
    for day, folder in folder_by_date.items():
        if folder in dates_by_folder:
            dates_by_folder[folder].append(day)
    _write_date_folders(history, destination, dates_by_folder)
    paths = [(destination / folder).literal for folder in dates_by_folder]
    output_counts = count_by(spark.read.schema("load_dt string").json(paths), "load_dt")

    expected_counts = {day: stats["rows"] for day, stats in changed_partitions.items()}
    actual_counts = {day: output_counts.get(day, 0) for day in changed_partitions}
    exported_store.update(
        {
            day: stats
            for day, stats in changed_partitions.items()
            if actual_counts[day] == expected_counts[day]
        }
    )
    require_equal("exported rows", expected_counts, actual_counts)
    return {
        day: ExportResult(folder_by_date[day], actual_counts[day])
        for day in sorted(changed_partitions)
    }


def export_number_ranges(
    history: DataFrame, destination: str, ranges: int = 10
) -> DataFrame:
    """Export the history partitioned into similarly sized transaction number ranges.

    Each range is a Parquet folder ``range_no=N`` whose files are sorted by ``txnno``; rows with a
    null ``txnno`` go to range 0. Each task writes its own rows, which avoids a shuffle. The range
    boundaries and row counts are read back, reconciled, saved to ``_manifest.json`` and returned.
    """
    spark = history.sparkSession
    target = Location(spark, destination)
    if target.exists():
        raise DestinationExists(destination)

    txnno = F.col("txnno")
    above_boundary_flags = [
        (txnno > boundary).cast("int")
        for boundary in compute_range_boundaries(history, "txnno", ranges)
    ]
    ranged_df = history.withColumn(
        "range_no", F.when(txnno.isNull(), 0).otherwise(sum(above_boundary_flags, 1))
    )
    sorted_df = ranged_df.sortWithinPartitions("range_no", "txnno")
    sorted_df.write.partitionBy("range_no").parquet(destination)

    summary_df = (
        read_parquet(spark, destination, ranged_df.schema)
        .groupBy("range_no")
        .agg(
            F.min(txnno).alias("min_txnno"),
            F.max(txnno).alias("max_txnno"),
            F.count("*").alias("row_count"),
        )
    )
    manifest = sorted(summary_df.collect())
    require_equal(
        "exported rows", history.count(), sum(entry.row_count for entry in manifest)
    )
    (target / "_manifest.json").write_text(
        json.dumps([entry.asDict() for entry in manifest])
    )
    return create_small_df(spark, manifest, summary_df.schema)


def _write_date_folders(
    history: DataFrame, destination: Location, dates_by_folder: dict[str, list[str]]
) -> None:
    """Write all new folders in a single job, and overwrite existing ones individually.

    Dates a century apart map to the same folder name and share that folder.
    """
    existing_folders = set(destination.names())
    new_folders = {}
    for folder, dates in dates_by_folder.items():
        if folder in existing_folders or len(dates) > 1:
            df = history.filter(F.col("load_dt").isin(dates))
            write_json(df, (destination / folder).uri, replace=True)
        else:
            new_folders[dates[0]] = folder
    if not new_folders:
        return
    df = history.filter(F.col("load_dt").isin(list(new_folders))).withColumn(
        "day", F.col("load_dt")
    )
    with TempFolder(destination, "_writing-") as temp_dir, partitioned_write(
        history.sparkSession
    ):
        staging_dir = temp_dir / "dates"
        df.write.partitionBy("day").json(staging_dir.uri, ignoreNullFields=True)
        for day, folder in new_folders.items():
            (staging_dir / f"day={day}").move_to(destination / folder)
