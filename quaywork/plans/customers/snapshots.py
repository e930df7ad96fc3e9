"""Publish the age-partitioned customer table as JSON and CSV, and restore it from JSON."""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.catalog.tables import overwrite_table, read_table, replace_partitions
from quaywork.errors import DestinationExists
from quaywork.functions.dates import TimestampFormat
from quaywork.operators.reconcile import LineCounts, reconcile_line_counts
from quaywork.schemas import CUSTOMER, CUSTOMER_COLUMNS
from quaywork.session import run_concurrently
from quaywork.sinks.files import write_csv, write_json
from quaywork.sources.csv import read_typed_csv
from quaywork.sources.drops import drop_name, list_landing
from quaywork.sources.json_lines import parse_json_lines
from quaywork.sources.snapshots import (
    SNAPSHOT_PREFIX,
    list_snapshots,
    read_snapshot_lines,
)
from quaywork.storage.location import Location


@dataclass(frozen=True)
class PublishResult:
    """The name of a new JSON snapshot and the row counts of the JSON and CSV exports."""

    snapshot: str
    json_rows: int
    csv_rows: int


@dataclass(frozen=True)
class RestoreResult:
    """The snapshot that a table was restored from and its reconciled line counts."""

    snapshot: str
    lines: LineCounts


def ingest_and_publish(
    spark: SparkSession,
    source: str,
    table: str,
    json_prefix: str,
    csv_path: str,
    run_ts: datetime,
    *,
    schema: StructType = CUSTOMER,
    partition_by: str = "custage",
    files: int = 2,
) -> PublishResult:
    """Load cleaned CSV into a partitioned table, then publish a JSON snapshot and a CSV copy.

    The table and the CSV folder are overwritten. The snapshot, named ``json_prefix`` plus
    yyyyMMddHHmmss, must be new: if it exists, the job fails before changing anything. Both exports
    read from the table, so the partition column comes last. Each writes ``files`` files;
    0 means one per input split, which suits large tables.
    """
    snapshot = Location(spark, TimestampFormat.SNAPSHOT.text(run_ts, json_prefix))
    if snapshot.exists():
        raise DestinationExists(snapshot.uri)
    overwrite_table(read_typed_csv(spark, source, schema), table, [partition_by])

    df = read_table(spark, table)
    json_rows, csv_rows = run_concurrently(
        spark,
        lambda: write_json(df, snapshot.uri, files=files),
        lambda: write_csv(df, csv_path, files=files, replace=True),
    )
    return PublishResult(snapshot.name, json_rows, csv_rows)


def republish_drops(
    spark: SparkSession,
    source_root: str,
    table: str,
    json_prefix: str,
    csv_path: str,
    time_of_day: time,
    *,
    files: int = 2,
) -> list[PublishResult]:
    """Ingest and publish every drop in a folder, oldest first, as of its date at ``time_of_day``.

    The snapshots accumulate, while the table and the CSV copy end up with the latest drop only.
    """
    return [
        ingest_and_publish(
            spark,
            (Location(spark, source_root) / drop_name(day)).uri,
            table,
            json_prefix,
            csv_path,
            datetime.combine(day, time_of_day),
            files=files,
        )
        for day in list_landing(spark, source_root).drop_dates
    ]


def restore_snapshot(
    spark: SparkSession,
    snapshot_root: str,
    table: str,
    quarantine: str,
    *,
    prefix: str = SNAPSHOT_PREFIX,
) -> RestoreResult | None:
    """Rebuild the age-partitioned customer table from the latest complete JSON snapshot.

    Malformed lines go to the ``quarantine`` table, and line counts are reconciled against the
    snapshot. Returns ``None`` without changing anything if there is no complete snapshot.
    """
    snapshots = list_snapshots(spark, snapshot_root, prefix)
    complete_snapshots = [
        name for name, is_complete in snapshots.items() if is_complete
    ]
    if not complete_snapshots:
        return None
    latest_snapshot = complete_snapshots[-1]
    lines = read_snapshot_lines(spark, snapshot_root, [latest_snapshot])
    parsed_df = parse_json_lines(lines, CUSTOMER)

    malformed_df = parsed_df.filter(F.col("verdict") == "malformed").select(
        "line", "folder"
    )
    replace_partitions(malformed_df, quarantine, ["folder"], covering=[latest_snapshot])
    valid_df = parsed_df.filter(F.col("verdict") == "sound").select(*CUSTOMER_COLUMNS)
    overwrite_table(valid_df, table, ["custage"])

    rejected_df = read_table(spark, quarantine).filter(
        F.col("folder") == latest_snapshot
    )
    return RestoreResult(
        latest_snapshot,
        reconcile_line_counts(lines, read_table(spark, table), rejected_df),
    )
