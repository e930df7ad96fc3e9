"""Copy CSV data between storage systems by reading and rewriting it.

Rewriting trims values, skips blank lines and normalizes all rows to the same column count. For a
byte-for-byte copy, see :mod:`quaywork.plans.transfers.sync`.
"""

from collections import ChainMap
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quaywork.errors import DestinationExists, SourceNotFoundError
from quaywork.functions.dates import TimestampFormat
from quaywork.operators.reconcile import require_equal
from quaywork.session import run_concurrently
from quaywork.sinks.files import write_csv
from quaywork.sources.csv import read_raw_csv, read_typed_csv
from quaywork.sources.drops import drop_name
from quaywork.storage.location import Location


@dataclass(frozen=True)
class TransferResult:
    """The result of a validated transfer; ``destination`` is the new folder's name."""

    destination: str
    width: int
    source_rows: int
    target_rows: int
    matched: bool


@dataclass(frozen=True)
class Copy:
    """The result of a daily copy. ``width`` and ``rows`` are set only for status ``copied``."""

    file_name: str
    status: str
    width: int | None = None
    rows: int | None = None


def transfer_validated(
    spark: SparkSession,
    source: str,
    destination_prefix: str,
    run_ts: datetime,
    *,
    files: int = 1,
    width: int | None = None,
    strict: bool = False,
) -> TransferResult:
    """Copy a folder of CSV files to a timestamped destination and reconcile the row counts.

    The destination is the prefix plus yyyyMMddHHmmss and must not exist. ``files`` is the number
    of output files; 0 writes one per input split, which suits large datasets. ``width`` defaults
    to the column count of the first file's first line. A row count mismatch is reported in the
    result, or fails the job if ``strict`` is set. A data file whose name starts with ``_`` or ``.``
    always fails the job, since Spark cannot read it.
    """
    target = Location(spark, TimestampFormat.SNAPSHOT.text(run_ts, destination_prefix))
    result = _rewrite_as_copy(Location(spark, source), target, files, width=width)
    target_rows = read_raw_csv(spark, target.uri, width=result.width).count()
    if strict:
        require_equal(f"rows in {target.uri}", result.rows, target_rows)
    return TransferResult(
        target.name, result.width, result.rows, target_rows, result.rows == target_rows
    )


def copy_outbound(
    spark: SparkSession,
    source_root: str,
    destination_root: str,
    run_date: date,
    *,
    files: int = 1,
    schema: StructType | None = None,
) -> Copy:
    """Deliver the daily customer file; fail if the source is missing or the destination exists.

    The copy keeps the source name. ``files`` is the number of output files; 0 writes one per input
    split, which suits large datasets. If ``schema`` is given, nonconforming lines are dropped.
    """
    file_name = drop_name(run_date)
    source = Location(spark, source_root) / file_name
    target = Location(spark, destination_root) / file_name
    return _rewrite_as_copy(source, target, files, schema=schema)


def copy_inbound(
    spark: SparkSession,
    source_root: str,
    destination_root: str,
    run_date: date,
    *,
    files: int = 1,
) -> Copy:
    """Fetch the daily customer file, skipping the date if the file has not arrived.

    Otherwise behaves like :func:`copy_outbound`; an existing copy is never overwritten.
    """
    try:
        return copy_outbound(
            spark, source_root, destination_root, run_date, files=files
        )
    except SourceNotFoundError:
        return Copy(drop_name(run_date), "absent")


def copy_backlog(
    spark: SparkSession,
    source_root: str,
    destination_root: str,
    run_dates: list[date],
    *,
    outbound: bool = False,
    files: int = 1,
) -> list[Copy]:
    """Backfill inbound or outbound copies for ``run_dates`` and return results in input order.

    A failed run gets status ``failed_missing`` or ``failed_exists`` and does not stop the others.
    Runs for the same file execute sequentially in input order. Different files are independent
    and are copied concurrently.
    """
    copy_fn = copy_outbound if outbound else copy_inbound

    def try_copy(run_date: date) -> Copy:
        try:
            return copy_fn(spark, source_root, destination_root, run_date, files=files)
        except SourceNotFoundError:
            return Copy(drop_name(run_date), "failed_missing")
        except DestinationExists:
            return Copy(drop_name(run_date), "failed_exists")

    def run_copies_for_file(name: str) -> dict[int, Copy]:
        return {
            i: try_copy(day)
            for i, day in enumerate(run_dates)
            if drop_name(day) == name
        }

    file_names = dict.fromkeys(map(drop_name, run_dates))
    results = ChainMap(
        *run_concurrently(
            spark, *(partial(run_copies_for_file, name) for name in file_names)
        )
    )
    return [results[i] for i in range(len(run_dates))]


def _rewrite_as_copy(
    source: Location,
    target: Location,
    files: int,
    *,
    width: int | None = None,
    schema: StructType | None = None,
) -> Copy:
    spark = source.spark
    source.fully_visible()
    if target.exists():
        raise DestinationExists(target.uri)
    if schema:
        df = read_typed_csv(spark, source.uri, schema)
    else:
        df = read_raw_csv(spark, source.uri, width=width)
    rows_written = write_csv(df, target.uri, files=files)
    return Copy(target.name, "copied", len(df.columns), rows_written)
