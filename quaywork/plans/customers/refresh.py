"""Fully refresh the customer table from a drop: directly, with quality checks, or by view swap."""

from dataclasses import asdict, dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.catalog.published import publish
from quaywork.catalog.tables import (
    describe,
    overwrite_table,
    read_table,
    set_properties,
    sql_name,
)
from quaywork.errors import DataValidationError
from quaywork.progress import StepCallback, log_step
from quaywork.schemas import CUSTOMER
from quaywork.sources.csv import parse_csv
from quaywork.sources.drops import (
    drop_name,
    list_landing,
    filter_to_drop_files,
    read_drop_if_present,
    read_drop_lines,
)
from quaywork.storage.journal import Journal

_SOURCE_PROPERTY = "quaywork.source_file"


@dataclass(frozen=True)
class RefreshResult:
    """The file name of the expected drop and its status, ``loaded`` or ``absent``."""

    file_name: str
    status: str


@dataclass(frozen=True)
class RefreshDecision:
    """A drop's row counts, the guarded refresh's decision, and the resulting table row count."""

    good_rows: int
    bad_rows: int
    decision: str
    table_rows: int


def refresh_table(
    spark: SparkSession,
    source_root: str,
    table: str,
    run_date: date,
    *,
    schema: StructType = CUSTOMER,
) -> RefreshResult:
    """Overwrite a table with the well-formed rows of the day's drop; no-op if there is no drop."""
    file_name = drop_name(run_date)
    df = read_drop_if_present(spark, source_root, run_date, schema)
    if df is None:
        return RefreshResult(file_name, "absent")
    overwrite_table(df, table)
    set_properties(spark, table, {_SOURCE_PROPERTY: file_name})
    return RefreshResult(file_name, "loaded")


def loaded_file(spark: SparkSession, table: str) -> str | None:
    """Return the name of the drop that :func:`refresh_table` last loaded into a table, if any."""
    return describe(spark, table).properties.get(_SOURCE_PROPERTY)


def refresh_guarded(
    spark: SparkSession,
    source_root: str,
    table: str,
    journal: str,
    *,
    max_malformed: Fraction = Fraction("0.05"),
    min_size: Fraction = Fraction("0.8"),
) -> dict[date, RefreshDecision]:
    """Refresh the customer table from each new drop that passes quality checks, oldest first.

    A drop is ``rejected_malformed`` if its fraction of malformed lines exceeds ``max_malformed``,
    ``rejected_shrunk`` if its valid row count is below ``min_size`` times the table's, and
    ``rejected_outdated`` if it arrives after a newer drop was loaded. Otherwise it is ``loaded``.
    Decisions are persisted in the ``journal`` folder, so no drop is evaluated twice.
    """
    decision_journal = Journal(spark, journal)
    decisions = {
        date.fromisoformat(key): RefreshDecision(**decision_journal[key])
        for key in decision_journal.keys()
    }
    pending_dates = [
        day
        for day in list_landing(spark, source_root).drop_dates
        if day not in decisions
    ]
    if not pending_dates:
        return decisions

    loaded_dates = [
        day for day, entry in decisions.items() if entry.decision == "loaded"
    ]
    counts = _count_lines(read_drop_lines(spark, source_root, pending_dates))
    table_exists = spark.catalog.tableExists(sql_name(table))
    table_rows = read_table(spark, table).count() if table_exists else 0
    for day in pending_dates:
        good_rows, bad_rows = counts.get(day, (0, 0))
        if bad_rows > max_malformed * (good_rows + bad_rows):
            decision = "rejected_malformed"
        elif good_rows < min_size * table_rows:
            decision = "rejected_shrunk"
        elif day < max(loaded_dates, default=day):
            decision = "rejected_outdated"
        else:
            refresh_table(spark, source_root, table, day)
            decision, table_rows = "loaded", good_rows
        decisions[day] = RefreshDecision(good_rows, bad_rows, decision, table_rows)
        decision_journal.record(day.isoformat(), asdict(decisions[day]))
    return decisions


def refresh_under_readers(
    spark: SparkSession,
    source_root: str,
    view: str,
    run_date: date,
    *,
    on_step: StepCallback = log_step,
) -> RefreshResult:
    """Refresh customers with a view swap, so concurrent readers always see one complete drop.

    A plain refresh deletes files that readers may still be using. This one retains them and only
    repoints the view. A drop with no well-formed rows fails the job and is never published.
    """
    file_name = drop_name(run_date)
    df = read_drop_if_present(spark, source_root, run_date, CUSTOMER)
    if df is None:
        return RefreshResult(file_name, "absent")

    def require_non_empty(version_df: DataFrame) -> None:
        if version_df.isEmpty():
            raise DataValidationError(f"{file_name} holds no well-formed customer")

    publish(df, view, check=require_non_empty, on_step=on_step)
    return RefreshResult(file_name, "loaded")


def _count_lines(lines: DataFrame) -> dict[date, tuple[int, int]]:
    """Count well-formed and malformed lines per drop in a single pass."""
    is_valid = F.col("defect").isNull()
    parsed_df = parse_csv(filter_to_drop_files(lines), CUSTOMER)
    counts_df = parsed_df.groupBy("drop_date").agg(
        F.count_if(is_valid), F.count_if(~is_valid)
    )
    return {
        day: (good_rows, bad_rows) for day, good_rows, bad_rows in counts_df.collect()
    }
