"""Readers for customer *drops*: daily full extracts named ``custs_<MMddyy>``."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.functions.columns import with_pushdown_barrier
from quaywork.functions.dates import TimestampFormat
from quaywork.schemas import CUSTOMER
from quaywork.session import create_small_df
from quaywork.sources.csv import read_raw_csv, read_typed_csv, well_formed
from quaywork.sources.lines import list_chunks, read_lines
from quaywork.storage.location import Location

DROP_PREFIX = "custs_"

_DROP_NAME_PATTERN = f"{DROP_PREFIX}([0-9]{{2}})([0-9]{{2}})([0-9]{{2}})"


@dataclass(frozen=True)
class LandingListing:
    """Contents of a landing directory: drop dates in ascending order and ignored file names."""

    drop_dates: list[date]
    ignored: list[str]


def drop_name(run_date: date) -> str:
    """Return the drop file name for ``run_date``."""
    return TimestampFormat.DAY.text(run_date, DROP_PREFIX)


def parse_drop_date(name: str) -> date | None:
    """Parse the date (2000 to 2099) from a drop file name, or return ``None`` if it is invalid."""
    match = re.fullmatch(_DROP_NAME_PATTERN, name)
    if not match:
        return None
    month, day, year = map(int, match.groups())
    try:
        return date(2000 + year, month, day)
    except ValueError:
        return None


def drop_date(file_name: Column) -> Column:
    """Parse drop dates from a column of file names, like :func:`parse_drop_date`."""
    month, day, year = (
        file_name.substr(len(DROP_PREFIX) + start, 2) for start in (1, 3, 5)
    )
    iso_date = F.concat_ws("-", F.concat(F.lit("20"), year), month, day)
    return F.when(
        file_name.rlike(rf"^{_DROP_NAME_PATTERN}\z"), iso_date.try_cast("date")
    )


def list_landing(spark: SparkSession, root: str) -> LandingListing:
    """List a landing directory, separating drops from other files by name only."""
    landing_dir = Location(spark, root).required()
    dates_by_name = {name: parse_drop_date(name) for name in landing_dir.names()}
    return LandingListing(
        drop_dates=sorted(day for day in dates_by_name.values() if day),
        ignored=[name for name, day in dates_by_name.items() if not day],
    )


def read_drop_if_present(
    spark: SparkSession,
    root: str,
    run_date: date,
    schema: StructType | None = None,
    prefix: str = DROP_PREFIX,
) -> DataFrame | None:
    """Read the drop for ``run_date``, applying ``schema`` if given; return ``None`` if missing."""
    drop = Location(spark, root) / TimestampFormat.DAY.text(run_date, prefix)
    if not drop.exists():
        return None
    return (
        read_typed_csv(spark, drop.uri, schema)
        if schema
        else read_raw_csv(spark, drop.uri)
    )


def read_drop_lines(
    spark: SparkSession, root: str, dates: list[date] | None = None
) -> DataFrame:
    """Read lines from the drops for ``dates`` (all by default). Other files are never opened."""
    dates = list_landing(spark, root).drop_dates if dates is None else dates
    return read_lines(spark, root, [drop_name(day) for day in dates])


def read_dated_lines(spark: SparkSession, root: str, dates: list[date]) -> DataFrame:
    """Read drops as compact ``line_id``, ``drop_date`` and ``line`` rows that are cheap to shuffle.

    Each file's rank and date are computed once from the file listing, and only that is joined.
    """
    lines_df = read_drop_lines(spark, root, dates)
    chunks = enumerate(list_chunks(lines_df, Location(spark, root)))
    listing = [
        (chunk, rank, parse_drop_date(chunk.partition("/")[0]))
        for rank, chunk in chunks
    ]
    files_df = create_small_df(spark, listing, "piece string, rank int, drop_date date")
    unlisted_error = F.raise_error(
        F.concat(F.lit("not in the listing: "), "line_id.piece")
    )
    return lines_df.join(
        files_df, F.col("line_id.piece") == F.col("piece"), "left"
    ).select(
        F.struct("rank", "line_id.block", "line_id.place").alias("line_id"),
        F.coalesce("drop_date", unlisted_error).alias("drop_date"),
        "line",
    )


def filter_to_drop_files(lines_df: DataFrame) -> DataFrame:
    """Keep lines whose ``file_name`` is a valid drop name and add their ``drop_date``."""
    dated_df = lines_df.select(
        "*", with_pushdown_barrier(drop_date(F.col("file_name")).alias("drop_date"))
    )
    return dated_df.filter(F.col("drop_date").isNotNull())


def parse_drop_customers(lines_df: DataFrame) -> DataFrame:
    """Parse valid customer records from all drops, with ``line_id`` and ``drop_date`` first."""
    return well_formed(
        filter_to_drop_files(lines_df).select("line_id", "drop_date", "line"), CUSTOMER
    )
