"""Read daily plain text transaction files from ``load_dt=yyyy-MM-dd`` partition directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.schemas import HISTORY_COLUMNS, TRANSACTION
from quaywork.sources.lines import read_lines
from quaywork.sources.plain_text import parse_plain_text
from quaywork.storage.location import Location

_FOLDER_PREFIX = "load_dt="


def date_folder_name(load_dt: str) -> str:
    """Return the partition directory name for a load date."""
    return _FOLDER_PREFIX + load_dt


def list_load_dates(spark: SparkSession, root: str) -> list[str]:
    """List the load dates that have a partition directory under ``root``, in ascending order."""
    root_dir = Location(spark, root).required()
    names = (name for name in root_dir.names() if name.startswith(_FOLDER_PREFIX))
    return sorted(name.removeprefix(_FOLDER_PREFIX) for name in names)


def read_transaction_lines(
    spark: SparkSession, root: str, load_dates: Sequence[str] | None = None
) -> DataFrame:
    """Read ``line_id``, ``load_dt`` and ``line`` for the given load dates (default: all)."""
    load_dates = list_load_dates(spark, root) if load_dates is None else load_dates
    lines = read_lines(
        spark, root, [date_folder_name(load_dt) for load_dt in load_dates]
    )
    load_dt = F.substr(F.col("file_name"), F.lit(len(_FOLDER_PREFIX) + 1))
    return lines.select("line_id", load_dt.alias("load_dt"), "line")


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Add the raw ``fields`` array and transaction columns to every line, including blank lines."""
    return parse_plain_text(lines, TRANSACTION)


def history_rows(lines: DataFrame) -> DataFrame:
    """Parse each line into a history row with the transaction columns and ``load_dt``."""
    return parse_transactions(lines).select(*HISTORY_COLUMNS)
