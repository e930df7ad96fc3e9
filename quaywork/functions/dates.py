"""Date parsing, and timestamp formats for file and directory names."""

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class TimestampFormat(Enum):
    """Formats for run timestamps in names, each with a Spark and a Python pattern."""

    DAY = "MMddyy", "{0:%m%d%y}"
    LOAD_DATE = "yyyy-MM-dd", "{0.year:04}-{0:%m-%d}"
    SNAPSHOT = "yyyyMMddHHmmss", "{0.year:04}{0:%m%d%H%M%S}"

    def __init__(self, spark_pattern: str, python_pattern: str):
        self._spark_pattern = spark_pattern
        self._python_pattern = python_pattern

    def column(self, timestamp: Column | None = None, prefix: str = "") -> Column:
        """Format a timestamp column (default: the query start time) and prepend ``prefix``."""
        timestamp = F.current_timestamp() if timestamp is None else timestamp
        return F.concat(F.lit(prefix), F.date_format(timestamp, self._spark_pattern))

    def text(self, timestamp: date, prefix: str = "") -> str:
        """Format a Python date or datetime and prepend ``prefix``."""
        return prefix + self._python_pattern.format(timestamp)


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and exactly yyyy-MM-dd."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def sale_date() -> Column:
    """Parse a transaction's ``txndate`` into a ``sale_date`` column, which is null if invalid."""
    return parse_strict_date(F.col("txndate")).alias("sale_date")


def load_date() -> Column:
    """Cast a transaction's ``load_dt``, which is stored as a string, to a date."""
    return F.col("load_dt").cast("date")


def window_start_date(end_date: str, days: int) -> str:
    """Return the first of the ``days`` calendar days ending on ``end_date``, both as yyyy-MM-dd."""
    if days < 1:
        raise ValueError("a period needs at least one day")
    return date.fromordinal(
        max(1, date.fromisoformat(end_date).toordinal() - days + 1)
    ).isoformat()
