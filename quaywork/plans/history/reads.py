"""Read the latest history partitions without a full table scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.tables import (
    describe_partitioned,
    list_partition_values,
    read_table,
)
from quaywork.functions.dates import window_start_date
from quaywork.operators.counting import count_by, preview


@dataclass(frozen=True)
class TablePreview:
    """A table's column names and types, and its first rows."""

    columns: dict[str, str]
    rows: DataFrame


def read_latest_days(spark: SparkSession, table: str, days: int = 7) -> DataFrame:
    """Read the last ``days`` calendar days of a history table.

    The latest date comes from the catalog's partition metadata, so older files are never opened.
    """
    history = read_table(spark, table)
    load_dates = list_partition_values(
        spark, describe_partitioned(spark, table, ["load_dt"]).storage
    )
    recent_dates = [
        day for day in load_dates if day >= window_start_date(load_dates[-1], days)
    ]
    return history.filter(F.col("load_dt").isin(recent_dates))


def preview_newest(history: DataFrame, count: int = 10) -> TablePreview:
    """Return the schema and a deterministic preview of the ``count`` most recently loaded rows.

    Rows are ordered by ``load_dt`` descending, then by all other columns with nulls last. Only
    the latest partitions needed to reach ``count`` rows are read in full.
    """
    selected_dates, total_rows = [], 0
    for day, row_count in sorted(count_by(history, "load_dt").items(), reverse=True):
        if total_rows < count:
            selected_dates.append(day)
            total_rows += row_count
    data_columns = [name for name in history.columns if name != "load_dt"]
    latest_df = history.filter(F.col("load_dt").isin(selected_dates))
    return TablePreview(
        dict(history.dtypes), preview(latest_df, count, ["load_dt:desc", *data_columns])
    )
