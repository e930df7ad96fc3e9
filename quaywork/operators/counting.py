"""Row counts and previews."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_count(rows: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count``."""
    return rows.agg(F.count("*").alias("row_count"))


def row_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``dataset`` name and ``row_count`` of each DataFrame in a single query."""
    return union_all(
        row_count(rows).select(F.lit(name).alias("dataset"), "row_count")
        for name, rows in datasets.items()
    )


def count_by(rows: DataFrame, column: str) -> dict:
    """Collect row counts per value of a low-cardinality column, such as a partition column."""
    return dict(rows.groupBy(column).count().collect())


def collect_row_counts(datasets: Mapping[str, DataFrame]) -> dict[str, int]:
    """Collect the row counts of several DataFrames in a single job."""
    labels = union_all(
        rows.select(F.lit(name).alias("dataset")) for name, rows in datasets.items()
    )
    return dict.fromkeys(datasets, 0) | count_by(labels, "dataset")


def preview(
    rows: DataFrame, count: int = 10, order_by: list[str] | None = None
) -> DataFrame:
    """Return the first ``count`` rows, numbered as ``row_no``; arbitrary rows without ``order_by``.

    Each task emits only its own top ``count`` rows, which avoids a global sort.
    Columns sort ascending with nulls last, or descending if the name has a ``:desc`` suffix.
    """
    sort_cols = [
        (
            F.desc(name.removesuffix(":desc"))
            if name.endswith(":desc")
            else F.asc_nulls_last(name)
        )
        for name in order_by or ()
    ]
    top_rows = rows.orderBy(*sort_cols).limit(count) if sort_cols else rows.limit(count)
    row_no = F.row_number().over(Window.orderBy(*sort_cols or [F.lit(0)]))
    return top_rows.select(row_no.alias("row_no"), "*")
