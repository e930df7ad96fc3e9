"""Inspect the schema, partitioning and sample rows of a table or set of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.catalog.tables import read_table
from quaywork.operators.partitions import partition_sizes
from quaywork.session import create_small_df
from quaywork.sources.csv import read_raw_csv, read_typed_csv

_REPORT_SCHEMA = (
    "column_no int, column_name string, column_type string, row_count bigint,"
    " partition_count int, largest_partition bigint"
)


def inspect_dataset(
    spark: SparkSession,
    dataset: str,
    *,
    schema: StructType | None = None,
    width: int | None = None,
    count: int = 3,
) -> DataFrame:
    """Report the columns, partition statistics and sample values of a table or a CSV path.

    Files are read with ``schema`` if given, otherwise as ``width`` string columns (by default, the
    first line's field count). The report has one row per column, with ``count`` sample values as
    ``value_1`` and so on. Partitions are measured as they are read, without shuffling the rows.
    """
    if "/" not in dataset:
        df = read_table(spark, dataset)
    elif schema:
        df = read_typed_csv(spark, dataset, schema)
    else:
        df = read_raw_csv(spark, dataset, width=width)

    total_rows, max_partition_rows = (
        partition_sizes(df).agg(F.sum("row_count"), F.max("row_count")).first()
    )
    size_stats = total_rows or 0, df.rdd.getNumPartitions(), max_partition_rows or 0
    aliases = [f"c{index}" for index in range(len(df.columns))]
    sample_rows = (
        df.toDF(*aliases)
        .select(*(F.col(name).cast("string") for name in aliases))
        .take(count)
    )
    padding = [None] * (count - len(sample_rows))
    report = [
        (
            index + 1,
            name,
            dtype,
            *size_stats,
            *(row[index] for row in sample_rows),
            *padding,
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    value_columns_ddl = "".join(f", value_{i} string" for i in range(1, count + 1))
    return create_small_df(spark, report, _REPORT_SCHEMA + value_columns_ddl)
