"""Writes to directories and managed tables. Each query reads its output back and returns it."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from quaywork.catalog.tables import overwrite_table
from quaywork.operators.partitions import count_rows_per_file
from quaywork.queries.workspace import Workspace
from quaywork.schemas import CUSTOMER, HISTORY
from quaywork.session import run_concurrently, create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT, write_csv, write_folder, write_json
from quaywork.sources.csv import read_csv_export, well_formed
from quaywork.sources.json_lines import read_json_export

_FILE_COUNTS = (1, 2, 10)


def csv_write_single(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the customer master through a write-once CSV directory."""
    workspace = Workspace(spark, sf_dir)
    write_csv(
        workspace.input("cust_master"),
        workspace.path("customers"),
        files=FILE_PER_SPLIT,
    )
    return read_csv_export(spark, workspace.path("customers"), CUSTOMER)


def csv_write_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the customer master as CSV, then overwrite it with the landed customers."""
    workspace = Workspace(spark, sf_dir)
    for df in (workspace.input("cust_master"), _read_landed_customers(workspace)):
        write_csv(df, workspace.path("customers"), files=FILE_PER_SPLIT, replace=True)
    return read_csv_export(
        spark, workspace.path("customers"), CUSTOMER, line_breaks=False
    )


def json_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the customer master losslessly through a new JSON Lines directory."""
    workspace = Workspace(spark, sf_dir)
    write_json(
        workspace.input("cust_master"),
        workspace.path("customers"),
        files=FILE_PER_SPLIT,
    )
    return read_json_export(spark, workspace.path("customers"), CUSTOMER)


def table_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the managed customer master table with the landed customers."""
    workspace = Workspace(spark, sf_dir)
    overwrite_table(_read_landed_customers(workspace), workspace.hold("cust_master"))
    return workspace.read("cust_master")


def table_overwrite_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Same as :func:`table_overwrite`, but partition the new table by age."""
    workspace = Workspace(spark, sf_dir)
    overwrite_table(
        _read_landed_customers(workspace), workspace.hold("cust_master"), ["custage"]
    )
    return workspace.read("cust_master")


def resize_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-file row counts when the history is written as one, two and ten files."""
    workspace = Workspace(spark, sf_dir)
    history_df = workspace.input("txn_history")
    root = workspace.folder

    def write_and_count(file_count: int) -> list[tuple]:
        output_dir = root / f"files_{file_count}"
        total_rows = write_folder(
            history_df, output_dir.uri, "parquet", files=file_count
        )
        counts_df = count_rows_per_file(
            spark.read.schema(HISTORY).parquet(output_dir.literal)
        )
        row_counts = [file.row_count for file in sorted(counts_df.collect())]
        row_counts += [0] * (file_count - len(row_counts))
        return [
            (file_count, file_no, count, total_rows)
            for file_no, count in enumerate(row_counts, start=1)
        ]

    report = chain(
        *run_concurrently(
            spark, *(partial(write_and_count, count) for count in _FILE_COUNTS)
        )
    )
    schema = "file_count int, file_no int, row_count bigint, total_rows bigint"
    return create_small_df(spark, report, schema)


def _read_landed_customers(workspace: Workspace) -> DataFrame:
    return well_formed(workspace.input("cust_drop_lines").select("line"), CUSTOMER)
