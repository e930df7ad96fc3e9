"""Catalog persistence across runs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.catalog.lasting import lasting_catalog
from quaywork.catalog.tables import (
    append_rows,
    create_database,
    describe,
    overwrite_table,
    read_table,
)
from quaywork.operators.partitions import worth_regrouping
from quaywork.queries.workspace import Workspace
from quaywork.session import create_isolated_session, create_small_df
from quaywork.sources.transactions import history_rows

_DATABASE = "retail"
_ID_COLUMNS = {"customers": "id", "history": "txnno"}


def catalog_across_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report partition stats from a second and third run that read earlier runs' tables by name."""
    warehouse_dir = Workspace(spark, sf_dir).path("warehouse")

    @contextmanager
    def start_run() -> Iterator[Workspace]:
        session = create_isolated_session(spark)
        with lasting_catalog(session, warehouse_dir):
            yield Workspace(session, sf_dir)

    with start_run() as workspace:
        create_database(workspace.spark, _DATABASE, f"{warehouse_dir}/{_DATABASE}")
        overwrite_table(
            workspace.input("cust_master"), f"{_DATABASE}.customers", ["custage"]
        )
        history_df = workspace.input("txn_history")
        should_repartition = worth_regrouping(history_df, ["load_dt"])
        overwrite_table(
            history_df, f"{_DATABASE}.history", ["load_dt"], regroup=should_repartition
        )
    with start_run() as workspace:
        stats = list(_iter_partition_stats(workspace.spark, run_no=2))
        append_rows(
            history_rows(workspace.input("txn_drop_lines")), f"{_DATABASE}.history"
        )
    with start_run() as workspace:
        stats += _iter_partition_stats(workspace.spark, run_no=3)
    return create_small_df(
        spark,
        stats,
        "run_no int, table_name string, partition_value string, column_names string,"
        " row_count bigint, distinct_ids bigint",
    )


def _iter_partition_stats(spark: SparkSession, run_no: int) -> Iterator[tuple]:
    for name, id_column in _ID_COLUMNS.items():
        df = read_table(spark, f"{_DATABASE}.{name}")
        [partition_column] = describe(spark, f"{_DATABASE}.{name}").partition_by
        by_partition = df.groupBy(F.col(partition_column).cast("string"))
        for value, *counts in by_partition.agg(
            F.count("*"), F.count_distinct(id_column)
        ).collect():
            yield run_no, name, value, ",".join(df.columns), *counts
