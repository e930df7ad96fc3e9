"""Migrate catalog tables to another database or cluster through a transfer directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywork.catalog.tables import (
    create_database,
    describe,
    overwrite_table,
    read_table,
    sql_name,
)
from quaywork.errors import DestinationExists
from quaywork.operators.reconcile import fingerprints, require_equal
from quaywork.progress import StepCallback, log_step
from quaywork.sources.parquet import read_parquet
from quaywork.storage.journal import Journal
from quaywork.storage.location import Location


def migrate_tables(
    spark: SparkSession,
    tables: list[str],
    folder: str,
    database: str,
    *,
    location: str | None = None,
    on_step: StepCallback = log_step,
) -> list[str]:
    """Export tables to a transfer directory and import them into another database.

    Returns the target table names. On restart, completed tables are skipped.
    """
    export_tables(spark, tables, folder, on_step=on_step)
    return import_tables(spark, folder, database, location=location, on_step=on_step)


def export_tables(
    spark: SparkSession,
    tables: list[str],
    folder: str,
    *,
    on_step: StepCallback = log_step,
) -> None:
    """Write each table's data, schema, partitioning and fingerprint to a transfer directory."""
    tables_by_name = {table.rpartition(".")[2]: table for table in tables}
    if len(tables_by_name) < len(tables):
        raise ValueError("tables that move into one database need different names")
    root = Location(spark, folder)
    definitions = Journal(spark, (root / "definitions").uri)
    for name, table in tables_by_name.items():
        if name in definitions:
            continue
        df = read_table(spark, table)
        # Each attempt writes to a unique directory, which is recorded only once the write succeeds.
        data_path = f"data/{name}-{uuid.uuid4().hex}"
        df.write.parquet((root / data_path).uri)
        definition = {
            "data": data_path,
            "schema": df.schema.jsonValue(),
            "partition_by": describe(spark, table).partition_by,
            "content": _compute_fingerprint(df),
        }
        definitions.record(name, definition)
        on_step("exported", table)


def import_tables(
    spark: SparkSession,
    folder: str,
    database: str,
    *,
    location: str | None = None,
    on_step: StepCallback = log_step,
) -> list[str]:
    """Import exported tables into a database, using only the transfer directory.

    Each target table is reconciled against the row count and fingerprint of its source. An
    existing table is overwritten only if this job started importing it.
    """
    root = Location(spark, folder).required()
    definitions = Journal(spark, (root / "definitions").uri)
    checkpoints = Journal(spark, (root / "imports").uri)
    create_database(spark, database, location)

    targets = {name: f"{database}.{name}" for name in definitions.keys()}
    for name, target in targets.items():
        if f"{target}.finished" in checkpoints:
            continue
        if f"{target}.begun" not in checkpoints:
            if spark.catalog.tableExists(sql_name(target)):
                raise DestinationExists(target)
            checkpoints.record(f"{target}.begun", {})
        definition = definitions[name]
        schema = StructType.fromJson(definition["schema"])
        df = read_parquet(spark, (root / definition["data"]).uri, schema)
        overwrite_table(df, target, definition["partition_by"], regroup=False)
        require_equal(
            target,
            definition["content"],
            _compute_fingerprint(read_table(spark, target)),
        )
        checkpoints.record(f"{target}.finished", definition["content"])
        on_step("imported", target)
    return list(targets.values())


def _compute_fingerprint(df: DataFrame) -> dict:
    return fingerprints(df).first().asDict()
