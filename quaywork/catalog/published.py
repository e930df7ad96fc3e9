"""Versioned tables that can be replaced without disrupting concurrent readers.

Readers query a view. Each refresh writes a new table, a *version*, and then atomically points the
view at it. In-flight queries finish on the version they started with.
"""

import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quaywork.catalog.tables import overwrite_table, read_table, sql_name
from quaywork.progress import StepCallback, log_step


def publish(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    *,
    check: Callable[[DataFrame], None] | None = None,
    on_step: StepCallback = log_step,
) -> str:
    """Write ``rows`` as a new version, without repartitioning, and point view ``name`` at it.

    ``check`` validates the version before readers can see it, and rejects it by raising. Reports
    the steps ``written`` and ``switched`` to ``on_step``, and returns the new version's name.
    """
    spark = rows.sparkSession
    version = f"{name}_v{datetime.now(UTC):%Y%m%d%H%M%S%f}"
    overwrite_table(rows, version, partition_by, regroup=False)
    on_step("written", version)
    if check:
        check(read_table(spark, version))

    # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
    ddl_command = "ALTER" if spark.catalog.tableExists(sql_name(name)) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {sql_name(name)} AS SELECT * FROM {sql_name(version)}"
    )
    on_step("switched", version)
    return version


def list_versions(spark: SparkSession, name: str) -> list[str]:
    """Return all versions of ``name``, oldest first.

    This module never drops versions, since only the table's owner knows how long its readers run.
    """
    database, _, view = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    tables = spark.sql(f"SHOW TABLES IN {sql_name(database)}").collect()
    pattern = re.compile(rf"{re.escape(view)}_v[0-9]{{20}}", re.IGNORECASE)
    return sorted(
        f"{database}.{t.tableName}" for t in tables if pattern.fullmatch(t.tableName)
    )
