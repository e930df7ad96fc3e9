"""Create, describe, read and write catalog tables and their partitions.

These helpers also accept the views that this library defines over text and published tables.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.errors import DataValidationError, IncompatibleTableError
from quaywork.functions.delimited import format_plain_line
from quaywork.session import SharedSettings
from quaywork.storage.location import Location

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# This property marks a typed view over a text table, whose name is the view's plus this suffix.
SEPARATOR_PROPERTY = "quaywork.separator"
LINES_SUFFIX = "_lines"

# Set while a session's table definitions are persisted to a directory; see quaywork.catalog.lasting.
CATALOG_FOLDER_SETTING = "spark.quaywork.catalog.folder"

_PUBLISHED_VIEW = re.compile(r"SELECT \* FROM (\S+_v[0-9]{20}`)")

# Left behind if an application crashed while committing a partition overwrite. Merging into the
# incomplete table would make the data loss permanent, so the commit must be finished by hand first.
_INTERRUPTED_COMMIT_GLOB = ".spark-staging-*/_SUCCESS"

# ``with partitioned_write(spark):`` enables dynamic partition overwrite, which replaces only the
# partitions that receive rows.
partitioned_write = SharedSettings(
    {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "hive.exec.dynamic.partition.mode": "nonstrict",
        # Coalescing small tasks doesn't reduce the file count here; it only serializes the writes.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # A task that writes only a few partitions can keep their files open and skip the sort.
        "spark.sql.maxConcurrentOutputFileWriters": "16",
    }
)


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table. Unrecognized views have no location or format.

    ``storage`` names the backing table that owns the files and partitions, and ``separator`` is
    set if that table stores rows as delimited text.
    """

    storage: str
    is_managed: bool
    location: Location | None
    file_format: str | None
    options: dict[str, str]
    partition_by: list[str]
    properties: dict[str, str]
    separator: str | None = None


def sql_name(name: str) -> str:
    """Quote a column, database or ``database.table`` name as a SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def sql_string_literal(value: object) -> str:
    """Escape a value as a SQL string literal, for statements that take no bound parameters."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_property_list(values: Mapping[str, object]) -> str:
    """Format options or properties as a parenthesized SQL list of key-value pairs."""
    return f"({', '.join(f'{sql_string_literal(key)} = {sql_string_literal(value)}' for key, value in values.items())})"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(name)}{location_clause}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    *,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
    location: str | None = None,
    properties: Mapping[str, object] | None = None,
) -> None:
    """Create an empty table and its database if they do not exist.

    With a ``location`` the table is external: dropping it keeps its files.
    """
    if catalog_is_in_memory(spark) and not spark.conf.get(CATALOG_FOLDER_SETTING, None):
        warn_of_passing_catalog()
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    clauses = [f"({schema.toNullable().toDDL()}) USING {sql_name(file_format)}"]
    if options:
        clauses.append(f"OPTIONS {sql_property_list(options)}")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})")
    if location:
        clauses.append(f"LOCATION {sql_string_literal(location)}")
    if properties:
        clauses.append(f"TBLPROPERTIES {sql_property_list(properties)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {sql_name(name)} {' '.join(clauses)}")


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, object]
) -> None:
    """Set table properties in the catalog."""
    spark.sql(
        f"ALTER TABLE {sql_name(name)} SET TBLPROPERTIES {sql_property_list(properties)}"
    )


def describe(spark: SparkSession, name: str) -> TableInfo:
    """Return a table's catalog metadata without reading its files."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {sql_name(name)} AS JSON").collect()[0][0]
    )
    properties = metadata.get("table_properties", {})
    if separator := properties.get(SEPARATOR_PROPERTY):
        return replace(describe(spark, name + LINES_SUFFIX), separator=separator)
    if version_match := _PUBLISHED_VIEW.fullmatch(metadata.get("view_text", "")):
        return describe(spark, version_match[1].replace("`", ""))
    return TableInfo(
        storage=name,
        is_managed=metadata.get("type") == "MANAGED",
        location=(
            Location(spark, metadata["location"]) if "location" in metadata else None
        ),
        file_format=metadata.get("provider"),
        options=metadata.get("storage_properties", {}),
        partition_by=metadata.get("partition_columns", []),
        properties=properties,
    )


def describe_partitioned(
    spark: SparkSession, name: str, partition_by: Sequence[str]
) -> TableInfo:
    """:func:`describe` a table that must be partitioned by exactly these columns."""
    table = describe(spark, name)
    if table.partition_by != list(partition_by):
        raise IncompatibleTableError(
            f"{name} is not partitioned by {', '.join(partition_by)}"
        )
    if (table.location / "_spark_metadata").exists():
        raise IncompatibleTableError(
            f"{name} belongs to a streaming file sink, which hides other files"
        )
    return table


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table, refreshing it to see other sessions' writes. Partition columns come last."""
    spark.catalog.refreshTable(sql_name(name))
    return spark.read.table(sql_name(name))


def overwrite_table(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    *,
    regroup: bool = True,
) -> None:
    """Create or fully replace a managed table, including its partitions and schema.

    The old table is dropped only after the new one is written, so a failed write leaves it intact
    and ``rows`` may be derived from it. Pass ``regroup=False`` to skip the shuffle when the rows
    are already clustered by partition.
    """
    spark = rows.sparkSession
    staging_table = f"{name}_next_{uuid.uuid4().hex}"
    rows = rebalance_by_partition(rows, partition_by) if regroup else rows
    create_table(spark, staging_table, rows.schema, partition_by)
    try:
        with partitioned_write(spark):
            writer = rows.write.partitionBy(*partition_by).mode("append")
            writer.parquet(describe(spark, staging_table).location.uri)
        spark.sql(f"DROP TABLE IF EXISTS {sql_name(name)}")
    except Exception:
        spark.sql(f"DROP TABLE {sql_name(staging_table)}")
        raise
    spark.sql(f"ALTER TABLE {sql_name(staging_table)} RENAME TO {sql_name(name)}")
    # Register partitions after the rename, since not every catalog moves them with the table.
    if partition_by:
        recover_partitions(spark, name)


def append_rows(rows: DataFrame, name: str, *, regroup: bool = True) -> None:
    """Append rows by column position, using the trailing columns for dynamic partitioning."""
    table = describe(rows.sparkSession, name)
    rows = to_storage_format(rows, name, table)
    if regroup and table.partition_by:
        rows = rebalance_by_partition(rows, rows.columns[-len(table.partition_by) :])
    with partitioned_write(rows.sparkSession):
        rows.write.insertInto(sql_name(table.storage))


def align_to_table_schema(rows: DataFrame, name: str) -> DataFrame:
    """Return ``rows`` in the table's column order, filling missing columns with nulls."""
    schema = rows.sparkSession.read.table(sql_name(name)).schema
    if unknown_cols := [
        column for column in rows.columns if column not in schema.names
    ]:
        raise IncompatibleTableError(f"{name} has no column {', '.join(unknown_cols)}")
    null_cols = {
        c.name: F.lit(None).cast(c.dataType)
        for c in schema
        if c.name not in rows.columns
    }
    return (rows.withColumns(null_cols) if null_cols else rows).select(
        *map(sql_name, schema.names)
    )


def to_storage_format(rows: DataFrame, name: str, table: TableInfo) -> DataFrame:
    """Convert ``rows``, already in the column order of table ``name``, to its storage format."""
    if table.separator is None:
        return rows
    schema = rows.sparkSession.read.table(sql_name(name)).schema
    data_cols = [column for column in schema.names if column not in table.partition_by]
    line = format_plain_line(data_cols, table.separator).alias("line")
    return rows.toDF(*schema.names).to(schema).select(line, *table.partition_by)


def replace_partitions(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    *,
    covering: Iterable = (),
    regroup: bool = True,
) -> list[str]:
    """Overwrite the partitions present in ``rows`` and leave all others untouched.

    Columns are matched by name, and the table is created if missing. Old files are deleted only
    after all new ones are written, so ``rows`` may be derived from the table itself. ``covering``
    lists the values of the first partition column that this write covers; any that receive no rows
    are dropped. Returns the values that received rows, as strings.
    """
    spark = rows.sparkSession
    create_table(spark, name, rows.schema, partition_by)
    table = describe_partitioned(spark, name, partition_by)
    if interrupted := table.location.matching(_INTERRUPTED_COMMIT_GLOB):
        raise DataValidationError(
            f"{name} may lack partitions that still lie beside {interrupted[0]}"
        )

    rows = rows.select(*map(sql_name, spark.read.table(sql_name(name)).columns))
    rows = to_storage_format(rows, name, table)
    rows = rebalance_by_partition(rows, partition_by) if regroup else rows
    observation = Observation()
    value_col = F.coalesce(F.col(partition_by[0]).cast("string"), F.lit(NULL_PARTITION))
    observed_df = rows.observe(
        observation, F.to_json(F.collect_set(value_col)).alias("labels")
    )
    with partitioned_write(spark):
        observed_df.write.insertInto(sql_name(table.storage), overwrite=True)
    written = sorted(json.loads(observation.get["labels"]))
    drop_partitions(
        spark, name, set(map(_format_partition_value, covering)).difference(written)
    )
    return written


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``rows`` so each small partition becomes one file and large ones are split."""
    return rows.hint("rebalance", *map(F.col, partition_by)) if partition_by else rows


def list_partition_values(spark: SparkSession, name: str) -> list[str]:
    """Return the first partition column's non-null values from the catalog, as sorted strings."""
    table = describe(spark, name)
    if not table.partition_by:
        raise IncompatibleTableError(f"{name} is not partitioned")
    return sorted(
        _partition_specs_by_first_value(spark, table.storage).keys() - {NULL_PARTITION}
    )


def list_partition_paths(spark: SparkSession, backing_table: str) -> list[str]:
    """A table's partitions by their folders, such as ``day=2024-03-05/hour=7``."""
    return [
        path
        for (path,) in spark.sql(f"SHOW PARTITIONS {sql_name(backing_table)}").collect()
    ]


def add_partitions(
    spark: SparkSession, backing_table: str, paths: Iterable[str]
) -> None:
    """Register partition paths in the catalog, skipping any that are already registered."""
    if clauses := " ".join(
        _partition_clause(_parse_partition_path(path)) for path in paths
    ):
        spark.sql(f"ALTER TABLE {sql_name(backing_table)} ADD IF NOT EXISTS {clauses}")


def recover_partitions(spark: SparkSession, backing_table: str) -> None:
    """Register every partition directory found under a table's location."""
    spark.catalog.recoverPartitions(sql_name(backing_table))


def drop_partitions(spark: SparkSession, name: str, values: Iterable) -> None:
    """Drop partitions by the first partition column, deleting the files if the table is managed."""
    if keys := sorted(map(_format_partition_value, values)):
        backing_table = describe(spark, name).storage
        specs = _partition_specs_by_first_value(spark, backing_table)
        if clauses := [
            _partition_clause(spec) for key in keys for spec in specs.get(key, [])
        ]:
            spark.sql(
                f"ALTER TABLE {sql_name(backing_table)} DROP IF EXISTS {', '.join(clauses)}"
            )


def _partition_specs_by_first_value(
    spark: SparkSession, name: str
) -> dict[str, list[dict[str, str]]]:
    partitions = defaultdict(list)
    for spec in map(_parse_partition_path, list_partition_paths(spark, name)):
        partitions[next(iter(spec.values()))].append(spec)
    return partitions


def _parse_partition_path(folder: str) -> dict[str, str]:
    return dict(map(unquote, level.split("=")) for level in folder.split("/"))


def catalog_is_in_memory(spark: SparkSession) -> bool:
    """Return whether the session has no metastore, so its table definitions are lost on exit."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


@cache
def warn_of_passing_catalog() -> None:
    logging.getLogger(__name__).warning(
        "later runs will not find these tables by name: use a metastore or lasting_catalog()"
    )


def _format_partition_value(value: object) -> str:
    return NULL_PARTITION if value is None else str(value)


def _partition_clause(spec: Mapping[str, str]) -> str:
    terms = (
        f"{sql_name(column)} = {'NULL' if value == NULL_PARTITION else sql_string_literal(value)}"
        for column, value in spec.items()
    )
    return f"PARTITION ({', '.join(terms)})"
