"""Schema-on-read catalog tables over plain delimited text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from quaywork.catalog.tables import (
    LINES_SUFFIX,
    SEPARATOR_PROPERTY,
    append_rows,
    create_table,
    describe,
    read_table,
    recover_partitions,
    sql_name,
    sql_property_list,
)
from quaywork.errors import DestinationExists
from quaywork.functions.delimited import plain_fields_sql
from quaywork.schemas import schema_of
from quaywork.sources.lines import read_text
from quaywork.sources.plain_text import column_sql
from quaywork.storage.location import Location


@dataclass(frozen=True)
class TextTable:
    """A table stored as unquoted delimited text, with one row per line.

    Spark's CSV tables skip blank lines and read empty strings as null, so the catalog holds two
    objects: the text table ``<name>_lines`` owns the files and partitions, and the view ``<name>``
    exposes them as typed columns to any SQL user. With a ``location`` the table is external.
    """

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    location: str | None = None
    sep: str = ","

    @property
    def lines_table(self) -> str:
        return self.name + LINES_SUFFIX

    def create(self) -> None:
        """Create the table if it does not exist. An existing one keeps its definition and rows."""
        if self.spark.catalog.tableExists(sql_name(self.name)):
            if not self.spark.catalog.tableExists(sql_name(self.lines_table)):
                raise DestinationExists(f"{self.name} is another kind of table")
            return
        lines_schema = schema_of(
            **dict.fromkeys(("line", *self.partition_by), StringType())
        )
        create_table(
            self.spark,
            self.lines_table,
            lines_schema,
            self.partition_by,
            file_format="text",
            options={"recursiveFileLookup": not self.partition_by},
            location=self.location,
        )
        typed_cols = [
            f"{sql} AS {sql_name(name)}"
            for name, sql in column_sql(self.schema).items()
        ]
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {sql_name(self.name)}"
            f" TBLPROPERTIES {sql_property_list({SEPARATOR_PROPERTY: self.sep})} AS"
            f" SELECT {', '.join([*typed_cols, *map(sql_name, self.partition_by)])}"
            f" FROM {sql_name(self.lines_table)}"
            f" LATERAL VIEW explode(array({plain_fields_sql('line', self.sep)})) parts AS fields"
        )

    def drop(self) -> None:
        """Drop the view and its backing table. An external table's files are not deleted."""
        self.spark.sql(f"DROP VIEW IF EXISTS {sql_name(self.name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {sql_name(self.lines_table)}")

    def recover_partitions(self) -> None:
        """Register every partition directory found under the table's location."""
        recover_partitions(self.spark, self.lines_table)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(sql_name(self.lines_table))
        return self.spark.read.table(sql_name(self.name))

    def lines(self) -> DataFrame:
        """Return the raw, unparsed rows: ``line`` and the partition columns."""
        return read_table(self.spark, self.lines_table)

    def load(self, source: str, *, move: bool = False) -> None:
        """Overwrite the table with the lines of a file or directory, without validation.

        The source is left in place unless ``move`` is set, which renames it into the table's
        location. Moving avoids a rewrite but requires both to be on the same file system. If the
        source is missing, the table is left unchanged.
        """
        if self.partition_by:
            raise ValueError(f"{self.name} is partitioned; append rows to it instead")
        if move:
            source_location = Location(self.spark, source).fully_visible()
            self.spark.sql(f"TRUNCATE TABLE {sql_name(self.lines_table)}")
            source_location.move_to(self.moved_in(source_location.name))
            self.spark.catalog.refreshTable(sql_name(self.lines_table))
        else:
            lines = read_text(self.spark, source)
            lines.write.insertInto(sql_name(self.lines_table), overwrite=True)

    def moved_in(self, source_name: str) -> Location:
        """Return the destination path for a source that is moved into the table."""
        return describe(self.spark, self.lines_table).location / f"moved-{source_name}"

    def append(self, rows: DataFrame, *, regroup: bool = True) -> None:
        """Append rows by column position, using the trailing columns for dynamic partitioning."""
        append_rows(rows, self.name, regroup=regroup)
