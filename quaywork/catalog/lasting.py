"""Persist table definitions across Spark applications without a metastore.

Spark's in-memory catalog is lost when the application exits. This module saves its definitions as
small files in ``_catalog`` under the warehouse directory, so the next run can re-register the
tables over their existing data.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quaywork.catalog.tables import (
    CATALOG_FOLDER_SETTING,
    add_partitions,
    create_database,
    describe,
    list_partition_paths,
    recover_partitions,
    sql_name,
    sql_string_literal,
)
from quaywork.errors import DestinationExists
from quaywork.session import settings
from quaywork.storage.journal import Ledger
from quaywork.storage.location import Location, TempFolder


@contextmanager
def lasting_catalog(
    spark: SparkSession, warehouse: str | None = None
) -> Iterator["KeptTables"]:
    """Restore table definitions from earlier runs and persist those created in this block.

    ``warehouse`` defaults to ``spark.sql.warehouse.dir``. Definitions are saved when the block
    exits, even on failure, and whenever :meth:`KeptTables.save` is called.
    """
    folder = (
        Location(spark, warehouse or spark.conf.get("spark.sql.warehouse.dir"))
        / "_catalog"
    )
    with settings(spark, {CATALOG_FOLDER_SETTING: folder.uri}):
        catalog = KeptTables(folder)
        try:
            yield catalog
        finally:
            catalog.save()


class KeptTables:
    """Persisted table definitions, restored into a session without affecting its other tables."""

    def __init__(self, folder: Location):
        self._spark, self._folder = folder.spark, folder
        self._saving = threading.Lock()
        entries = Ledger(self._spark, folder.uri).entries
        self._saved = {name: entry for name, entry in entries.items() if entry}
        existing = self._table_names()
        self._foreign = existing - self._saved.keys()

        missing = {
            name: entry for name, entry in self._saved.items() if name not in existing
        }
        for name, entry in sorted(
            missing.items(), key=lambda item: "location" not in item[1]
        ):
            self._restore(name, entry)

    def save(self) -> None:
        """Record the tables that were created, altered or dropped since the last save."""
        with self._saving:
            current = {
                name: self._definition(name)
                for name in self._table_names() - self._foreign
            }
            entries = dict.fromkeys(self._saved) | current
            self._record(
                {
                    n: entry
                    for n, entry in entries.items()
                    if entry != self._saved.get(n)
                }
            )
            self._saved = current

    def _record(self, changes: dict) -> None:
        while changes:
            # Retry if a concurrent run claims the store's next sequence number first.
            with suppress(DestinationExists):
                Ledger(self._spark, self._folder.uri).update(changes)
                return

    def _table_names(self) -> set[str]:
        return {
            f"{database}.{table.tableName}"
            for (database,) in self._spark.sql("SHOW DATABASES").collect()
            for table in self._spark.sql(
                f"SHOW TABLES IN {sql_name(database)}"
            ).collect()
            if not table.isTemporary
        }

    def _database_folder(self, database: str) -> str:
        metadata = self._spark.sql(f"DESCRIBE DATABASE {sql_name(database)}").collect()
        return unquote(dict(metadata)["Location"])

    def _definition(self, name: str) -> dict:
        table = describe(self._spark, name)
        entry = {
            "statement": self._spark.sql(f"SHOW CREATE TABLE {sql_name(name)}").first()[
                0
            ],
            "database_folder": self._database_folder(name.partition(".")[0]),
        }
        if table.storage == name and table.location:
            entry |= {"location": table.location.uri, "is_managed": table.is_managed}
            if table.partition_by:
                # A managed table's partitions can be recovered from its directories, but an
                # external table may contain directories that are not registered partitions.
                partitions = (
                    None
                    if table.is_managed
                    else list_partition_paths(self._spark, name)
                )
                entry["partitions"] = partitions
        return entry

    def _restore(self, name: str, entry: dict) -> None:
        create_database(self._spark, name.partition(".")[0], entry["database_folder"])
        if "location" not in entry:
            self._restore_view(name, entry)
        elif entry["is_managed"]:
            self._restore_managed(name, entry)
        else:
            self._spark.sql(entry["statement"])
            add_partitions(self._spark, name, entry.get("partitions", ()))

    def _restore_view(self, name: str, entry: dict) -> None:
        """Recreate a view.

        A view with a missing dependency stays persisted, but is skipped so later runs don't fail.
        """
        try:
            self._spark.sql(entry["statement"])
        except AnalysisException:
            del self._saved[name]

    def _restore_managed(self, name: str, entry: dict) -> None:
        """Recreate a managed table in a temporary directory, then point it at its existing data.

        Spark only creates a managed table in an empty directory.
        """
        database = name.partition(".")[0]
        set_location_sql = f"ALTER DATABASE {sql_name(database)} SET LOCATION "
        database_location = self._database_folder(database)
        with TempFolder(self._folder, "_restoring-") as temp_dir:
            self._spark.sql(set_location_sql + sql_string_literal(temp_dir.uri))
            try:
                self._spark.sql(entry["statement"])
            finally:
                self._spark.sql(
                    set_location_sql + sql_string_literal(database_location)
                )
            location = sql_string_literal(entry["location"])
            self._spark.sql(f"ALTER TABLE {sql_name(name)} SET LOCATION {location}")
        if "partitions" in entry and Location(self._spark, entry["location"]).exists():
            recover_partitions(self._spark, name)
