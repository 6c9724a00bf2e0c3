"""The catalog schema that jobs write their tables to."""

import atexit
import logging

from pyspark.sql import DataFrame, SparkSession

from chartmill.filesystem import qualify_path, generate_unique_name
from chartmill.operators.frames import quoted
from chartmill.scratch import create_scratch_folder
from chartmill.warehouse.table import Table, sql_literal

log = logging.getLogger(__name__)

# Dropping a schema also deletes its location, so this folder is kept empty.
_SCHEMA_FOLDER = "/_schema"


class WorkSchema:
    """A catalog schema, created if it does not exist, whose tables are stored under a common root folder."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = qualify_path(spark, folder)
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {sql_literal(self.folder + _SCHEMA_FOLDER)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "WorkSchema":
        """Create a schema in the scratch folder that lasts until the application exits."""
        schema = cls(
            spark,
            f"work_{generate_unique_name()}",
            create_scratch_folder(spark, "work").path,
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(schema._drop_unless_stopped)
        return schema

    def table(self, name: str) -> Table:
        """Return the handle to a table in this schema."""
        return self._tables.setdefault(
            name, Table(self.spark, self.name, name, f"{self.folder}/{name}")
        )

    def report(self, name: str, issues_df: DataFrame) -> Table:
        """Save rows that need manual review as a table, and log a warning with the count if there are any."""
        table = self.table(name).replace(issues_df)
        if n_rows := self.spark.table(table.full_name).count():
            log.warning("%s.%s lists %d rows", self.name, name, n_rows)
        return table

    def unused_folders(self) -> list[str]:
        """List the unreferenced version folders of all tables registered in this schema."""
        names = [
            table.name
            for table in self.spark.catalog.listTables(quoted(self.name))
            if not table.isTemporary
        ]
        return [
            folder for name in names for folder in self.table(name).unused_folders()
        ]

    def drop(self) -> None:
        """Drop the schema and its tables, and delete the data files written through this handle.

        Files from earlier runs are left in the work folder for their owner to delete. Raises ``PermissionError``
        for a schema created outside this library, because the catalog would delete its entire folder.
        """
        catalog = self.spark.catalog
        name = quoted(self.name)
        if catalog.databaseExists(name):
            has_managed_tables = any(
                table.tableType == "MANAGED" for table in catalog.listTables(name)
            )
            if has_managed_tables or not catalog.getDatabase(name).locationUri.endswith(
                _SCHEMA_FOLDER
            ):
                raise PermissionError(
                    f"{name} holds files that this library did not write"
                )
            self.spark.sql(f"DROP SCHEMA {name} CASCADE")
        for table in self._tables.values():
            table.vacuum()

    def _drop_unless_stopped(self) -> None:
        if SparkSession.getActiveSession():
            self.drop()
