"""An external Parquet table in Spark's catalog.

Data is never overwritten in place. It is staged in a new folder and validated before the catalog is
updated to point to it. Readers and interrupted jobs therefore see either the old rows or the new ones.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chartmill.filesystem import NewFolder, list_child_names, exists, qualify_path
from chartmill.functions.dates import DateRange
from chartmill.operators.changes import upsert_rows
from chartmill.operators.frames import get_latest_records, quoted
from chartmill.operators.keys import (
    key_violations,
    find_orphan_keys,
    find_existing_keys,
)
from chartmill.operators.ordering import with_position
from chartmill.scratch import materialize_if_any, materialized
from chartmill.warehouse.layout import Layout, Partitioning

DEFAULT_LAYOUT = Layout()
_VERSION = "version"
_PENDING_SWAP = "pending_swap"
_READ_ONLY = "read_only"
_FOREIGN_KEY = "foreign_key."
_REFERENCED_BY = "referenced_by."
_MAX_VIOLATION_EXAMPLES = 5

# Spark sets a property with a read-modify-write of all properties, so concurrent threads could lose updates.
_properties_lock = Lock()


class TableExists(Exception):
    """Raised when a table that must be new already exists."""


class ConstraintViolation(Exception):
    """Raised when rows violate a primary key or foreign key constraint.

    ``violations`` lists every offending value of the first violated constraint. ``n_key_violations`` counts
    rows with a null or duplicate primary key, and ``n_orphans`` counts references with no parent row.
    """

    def __init__(
        self, message: str, violations: DataFrame, n_key_violations: int, n_orphans: int
    ):
        super().__init__(message)
        self.violations = violations
        self.n_key_violations = n_key_violations
        self.n_orphans = n_orphans


class _ConstraintCheck(NamedTuple):
    """A key constraint and the values that violate it, each with its row count in ``n_rows``."""

    is_primary: bool
    description: str
    violations: DataFrame


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(name)} = {sql_literal(value)}"
        for name, value in properties.items()
    )


def _partition_clause(partitioning: Partitioning, value: str) -> str:
    return f"PARTITION ({quoted(partitioning.column)} = {sql_literal(value)})"


def _enforce_constraints(*checks: _ConstraintCheck) -> None:
    row_counts = {True: 0, False: 0}
    messages = []
    violation_dfs = []
    for check in checks:
        # Violations must outlive the files of a rejected write, so materialize them in the pass that detects them.
        if (violations_df := materialize_if_any(check.violations)) is None:
            continue
        violation_dfs.append(violations_df)
        row_counts[check.is_primary] += violations_df.agg(F.sum("n_rows")).first()[0]
        examples = [
            row.asDict()
            for row in violations_df.limit(_MAX_VIOLATION_EXAMPLES).collect()
        ]
        messages.append(f"{check.description} is violated by {examples}")
    if violation_dfs:
        raise ConstraintViolation(
            "; ".join(messages), violation_dfs[0], row_counts[True], row_counts[False]
        )


def _foreign_key_check(
    child: str, columns: Sequence[str], df: DataFrame, parent_keys_df: DataFrame
) -> _ConstraintCheck:
    description = f"the foreign key {child}({', '.join(columns)})"
    return _ConstraintCheck(
        False, description, find_orphan_keys(df, columns, parent_keys_df)
    )


class Table:
    """A handle to a table in a work schema. The table does not have to exist yet."""

    def __init__(self, spark: SparkSession, schema: str, name: str, folder: str):
        self.spark = spark
        self.schema = schema
        self.name = name
        self.full_name = f"{quoted(schema)}.{quoted(name)}"
        self.folder = folder
        self._successor = f"{quoted(schema)}.{quoted(name + '__successor')}"
        self._written: list[NewFolder] = []

    # Reading

    def exists(self) -> bool:
        """Return whether the table exists in the catalog, first completing any interrupted replacement."""
        if self.spark.catalog.tableExists(self.full_name):
            return True
        if has_successor := self.spark.catalog.tableExists(self._successor):
            self._promote_successor()
        return has_successor

    def properties(self) -> dict[str, str]:
        """Return the table properties, which include the layout and foreign keys."""
        self.exists()
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name}").collect())

    def location(self, partition_clause: str = "") -> str:
        """Return the storage location of the table or one of its partitions."""
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name} {partition_clause} AS JSON"
        ).first()
        return json.loads(description)["location"]

    def definition(self) -> dict:
        """Return the table's catalog metadata as a dict of its DDL ``statement``, ``location`` and ``partitions``."""
        partitioning = self.layout().partitioning
        clauses = [
            _partition_clause(partitioning, value)
            for value in sorted(self.partitions())
        ]
        return {
            "statement": self.spark.sql(f"SHOW CREATE TABLE {self.full_name}").first()[
                0
            ],
            "location": self.location(),
            "partitions": (
                {clause: self.location(clause) for clause in clauses}
                if partitioning
                else None
            ),
        }

    def layout(self, *, for_writing: bool = False) -> Layout:
        """Return the table's layout, first completing any interrupted partition swap."""
        properties = self.properties()
        if for_writing and _READ_ONLY in properties:
            raise PermissionError(
                f"{self.full_name} is read-only: {properties[_READ_ONLY]}"
            )
        layout = Layout.from_properties(properties)
        if _PENDING_SWAP in properties:
            self._swap_partitions(
                layout.partitioning, **json.loads(properties[_PENDING_SWAP])
            )
        return layout

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return self._partitions() if self.layout().partitioning else set()

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partition values of the rows in ``df``, or None if the table is unpartitioned."""
        partitioning = self.layout().partitioning
        return partitioning and partitioning.values_in(df)

    def read(self, *, with_partition: bool = False) -> DataFrame:
        """Read all rows, omitting the derived partition column unless ``with_partition`` is set."""
        partitioning = self.layout().partitioning
        df = self.spark.table(self.full_name)
        return (
            df.drop(partitioning.column) if partitioning and not with_partition else df
        )

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing or opening any others."""
        column = self.layout().partitioning.column
        return (
            self.spark.table(self.full_name)
            .filter(col(column).isin(list(map(str, partitions))))
            .drop(column)
        )

    def read_dates(self, column: str, date_range: DateRange) -> DataFrame:
        """Read the rows within a date range, pruning partitions if they are derived from ``column``."""
        partitioning = self.layout().partitioning
        df = self.spark.table(self.full_name).filter(date_range.covers(column))
        if partitioning and partitioning.source == column:
            df = df.filter(partitioning.overlaps(date_range))
        return df.drop(partitioning.column) if partitioning else df

    # Creating and dropping

    def require_absent(self) -> "Table":
        """Raise :class:`TableExists` if the table exists."""
        if self.exists():
            raise TableExists(f"{self.full_name} exists already")
        return self

    def create(
        self, schema: StructType | str, layout: Layout = DEFAULT_LAYOUT
    ) -> "Table":
        """Create an empty table. The table must not already exist."""
        self.require_absent()
        folder = self._new_version().create()
        self._register(
            self.full_name,
            self.spark.read.schema(schema).parquet(folder.path),
            layout,
            folder.path,
        )
        return self

    def create_like(self, source: "Table", *, including_layout: bool = True) -> "Table":
        """Create an empty table with the schema of ``source`` and, by default, its primary key and layout."""
        return self.create(
            source.read().schema,
            source.layout() if including_layout else DEFAULT_LAYOUT,
        )

    def create_as(self, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> "Table":
        """Create the table from ``df``. The table must not already exist."""
        return self.require_absent().replace(df, layout)

    def attach(self, path: str, primary_key: Sequence[str] = ()) -> "Table":
        """Register existing Parquet files under this name as a read-only view, without copying them."""
        properties = _format_properties(
            {
                **Layout(primary_key).properties(),
                _READ_ONLY: "its files are only attached",
            }
        )
        source = f"parquet.{quoted(qualify_path(self.spark, path))}"
        self.drop().spark.sql(
            f"CREATE VIEW {self.full_name} TBLPROPERTIES ({properties}) AS SELECT * FROM {source}"
        )
        return self

    def seal(self, reason: str) -> "Table":
        """Mark the table as read-only. It can still be replaced."""
        return self.set_properties({_READ_ONLY: reason})

    def restore(self, definition: Mapping) -> "Table":
        """Recreate the table's catalog entry from a saved :meth:`definition`."""
        self.drop().spark.sql(definition["statement"])
        if partitions := definition["partitions"]:
            self._alter(
                "ADD "
                + " ".join(
                    f"{clause} LOCATION {sql_literal(path)}"
                    for clause, path in partitions.items()
                )
            )
        return self

    def drop(self) -> "Table":
        """Drop the table from the catalog if it exists, along with the foreign keys that reference it.

        No files are deleted; see :meth:`vacuum`.
        """
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._successor}")
            self._drop_entry()
        return self

    def vacuum(self) -> None:
        """Delete the version folders written by this handle that the table no longer references."""
        for folder in [
            folder for folder in self._written if not self._uses(folder.name)
        ]:
            self._discard(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders from any run. They are safe to delete while no job is running."""
        versions = [
            name
            for name in list_child_names(self.spark, self.folder)
            if name.startswith(_VERSION)
        ]
        return [
            f"{self.folder}/{version}"
            for version in versions
            if not self._uses(version)
        ]

    # Writing

    def replace(
        self,
        df: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        *,
        dates_like: DataFrame | None = None,
    ) -> "Table":
        """Create or replace the table from ``df``, once the data is written and its primary key is validated.

        The new table has no incoming or outgoing foreign keys. For ``dates_like``, see :meth:`Layout.arrange`.
        """
        folder = self._write(df, layout, dates_like)
        if layout.primary_key:
            self._accept(
                folder,
                self._primary_key_check(
                    self._read_folder(folder, df.schema), layout.primary_key
                ),
            )
        return self._publish(folder, df, layout)

    def insert(self, df: DataFrame, *, by_name: bool = False) -> "Table":
        """Append rows as an all-or-nothing operation.

        Columns are matched by position unless ``by_name`` is set, in which case missing columns become null.
        ``df`` is evaluated once into staged files, which are then checked against the primary and foreign keys.
        """
        layout = self.layout(for_writing=True)
        existing_df = self.read()
        if by_name:
            if unknown_cols := set(df.columns) - set(existing_df.columns):
                raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
            df = df.select(
                *(
                    quoted(name) if name in df.columns else lit(None)
                    for name in existing_df.columns
                )
            )
        df = df.toDF(*existing_df.columns)
        df = df.select(
            *(
                col(quoted(field.name)).cast(field.dataType)
                for field in existing_df.schema
            )
        )

        folder = self._write(df, layout)
        is_initial_load = not existing_df.inputFiles()
        staged_df = self._read_folder(folder, existing_df.schema)
        self._accept(
            folder,
            *self._checks(
                staged_df, None if is_initial_load else existing_df, removes_rows=False
            ),
        )
        if is_initial_load:
            return self._switch_to(folder, layout)
        Layout(partitioning=layout.partitioning).arrange(staged_df).write.insertInto(
            self.full_name
        )
        self._discard(folder)
        return self

    def with_serial_key(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add the primary key column to ``df`` as a gapless sequence that continues from the table's maximum key."""
        (key,) = self.layout().primary_key
        (max_key,) = self.read().agg(F.max(key)).first()
        return with_position(df, order_by, key, start=(max_key or 0) + 1)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        *,
        added: DataFrame | None = None,
    ) -> "Table":
        """Rewrite the table by applying ``transform``, unless that would violate a key constraint on any table.

        If ``partitions`` is given, only those are read and written, and rows that ``transform`` returns for
        other partitions are ignored.

        If the transform only deletes rows and inserts others whose primary keys do not collide with retained rows,
        pass the inserted rows as ``added``. Retained rows already satisfy the primary key, so that check skips them.
        """
        layout = self.layout(for_writing=True)
        if not layout.partitioning:
            existing_df = self.read()
            folder = self._write(transform(existing_df).to(existing_df.schema), layout)
            self._accept(
                folder,
                *self._checks(
                    self._read_folder(folder, existing_df.schema), None, added=added
                ),
            )
            self._switch_to(folder, layout)
        elif partitions is None:
            self.replace_partitions(
                transform(self.read()), self.partitions(), added=added
            )
        elif partitions:
            df = transform(self.read_partitions(partitions))
            self.replace_partitions(
                df.filter(layout.partitioning.value().isin(*partitions)),
                partitions,
                added=added,
            )
        return self

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, *, added: DataFrame | None = None
    ) -> "Table":
        """Overwrite every partition present in ``df``, and drop any of ``partitions`` that receive no rows.

        For ``added``, see :meth:`rewrite`.
        """
        layout = self.layout(for_writing=True)
        existing_df = self.read(with_partition=True)
        schema = existing_df.drop(layout.partitioning.column).schema
        folder = self._write(df.to(schema), layout)
        replaced_partitions = set(map(str, partitions)) | self._partitions_in(
            folder.path
        )
        retained_df = existing_df.filter(
            ~col(layout.partitioning.column).isin(sorted(replaced_partitions))
        )
        staged_df = self._read_folder(folder, schema)
        self._accept(
            folder,
            *self._checks(staged_df, retained_df, same_partitions=False, added=added),
        )
        return self._switch_to(folder, layout, replaced_partitions)

    def cluster(self, columns: Sequence[str]) -> "Table":
        """Recluster the table by ``columns``, similar to adding an index. Later writes use the same clustering.

        The table's name, columns, partitions and keys are unchanged.
        """
        old_layout = self.layout(for_writing=True)
        layout = Layout(old_layout.primary_key, old_layout.partitioning, tuple(columns))
        return self._switch_to(self._write(self.read(), layout), layout).set_properties(
            layout.properties()
        )

    def upsert(self, df: DataFrame, version: Sequence[str], layout: Layout) -> "Table":
        """Upsert ``df``, keeping the existing or incoming row with the highest version for each primary key.

        Loads are idempotent and order-independent. The first load creates the table.
        """
        key = layout.primary_key
        if layout.partitioning and layout.partitioning.source not in key:
            raise ValueError("an upsert needs partitions that follow from the key")
        latest_df = get_latest_records(df, key, version)
        if not self.exists():
            return self._publish(self._write(latest_df, layout), latest_df, layout)
        with materialized(latest_df) as batch_df:
            return self.rewrite(
                lambda existing_df: upsert_rows(existing_df, batch_df, key, version),
                self.partitions_of(batch_df),
            )

    # Constraints

    def add_primary_key(self, key: Sequence[str]) -> "Table":
        """Add a primary key, or raise :class:`ConstraintViolation` and leave the table unchanged."""
        _enforce_constraints(self._primary_key_check(self.read(), key))
        return self.set_properties(Layout(key).properties())

    def add_foreign_key(self, columns: Sequence[str], parent: "Table") -> "Table":
        """Add a foreign key that references the parent's primary key, or raise :class:`ConstraintViolation`.

        Later writes to either table are rejected if they would leave orphaned rows.
        """
        if (
            len(parent_key := parent.layout().primary_key) != len(columns)
            or parent.schema != self.schema
        ):
            raise ValueError(
                f"{list(columns)} cannot refer to the key {list(parent_key)} of {parent.full_name}"
            )
        _enforce_constraints(
            _foreign_key_check(
                self.name, columns, self.read(), parent.read().select(*parent_key)
            )
        )
        parent.set_properties({_REFERENCED_BY + self.name: "true"})
        return self.set_properties(
            {_FOREIGN_KEY + ",".join(columns): f"{parent.name}.{','.join(parent_key)}"}
        )

    def set_properties(self, properties: Mapping[str, str]) -> "Table":
        """Add or update table properties."""
        return self._change_properties(
            f"SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def _change_properties(self, action: str) -> "Table":
        with _properties_lock:
            self.spark.sql(f"ALTER {self._kind()} {self.full_name} {action}")
        return self

    def _sibling(self, name: str) -> "Table":
        return Table(
            self.spark, self.schema, name, f"{self.folder.rpartition('/')[0]}/{name}"
        )

    def _foreign_keys(self) -> Iterator[tuple[list[str], str, list[str]]]:
        """Yield ``(columns, parent name, parent key)`` for each foreign key on this table."""
        for name, value in self.properties().items():
            if name.startswith(_FOREIGN_KEY):
                parent, _, parent_key = value.partition(".")
                yield name.removeprefix(_FOREIGN_KEY).split(
                    ","
                ), parent, parent_key.split(",")

    def _references(self) -> Iterator[tuple["Table", list[str], list[str]]]:
        """Yield ``(child table, child columns, referenced key)`` for each foreign key that references this table."""
        for name in self.properties():
            if (
                name.startswith(_REFERENCED_BY)
                and (child := self._sibling(name.removeprefix(_REFERENCED_BY))).exists()
            ):
                yield from (
                    (child, columns, key)
                    for columns, parent, key in child._foreign_keys()
                    if parent == self.name
                )

    def _primary_key_check(self, df: DataFrame, key: Sequence[str]) -> _ConstraintCheck:
        return _ConstraintCheck(
            True, f"the primary key of {self.name}", key_violations(df, key)
        )

    def _checks(
        self,
        staged_df: DataFrame,
        retained_df: DataFrame | None,
        *,
        removes_rows: bool = True,
        same_partitions: bool = True,
        added: DataFrame | None = None,
    ) -> Iterator[_ConstraintCheck]:
        """Yield the constraint checks for a write that leaves the table with ``staged_df`` plus ``retained_df``."""

        def get_final_keys(key: Sequence[str]) -> DataFrame:
            return (
                staged_df.select(*key)
                if retained_df is None
                else staged_df.select(*key).union(retained_df.select(*key))
            )

        layout = self.layout()
        if key := layout.primary_key:
            new_df = staged_df if added is None else added
            keys_df = new_df.select(*key)
            if retained_df is not None and (
                same_partitions or layout.partitioning.source not in key
            ):
                keys_df = keys_df.union(find_existing_keys(retained_df, new_df, key))
            yield self._primary_key_check(keys_df, key)
        for columns, parent, key in self._foreign_keys():
            parent_keys_df = (
                get_final_keys(key)
                if parent == self.name
                else self._sibling(parent).read().select(*key)
            )
            yield _foreign_key_check(self.name, columns, staged_df, parent_keys_df)
        for child, columns, key in self._references() if removes_rows else ():
            child_df = (
                get_final_keys(columns) if child.name == self.name else child.read()
            )
            yield _foreign_key_check(child.name, columns, child_df, get_final_keys(key))

    def _accept(self, folder: NewFolder, *checks: _ConstraintCheck) -> None:
        """Validate a staged version, deleting its folder if any constraint is violated."""
        try:
            _enforce_constraints(*checks)
        except ConstraintViolation:
            self._discard(folder)
            raise

    # Files and catalog entries

    def _new_version(self) -> NewFolder:
        self._written.append(folder := NewFolder(self.spark, self.folder, _VERSION))
        return folder

    def _discard(self, folder: NewFolder) -> None:
        folder.remove()
        self._written.remove(folder)

    def _read_folder(self, folder: NewFolder, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def _uses(self, version: str) -> bool:
        if not self.exists():
            return False
        path = f"{self.folder}/{version}"
        partitioning = self.layout().partitioning
        # A streaming file sink tracks its partitions in its own metadata log, not in the catalog.
        if not partitioning or exists(self.spark, f"{path}/_spark_metadata"):
            return version in self.location()
        candidates = self._partitions() & self._partitions_in(path)
        return any(
            version in self.location(_partition_clause(partitioning, value))
            for value in candidates
        )

    def _write(
        self, df: DataFrame, layout: Layout, dates_like: DataFrame | None = None
    ) -> NewFolder:
        folder = self._new_version()
        output_df = layout.arrange(df, dates_like)
        output_df.write.parquet(
            folder.path, partitionBy=layout.partitioning and layout.partitioning.column
        )
        return folder

    def _publish(self, folder: NewFolder, df: DataFrame, layout: Layout) -> "Table":
        """Create or replace the table's catalog entry.

        The successor table is registered before the old one is dropped, so an interruption loses no data.
        """
        if already_exists := self.exists():
            self._kind()
            self.spark.sql(f"DROP TABLE IF EXISTS {self._successor}")
        elif not layout.partitioning:
            self._register(self.full_name, df, layout, folder.path)
            return self
        self._register(self._successor, df, layout, folder.path)
        if already_exists:
            self._drop_entry()
        self._promote_successor()
        return self

    def _promote_successor(self) -> None:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._successor}").collect()
        )
        if Layout.from_properties(properties).partitioning:
            self.spark.catalog.recoverPartitions(self._successor)
        self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.full_name}")

    def _drop_entry(self) -> None:
        kind = self._kind()
        for child, columns, _ in self._references():
            child._change_properties(
                f"UNSET TBLPROPERTIES IF EXISTS ({sql_literal(_FOREIGN_KEY + ','.join(columns))})"
            )
        self.spark.sql(f"DROP {kind} {self.full_name}")

    def _switch_to(
        self,
        folder: NewFolder,
        layout: Layout,
        replaced_partitions: Collection[str] = (),
    ) -> "Table":
        """Point the table, or each partition found in ``folder``, to that version and drop other ``replaced_partitions``."""
        if not layout.partitioning:
            self._alter(f"SET LOCATION {sql_literal(folder.path)}")
            return self
        swap = {
            "version": folder.name,
            "emptied": sorted(
                set(replaced_partitions) - self._partitions_in(folder.path)
            ),
        }
        self._alter(
            f"SET TBLPROPERTIES ({_format_properties({_PENDING_SWAP: json.dumps(swap)})})"
        )
        self._swap_partitions(layout.partitioning, **swap)
        return self

    def _register(self, name: str, df: DataFrame, layout: Layout, path: str) -> None:
        clauses = []
        if partitioning := layout.partitioning:
            df = df.withColumn(partitioning.column, partitioning.value())
            clauses.append(f"PARTITIONED BY ({quoted(partitioning.column)})")
        if properties := layout.properties():
            clauses.append(f"TBLPROPERTIES ({_format_properties(properties)})")
        columns = df.schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {' '.join(clauses)} LOCATION {sql_literal(path)}"
        )

    def _kind(self) -> str:
        """Return ``TABLE`` or ``VIEW``.

        Managed tables are rejected: this library did not create them, and dropping one would delete its files.
        """
        table_type = self.spark.catalog.getTable(self.full_name).tableType
        if table_type == "MANAGED":
            raise PermissionError(
                f"{self.full_name} is a managed table, which this library did not create"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} {action}")

    def _partitions(self) -> set[str]:
        return {
            name.partition("=")[2]
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        }

    def _partitions_in(self, path: str) -> set[str]:
        return {
            name.partition("=")[2]
            for name in list_child_names(self.spark, path)
            if "=" in name
        }

    def _swap_partitions(
        self, partitioning: Partitioning, version: str, emptied: Sequence[str]
    ) -> None:
        """Point partitions to a staged version.

        The catalog updates one partition at a time, so this is idempotent to allow retries after an interruption.
        """
        path = f"{self.folder}/{version}"
        existing = self._partitions()
        for value in sorted(self._partitions_in(path)):
            partition = _partition_clause(partitioning, value)
            location = (
                f"LOCATION {sql_literal(f'{path}/{partitioning.column}={value}')}"
            )
            self._alter(
                f"{partition} SET {location}"
                if value in existing
                else f"ADD {partition} {location}"
            )
        for value in existing.intersection(emptied):
            self._alter(f"DROP {_partition_clause(partitioning, value)}")
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({sql_literal(_PENDING_SWAP)})")
