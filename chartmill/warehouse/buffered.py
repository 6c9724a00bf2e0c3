"""A keyed merge-on-read table that buffers small changes to avoid a rewrite for each one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartmill.operators.frames import quoted
from chartmill.warehouse.layout import Layout, Partitioning
from chartmill.warehouse.schema import WorkSchema

COMPACTION_RATIO = 0.1


class BufferedTable:
    """A base table ``<name>``, its pending changes ``<name>_changes``, and a view ``<name>_merged`` combining them.

    Each batch writes only its own rows. Changes are compacted into the base table once they exceed ``compaction_ratio``
    of its row count, so the amortized write cost scales with the number of changes rather than the table size.
    """

    def __init__(
        self, work: WorkSchema, name: str, compaction_ratio: float = COMPACTION_RATIO
    ):
        self.base = work.table(name)
        self.changes = work.table(f"{name}_changes")
        self._view = work.table(f"{name}_merged").full_name
        self._fold_share = compaction_ratio

    def reset(self, df: DataFrame, layout: Layout) -> "BufferedTable":
        """Overwrite the base table and clear pending changes. Any partitioning must derive from the primary key."""
        if (
            not layout.primary_key
            or layout.partitioning
            and layout.partitioning.source not in layout.primary_key
        ):
            raise ValueError(
                "buffered changes need a primary key, and partitions that follow from it"
            )
        schema = df.withColumns(
            {"deleted": lit(False), "change_no": lit(0).cast("bigint")}
        ).schema
        self.changes.drop().create(
            schema, Layout(partitioning=Partitioning("batch", "change_no", "{}"))
        )
        self.base.replace(df, layout)
        return self

    def read(self) -> DataFrame:
        """Return the base table with pending changes applied."""
        self.changes.layout()
        self.base.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} AS {self._merged(self.base.full_name)}"
        )
        return self.base.spark.table(self._view)

    def put(self, changes: DataFrame) -> "BufferedTable":
        """Apply upserts and deletes idempotently. Expects one row per key, with the table's columns and ``deleted``."""
        for table in (self.base, self.changes):
            table.vacuum()
        change_no = max(map(int, self.changes.partitions()), default=0) + 1
        self.changes.replace_partitions(
            changes.withColumn("change_no", lit(change_no)), []
        )
        if self.changes.read().count() > self._fold_share * self.base.read().count():
            self.fold()
        return self

    def fold(self) -> "BufferedTable":
        """Compact pending changes into the base table. If interrupted, the changes are safely reapplied."""
        pending = self.changes.read()
        spark = self.base.spark
        affected_partitions = self.base.partitions_of(pending)
        self.base.rewrite(
            lambda base_df: spark.sql(self._merged("{stored}"), stored=base_df),
            affected_partitions,
        )
        self.changes.replace_partitions(pending.limit(0), self.changes.partitions())
        return self

    def _merged(self, base_table: str) -> str:
        key = ", ".join(map(quoted, self.base.layout().primary_key))
        columns = ", ".join(map(quoted, self.base.read().columns))
        changes = self.changes.full_name
        return f"""
            SELECT {columns} FROM {base_table} LEFT ANTI JOIN {changes} USING ({key})
            UNION ALL
            SELECT {columns} FROM {changes}
            LEFT SEMI JOIN (SELECT {key}, max(change_no) AS change_no FROM {changes} GROUP BY {key})
            USING ({key}, change_no)
            WHERE NOT deleted
        """
