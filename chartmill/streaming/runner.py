"""Shared streaming utilities: the file source, trigger configuration, checkpoints and idempotent sinks."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from chartmill.filesystem import exists, generate_unique_name
from chartmill.session import scoped_settings
from chartmill.sources.landing import table_path
from chartmill.warehouse import Journal, Layout, Partitioning, Table

# Late messages are never dropped, so state never expires. RocksDB keeps it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_ID = "stream_id"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and an optional trigger ``interval``. Without one, the stream stops once caught up."""

    bytes_per_batch: int = 256 * 1024**3
    files_per_batch: int | None = None
    interval: str | None = None

    def read(
        self, spark: SparkSession, data_dir: str, name: str, schema: str
    ) -> DataFrame:
        """Read an input table as a stream."""
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {"maxBytesPerTrigger": self.bytes_per_batch}
        # A plain path must be a folder, so use a glob to also support single-file tables.
        path_glob = re.sub(r"(.)\Z", r"[\1]", table_path(data_dir, name))
        return spark.readStream.schema(schema).options(**rate_limit).parquet(path_glob)


AVAILABLE_NOW = TriggerConfig()


class StreamCheckpoint:
    """A streaming checkpoint tied to its target tables, since it is only valid together with them.

    A journal in the first table's folder records the stream ID and, after each batch, the tables' file locations.
    A new session with an empty catalog re-registers the tables from the journal and resumes. If the tables were
    replaced or their files are missing, ``init_tables`` must create them, and the streams restart from the beginning.
    """

    def __init__(self, tables: Sequence[Table], init_tables: Callable[[], object]):
        primary_table = tables[0]
        self._tables = tables
        self._journal = Journal(primary_table.spark, f"{primary_table.folder}/_streams")
        if not primary_table.exists():
            self._restore()
        if not (primary_table.exists() and _STREAM_ID in primary_table.properties()):
            init_tables()
            primary_table.set_properties({_STREAM_ID: generate_unique_name()})
            self.save()
        self.folder = (
            f"{primary_table.folder}/_stream-{primary_table.properties()[_STREAM_ID]}"
        )

    def _restore(self) -> None:
        definitions = self._journal.last() or {}
        folders = [
            table["location"]
            for table in definitions.values()
            if table["partitions"] is None
        ]
        folders += [
            path
            for table in definitions.values()
            for path in (table["partitions"] or {}).values()
        ]
        all_folders_exist = all(
            exists(self._tables[0].spark, folder) for folder in folders
        )
        if all_folders_exist and set(definitions) == {
            table.full_name for table in self._tables
        }:
            for table in reversed(self._tables):
                table.restore(definitions[table.full_name])

    def save(self) -> None:
        """Write the current table definitions to the journal."""
        self._journal.add(
            {table.full_name: table.definition() for table in self._tables}
        )

    def saving(
        self, write_batch: Callable[[DataFrame, int], object]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap a ``foreachBatch`` function to save the table definitions before Spark commits the batch."""

        def write_and_save(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id)
            self.save()

        return write_and_save


def run(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    folder: str,
    pace: TriggerConfig,
) -> None:
    """Run the streaming queries concurrently until all terminate or one fails."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    queries = []
    try:
        with scoped_settings(spark, _STATE_SETTINGS):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{folder}/{name}"
                    )
                )
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


class BatchLog:
    """An idempotent sink with one partition per micro-batch, so a replayed batch overwrites its earlier output."""

    def __init__(self, table: Table):
        self.table = table

    def reset(self, template_df: DataFrame) -> None:
        """Recreate the table empty, with the schema of ``template_df`` plus ``batch_no``."""
        schema = template_df.withColumn("batch_no", lit(0).cast("bigint")).schema
        self.table.drop().create(
            schema, Layout(partitioning=Partitioning("batch", "batch_no", "{}"))
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting its partition."""
        self.table.replace_partitions(
            df.withColumn("batch_no", lit(batch_id)), [batch_id]
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch_no")


class RunningTotals(BatchLog):
    """Per-key aggregates, updated incrementally by each micro-batch.

    A batch writes only its own partial aggregates. Once ``fold_every`` partitions accumulate, they are
    compacted into one, which amortizes the cost of rewriting all totals. The totals of the first ``n``
    batches are stored as batch ``-n``, which records the batches they include.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        agg_funcs: Mapping[str, Callable[[str], Column]],
        fold_every: int = 32,
    ):
        super().__init__(table)
        self._key = key
        self._combine = agg_funcs
        self._fold_every = fold_every

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partial aggregates, one row per key."""
        batch_ids = self._batches()
        if batch_id < -min(batch_ids, default=0):
            # Already in the compacted totals, but Spark only commits a replayed batch's state if its rows are consumed.
            df.write.save(format="noop", mode="append")
            return
        super().put(df, batch_id)
        if len(batch_ids) >= self._fold_every:
            self.settle()

    def settle(self) -> DataFrame:
        """Compact the table to one row per key and return the result."""
        if len(batch_ids := self._batches()) > 1:
            self.table.vacuum()
            agg_exprs = (
                agg_func(name).alias(name) for name, agg_func in self._combine.items()
            )
            totals = self.read().groupBy(*self._key).agg(*agg_exprs)
            self.table.replace_partitions(
                totals.withColumn("batch_no", lit(-1 - max(batch_ids))), batch_ids
            )
        return self.read()

    def _batches(self) -> list[int]:
        return list(map(int, self.table.partitions()))
