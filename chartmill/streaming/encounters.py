"""Streaming jobs for encounters and the encounter change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    when,
)

from chartmill.jobs import job
from chartmill.model import ENCOUNTERS_SCHEMA, FEED_SCHEMA
from chartmill.operators.joins import join_parent
from chartmill.plans.feed import unusable_messages, get_latest_changes
from chartmill.plans.wide import BY_YEAR, filter_dated_rows, build_wide_rows
from chartmill.sources.landing import read_table, table_path
from chartmill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamCheckpoint,
    RunningTotals,
    run,
)
from chartmill.warehouse import BufferedTable, Layout, WorkSchema

LATE_AFTER_HOURS = 1
_FILE_SINK_READ_ONLY_REASON = (
    "a stream keeps its own list of the files, so other writes would be lost"
)


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    removes duplicates before the shuffle. The state tracks the timestamps of the first and last batch
    containing each row, and the row is new if they are equal.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged.filter("_new").drop("_new")


@job
def stream_yearly_partition_load(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Denormalize incoming encounters into the yearly partitions of ``wide_stream``.

    Encounters with no admit date or no matching patient are quarantined in ``wide_stream_set_aside``.
    Spark's file sink commits each batch exactly once.
    """
    work = work or WorkSchema.temporary(spark)
    target = work.table("wide_stream")
    quarantine = work.table("wide_stream_set_aside")
    stream = pace.read(spark, data_dir, "encounters", ENCOUNTERS_SCHEMA)
    patients = spark.read.parquet(table_path(data_dir, "patients"))
    snapshot = spark.read.schema(ENCOUNTERS_SCHEMA).parquet(
        table_path(data_dir, "encounters")
    )

    wide_rows = build_wide_rows(patients, filter_dated_rows(stream), keys_like=snapshot)
    patient_keys = patients.select("patient_id", lit(True).alias("listed"))
    reason = when(col("listed").isNull(), "unpaired").when(
        col("admit_date").isNull(), "undated"
    )
    joined = join_parent(
        stream,
        patient_keys,
        ["patient_id"],
        "left",
        spread_by=["encounter_id"],
        keys_like=snapshot,
    )
    rejected_rows = joined.select(*stream.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
    layout = Layout(partitioning=BY_YEAR)

    def init_tables() -> None:
        quarantine.drop().create(rejected_rows.schema).seal(_FILE_SINK_READ_ONLY_REASON)
        target.drop().create(wide_rows.schema, layout).seal(_FILE_SINK_READ_ONLY_REASON)

    checkpoint_dir = StreamCheckpoint([target, quarantine], init_tables).folder
    writers = {
        "wide": layout.arrange(wide_rows)
        .writeStream.partitionBy(BY_YEAR.column)
        .option("path", target.location()),
        "set_aside": rejected_rows.writeStream.option("path", quarantine.location()),
    }
    run(
        spark,
        {name: writer.format("parquet") for name, writer in writers.items()},
        checkpoint_dir,
        pace,
    )
    for table in (target, quarantine):
        spark.catalog.refreshTable(table.full_name)
    return target.read(with_partition=True)


@job
def stream_feed_merge(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Merge the change feed into the encounters table.

    The streaming state holds the latest message per key, including deletes. Each merge therefore uses the latest
    change across all batches, so a stale message cannot overwrite a row or restore a deleted one. A batch
    writes only its own rows; the view ``encounters_merged`` exposes them before they are compacted into the table.
    """
    work = work or WorkSchema.temporary(spark)
    encounters = BufferedTable(work, "encounters")
    quarantine = work.table("unusable_stream_messages")
    feed = pace.read(spark, data_dir, "encounter_feed", FEED_SCHEMA)
    invalid_messages = unusable_messages(feed)

    def init_tables() -> None:
        quarantine.drop().create(invalid_messages.schema).seal(
            _FILE_SINK_READ_ONLY_REASON
        )
        source = read_table(spark, data_dir, "encounters")
        encounters.reset(source, Layout.in_key_ranges(source, "encounter_id"))

    checkpoint = StreamCheckpoint(
        [encounters.base, encounters.changes, quarantine], init_tables
    )
    merge_batch = checkpoint.saving(lambda changes, _: encounters.put(changes))
    writers = {
        "merge": get_latest_changes(feed)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch),
        "set_aside": invalid_messages.writeStream.format("parquet").option(
            "path", quarantine.location()
        ),
    }
    run(spark, writers, checkpoint.folder, pace)
    spark.catalog.refreshTable(quarantine.full_name)
    return encounters.read()


@job
def stream_feed_daily_counts(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain running counts of feed messages per day and operation, deduplicating redelivered messages.

    ``n_late`` counts messages that arrived more than an hour after the change. Late messages are never dropped.
    """
    work = work or WorkSchema.temporary(spark)
    key = ["change_date", "op"]
    metrics = ["n_messages", "n_late", "n_null_key"]
    totals = RunningTotals(
        work.table("feed_daily_counts"), key, dict.fromkeys(metrics, F.sum)
    )
    messages = pace.read(spark, data_dir, "encounter_feed", FEED_SCHEMA).select(
        "message_id",
        col("changed_at").cast("date").alias("change_date"),
        "op",
        (
            col("arrived_at")
            > col("changed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        ).alias("late"),
        col("encounter_id").isNull().alias("null_key"),
    )

    def count_messages(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(count("*"), count_if("late"), count_if("null_key"))
            .toDF(*key, *metrics)
        )

    checkpoint = StreamCheckpoint(
        [totals.table], lambda: totals.reset(count_messages(messages))
    )
    write_batch = checkpoint.saving(
        lambda batch, batch_id: totals.put(count_messages(batch), batch_id)
    )
    writer = deduplicate_stream(messages, messages.columns).writeStream.outputMode(
        "update"
    )
    run(spark, {"counts": writer.foreachBatch(write_batch)}, checkpoint.folder, pace)
    compacted = totals.settle()
    checkpoint.save()
    return compacted
