"""Apply the encounter change data capture (CDC) feed to stored tables.

Each message inserts (I), updates (U) or deletes (D) one encounter. Messages may arrive late or be
duplicated, so for each encounter the one with the highest ``(changed_at, message_id)`` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chartmill.jobs import job
from chartmill.model import ENCOUNTER_COLUMNS
from chartmill.operators.changes import (
    find_differing_rows,
    preview_merge,
    replace_rows,
    update_rows,
)
from chartmill.operators.frames import get_latest_records
from chartmill.operators.keys import classify_inserts, validate_batches
from chartmill.plans.wide import (
    BY_YEAR,
    filter_dated_rows,
    store_by_year,
    build_wide_rows,
)
from chartmill.scratch import materialize
from chartmill.session import run_concurrently
from chartmill.sources.landing import read_table, read_tables
from chartmill.warehouse import Layout, Table, WorkSchema

KEY = ["encounter_id"]
MESSAGE_ORDER = ["changed_at", "message_id"]
UPDATED_COLUMNS = ("discharge_date", "temperature", "pulse", "weight")


def _rejection_reason() -> Column:
    return when(~col("op").isin("I", "U", "D"), "unknown_op").when(
        col("encounter_id").isNull(), "null_key"
    )


def unusable_messages(feed: DataFrame) -> DataFrame:
    """Return the feed rows with an unknown operation or a null key, with all columns plus a rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows with the ``MESSAGE_ORDER`` columns, the encounter columns and a ``deleted`` flag."""
    is_deleted = (col("op") == "D").alias("deleted")
    return feed.filter(_rejection_reason().isNull()).select(
        *MESSAGE_ORDER, *ENCOUNTER_COLUMNS, is_deleted
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid change for each encounter, with the encounter columns and a ``deleted`` flag."""
    return get_latest_records(get_valid_changes(feed), KEY, MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("deleted")).select(*ENCOUNTER_COLUMNS)


def _get_distinct_inserts(feed: DataFrame) -> DataFrame:
    return feed.filter(col("op") == "I").dropDuplicates(["message_id"])


def store_encounters(work: WorkSchema, data_dir: str) -> Table:
    """Overwrite ``encounters``, range-partitioned by primary key so that changes rewrite only affected partitions."""
    encounters = read_table(work.spark, data_dir, "encounters")
    return work.table("encounters").replace(
        encounters, Layout.in_key_ranges(encounters, "encounter_id")
    )


def merge_changes(encounters: Table, changes: DataFrame) -> Table:
    """Merge the output of :func:`get_latest_changes` into a stored encounter table. The merge is idempotent."""
    affected_partitions = encounters.partitions_of(changes)
    return encounters.rewrite(
        lambda df: replace_rows(df, changes, _get_upsert_rows(changes), KEY),
        affected_partitions,
    )


def refresh_wide_partitions(
    table: Table, patients: DataFrame, changes: DataFrame
) -> Table:
    """Merge the output of :func:`get_latest_changes` into the wide table, rewriting only changed yearly partitions."""
    upserts = materialize(
        filter_dated_rows(build_wide_rows(patients, _get_upsert_rows(changes)))
    )

    def find_changed_years(source_df: DataFrame, target_df: DataFrame) -> set[str]:
        return BY_YEAR.values_in(
            find_differing_rows(source_df, target_df.join(changes, KEY, "left_semi"))
        )

    # The key and admission date show which years gain or lose an encounter. Only other years need a full comparison.
    years = find_changed_years(upserts.select(*KEY, "admit_date"), table.read())
    if remaining := BY_YEAR.values_in(upserts) - years:
        years |= find_changed_years(
            upserts.filter(BY_YEAR.value().isin(*remaining)),
            table.read_partitions(remaining),
        )
    return table.rewrite(lambda df: replace_rows(df, changes, upserts, KEY), years)


@job
def append_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether an atomic insert of each feed batch would succeed.

    Each batch is validated independently against the existing encounters, and nothing is written. A batch fails on
    a null key, a key that already exists, or a duplicate key within the batch.
    """
    encounters, feed = read_tables(
        spark, data_dir, ["encounters", "encounter_feed"]
    ).values()
    return validate_batches(_get_distinct_inserts(feed), encounters, KEY, "batch_id")


@job
def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, reporting which columns would change for each key in the feed.

    The outcome is ``added``, ``changed`` or ``unchanged`` for upserts, and ``removed`` or ``absent`` for deletes.
    """
    encounters, feed = read_tables(
        spark, data_dir, ["encounters", "encounter_feed"]
    ).values()
    return preview_merge(encounters, get_latest_changes(feed), KEY, "deleted")


@job
def keyed_append_with_quarantine(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Append the feed's inserts, quarantine primary key violations, and return the outcome of each insert.

    If several inserts share a new key, the earliest message is appended. Rejected messages are written in full to
    ``encounters_quarantine``, so one invalid row does not block a batch.
    """
    work = work or WorkSchema.temporary(spark)
    encounters = store_encounters(work, data_dir)
    inserts = _get_distinct_inserts(read_table(spark, data_dir, "encounter_feed"))
    classified_df = materialize(
        classify_inserts(inserts, encounters.read(), KEY, "message_id")
    )
    is_accepted = col("outcome") == "appended"
    work.report("encounters_quarantine", classified_df.filter(~is_accepted))
    encounters.insert(classified_df.filter(is_accepted).select(*ENCOUNTER_COLUMNS))
    return classified_df.select("message_id", "encounter_id", "outcome")


@job
def update_encounters_from_feed(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    columns: Sequence[str] = UPDATED_COLUMNS,
) -> DataFrame:
    """Apply the feed's updates to selected columns of the stored encounters, flagging updated rows as ``matched``.

    All values, including nulls, come from the latest update for each key. No rows are inserted or deleted.
    """
    encounters = store_encounters(work or WorkSchema.temporary(spark), data_dir)
    messages = read_table(spark, data_dir, "encounter_feed").filter(col("op") == "U")
    updates = materialize(get_latest_changes(messages).select(*KEY, *columns))
    encounters.rewrite(
        lambda df: update_rows(df, updates, KEY), encounters.partitions_of(updates)
    )
    update_keys = updates.select(*KEY, lit(True).alias("matched"))
    return encounters.read().join(update_keys, KEY, "left").fillna({"matched": False})


@job
def encounter_feed_merge(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write the encounter table and merge the feed's inserts, updates and deletes into it.

    If the latest change for a key is an insert or update, the full row is upserted. Messages with a null
    key or an unknown operation are written to ``unusable_messages``.
    """
    work = work or WorkSchema.temporary(spark)
    feed = read_table(spark, data_dir, "encounter_feed")
    encounters, changes, _ = run_concurrently(
        spark,
        [
            lambda: store_encounters(work, data_dir),
            lambda: materialize(get_latest_changes(feed)),
            lambda: work.report(
                "unusable_messages", unusable_messages(feed).distinct()
            ),
        ],
    )
    return merge_changes(encounters, changes).read()


@job
def yearly_partition_refresh(
    spark: SparkSession, data_dir: str, work: WorkSchema | None = None
) -> DataFrame:
    """Write the wide table partitioned by year and refresh it incrementally from the feed.

    The result matches a full rebuild from the merged encounters, but unchanged partitions are not rewritten.
    """
    table = store_by_year(work or WorkSchema.temporary(spark), data_dir)
    patients, feed = read_tables(
        spark, data_dir, ["patients", "encounter_feed"]
    ).values()
    return refresh_wide_partitions(
        table, patients, materialize(get_latest_changes(feed))
    ).read(with_partition=True)
