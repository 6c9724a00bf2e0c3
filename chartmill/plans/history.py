"""Encounter history (SCD Type 2): every version of each encounter, with its validity period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartmill.jobs import job
from chartmill.model import ENCOUNTER_COLUMNS
from chartmill.operators.changes import replace_rows
from chartmill.operators.frames import split_by_date
from chartmill.operators.history import with_validity
from chartmill.operators.joins import broadcast_if_small, lookup_join
from chartmill.plans.feed import KEY, unusable_messages, get_valid_changes
from chartmill.scratch import intermediates
from chartmill.sources.landing import read_tables
from chartmill.warehouse import Layout, Table, WorkSchema

_EVENT_ORDER = ["valid_from", "message_id"]


def initialize_history(table: Table, encounters: DataFrame) -> Table:
    """Overwrite the table with an initial history of one open-ended version per encounter."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    event_columns = {
        "valid_from": null_timestamp,
        "message_id": lit(None).cast("bigint"),
        "deleted": lit(False),
    }
    validity_columns = {
        "event_no": lit(1).cast("bigint"),
        "version_no": lit(1),
        "valid_to": null_timestamp,
    }
    range_layout = Layout.in_key_ranges(encounters, "encounter_id")
    key = (*KEY, "event_no")
    layout = Layout(
        key, range_layout.partitioning, key if range_layout.cluster_by else ()
    )
    return table.replace(
        encounters.select(*ENCOUNTER_COLUMNS).withColumns(
            event_columns | validity_columns
        ),
        layout,
    )


def merge_into_history(table: Table, feed: DataFrame) -> Table:
    """Merge valid feed messages, including late arrivals, into the history. Replayed messages have no effect.

    Deletes are stored as tombstones without a version, so late-arriving messages still get the correct ``valid_to``.
    Only the keys in the feed are renumbered and revalidated, and only their key ranges are rewritten.
    """
    with intermediates(table.spark) as store:
        changes = store(
            get_valid_changes(feed).withColumnRenamed("changed_at", "valid_from")
        )
        changed_keys = store(changes.select(*KEY).distinct())
        affected_partitions = table.partitions_of(changed_keys)
        history = (
            table.read()
            if affected_partitions is None
            else table.read_partitions(affected_partitions)
        )
        existing = lookup_join(
            history, changed_keys, KEY, "left_semi", spread_by=["event_no"]
        ).select(*changes.columns)
        events = existing.union(changes).dropDuplicates([*KEY, "message_id"])
        versioned = store(
            with_validity(events, "encounter_id", _EVENT_ORDER, "deleted")
        )

        def apply_changes(stored: DataFrame) -> DataFrame:
            return replace_rows(
                stored, broadcast_if_small(changed_keys), versioned, KEY
            )

        return table.rewrite(apply_changes, affected_partitions, added=versioned)


@job
def encounter_version_history(
    spark: SparkSession,
    data_dir: str,
    work: WorkSchema | None = None,
    *,
    cutoffs: Sequence[date] = (date(2016, 1, 16),),
) -> DataFrame:
    """Build ``encounter_history`` from the encounters and the change feed, in batches split by arrival date.

    Every insert or update opens a version, which the key's next event closes. The initial version from the encounter
    table has a null ``message_id`` and ``valid_from``. Invalid messages are reported in ``unusable_messages``.
    """
    work = work or WorkSchema.temporary(spark)
    encounters, feed = read_tables(
        spark, data_dir, ["encounters", "encounter_feed"]
    ).values()
    table = initialize_history(work.table("encounter_history"), encounters)
    work.report("unusable_messages", unusable_messages(feed).distinct())
    for batch in split_by_date(feed, "arrived_at", cutoffs):
        merge_into_history(table, batch)
    key, *attribute_columns = ENCOUNTER_COLUMNS
    versions = table.read().filter(~col("deleted"))
    return versions.select(
        key, "version_no", "message_id", "valid_from", "valid_to", *attribute_columns
    )
