"""Streaming jobs produce the same tables regardless of input order, batching, restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chartmill import Table, WorkSchema
from chartmill.streaming import deliveries, deliveries_sql, encounters, encounters_sql
from chartmill.streaming.runner import TriggerConfig, RunningTotals
from tests.odd_tables import FHIR_FILES, EDGE_CASE_TABLES
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    as_multiset,
    make_df,
    run_sql,
    write_tables,
)

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)
# Limit the FHIR input to documents and files with no text, where DuckDB and the Spark jobs agree.
TABLES = {
    **EDGE_CASE_TABLES,
    "fhir_files": [*FHIR_FILES[:16], *FHIR_FILES[25:37], *FHIR_FILES[-5:]],
}


@pytest.mark.parametrize(
    "job, source, sql, side_table, n_set_aside",
    [
        (
            encounters.stream_yearly_partition_load,
            "encounters",
            encounters_sql.STREAMED_ROWS_BY_YEAR,
            "wide_stream_set_aside",
            8,
        ),
        (
            encounters.stream_feed_merge,
            "encounter_feed",
            encounters_sql.CURRENT_ENCOUNTERS,
            "unusable_stream_messages",
            4,
        ),
        (
            encounters.stream_feed_daily_counts,
            "encounter_feed",
            encounters_sql.DAILY_MESSAGE_COUNTS,
            None,
            0,
        ),
        (
            deliveries.stream_surveillance_upsert,
            "surveillance_lines",
            deliveries_sql.CURRENT_SURVEILLANCE_RECORDS,
            "surveillance_quarantine",
            16,
        ),
        (
            deliveries.stream_fhir_identifiers,
            "fhir_files",
            deliveries_sql.IDENTIFIER_INDEX,
            "identifier_index_set_aside",
            5,
        ),
    ],
    ids=["wide", "merge", "counts", "surveillance", "identifiers"],
)
def test_shuffled_input_matches_sql_after_restart_crash_and_catalog_loss(
    spark, work, tmp_path, monkeypatch, job, source, sql, side_table, n_set_aside
):
    batch_dir = tmp_path / "whole"
    stream_dir = tmp_path / "arriving"
    for directory in (batch_dir, stream_dir / f"{source}.parquet"):
        directory.mkdir(parents=True)
    _, expected = run_sql(write_tables(batch_dir, TABLES), sql)
    write_tables(
        stream_dir, {name: rows for name, rows in TABLES.items() if name != source}
    )
    shuffled_rows = random.Random(5).sample(TABLES[source], len(TABLES[source]))

    def write_part(part):
        pq.write_table(
            make_arrow_table(SCHEMAS[source], shuffled_rows[part::3]),
            stream_dir / f"{source}.parquet" / f"{part}.parquet",
        )

    def run_stream():
        return job(
            spark,
            str(stream_dir),
            WorkSchema(spark, work.name, work.folder),
            pace=ONE_FILE_AT_A_TIME,
        )

    write_part(0)
    run_stream()
    write_part(1)
    write_part(2)
    (stream_dir / f"{source}.parquet" / "0.parquet").write_bytes(
        b"damaged on purpose: a resumed stream must not read it"
    )

    if job is not encounters.stream_yearly_partition_load:
        original_replace_partitions = Table.replace_partitions

        def write_then_crash(*args):
            original_replace_partitions(*args)
            raise InterruptedError("crashed before the batch was committed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed before"
        ):
            patch.setattr(Table, "replace_partitions", write_then_crash)
            run_stream()

    spark.sql(f"DROP SCHEMA {work.name} CASCADE")
    assert as_multiset(run_stream()) == as_multiset(expected)
    assert side_table is None or work.table(side_table).read().count() == n_set_aside
    assert not spark.streams.active


def test_file_sink_table_survives_vacuum_and_rejects_other_writes(sample, work):
    n_rows = sample.run(encounters.stream_yearly_partition_load, work).count()
    work.table("wide_stream").vacuum()
    with pytest.raises(PermissionError, match="a stream"):
        work.table("wide_stream").rewrite(lambda df: df, ["2014"])
    assert work.table("wide_stream").read().count() == n_rows > 0


def test_running_totals_compact_earlier_batches_and_tolerate_replays(spark, work):
    totals = RunningTotals(work.table("totals"), ["key"], {"n": F.sum}, fold_every=2)
    subtotals_df = make_df(spark, "key string, n bigint", [("a", 1), (None, 10)])
    totals.reset(subtotals_df)
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals.put(subtotals_df, batch_id)
    assert totals.table.partitions() == {"-3", "3"}
    assert as_multiset(totals.settle()) == as_multiset([("a", 4), (None, 40)])


def test_batch_replayed_after_compaction_is_counted_once(spark, work, tmp_path):
    feed = TABLES["encounter_feed"]
    source_dir = tmp_path / "encounter_feed.parquet"
    source_dir.mkdir()

    def write_parts_and_run_stream(*parts):
        for part in parts:
            pq.write_table(
                make_arrow_table(SCHEMAS["encounter_feed"], feed[part::3]),
                source_dir / f"{part}.parquet",
            )
        return encounters.stream_feed_daily_counts(
            spark, str(tmp_path), work, pace=ONE_FILE_AT_A_TIME
        )

    write_parts_and_run_stream(0, 1)
    # Delete the last batch's commit log entry to simulate the stream stopping just before the commit.
    for commit_file in tmp_path.glob(
        "*/feed_daily_counts/_stream-*/counts/commits/*1*"
    ):
        commit_file.unlink()
    assert sum(
        row.n_messages for row in write_parts_and_run_stream(2).collect()
    ) == len({message[0] for message in feed})


def test_interval_trigger_processes_new_files_until_stopped(spark, work, tmp_path):
    source_dir = tmp_path / "fhir_files.parquet"
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            deliveries.stream_fhir_identifiers,
            spark,
            tmp_path,
            work,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            pq.write_table(
                make_arrow_table(SCHEMAS["fhir_files"], FHIR_FILES[:1]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(source_dir / "late.parquet")
            while not any(progress.numInputRows for progress in query.recentProgress):
                query.processAllAvailable()
        finally:
            query.stop()
    assert [row[:3] for row in future.result().collect()] == [
        ("urn:example:mrn", "000000002", 1)
    ]
