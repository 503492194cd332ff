"""Test that streaming matches batch results despite out-of-order micro-batches and a crash."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct

from loadbay import employees
from loadbay.plans.replication import read_serving_stores
from loadbay.queries import sql_parts as sql
from loadbay.queries import streams
from loadbay.queries.sandbox import Sandbox
from loadbay.sources.dataset import Dataset
from loadbay.sources.tables import ParquetTable
from loadbay.streaming import loads, monitors, syncs
from loadbay.streaming.batches import Schedule, await_all
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    scans_of,
    fetch_sql_rows,
    write_dataset,
)

NUM_BATCHES = 3


@pytest.fixture
def box(spark, odd_dir):
    return Sandbox(spark, odd_dir)


@pytest.fixture
def run_roughly(spark, odd_dir, tmp_path):
    """Stream a table in shuffled micro-batches, crashing the first right after the given call."""

    def run(table_name, start_stream, crash_after, verify=lambda source_sql: None):
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        source_dir = tmp_path / f"{table_name}.parquet"
        indices = random.Random(3).sample(range(len(rows)), len(rows))
        source_dir.mkdir()

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    rows.take(indices[batch_id::NUM_BATCHES]),
                    Path(source_dir, f"{batch_id}.parquet"),
                )
            stream_df = Dataset(spark, tmp_path).stream(table_name, files_per_batch=1)
            await_all(start_stream(stream_df, Schedule(str(tmp_path / "checkpoint"))))
            verify(f"read_parquet('{source_dir}/*.parquet')")

        original_method = getattr(*crash_after)

        def call_then_crash(*args, **kwargs):
            original_method(*args, **kwargs)
            raise SimulatedCrash

        with mock.patch.object(*crash_after, call_then_crash), pytest.raises(
            StreamingQueryException
        ):
            process_batches(0)
        process_batches()
        process_batches(1)
        process_batches(2)

    return run


def test_each_line_is_ingested_exactly_once(box, run_roughly):
    target = box.new_table("notes")
    run_roughly(
        "note_files",
        lambda df, schedule: loads.land_text(df, target, schedule),
        (target, "append"),
    )
    assert_matches_sql(
        target.read().drop("loaded_at"), box.folder, f"FROM {sql.NOTE_LINES}"
    )
    timestamp_counts_df = (
        target.read()
        .groupBy("note_id")
        .agg(count_distinct("loaded_at").alias("stamps"))
    )
    assert_rows(timestamp_counts_df.select("stamps").distinct(), [(1,)])


def test_staff_notes_are_fully_ingested(spark, staff_dir):
    ingested_df = streams.stream_land_text(spark, staff_dir).dropna().drop("loaded_at")
    assert_matches_sql(ingested_df, staff_dir, f"FROM {sql.NOTE_LINES}")


def test_each_line_is_loaded_or_quarantined_exactly_once(box, run_roughly):
    target = box.new_table("employees")
    quarantine = box.new_table("quarantine")

    def start_stream(lines_df, schedule):
        return loads.load_with_quarantine(lines_df, target, quarantine, schedule)

    run_roughly("roster_lines", start_stream, (target, "append"))
    assert_matches_sql(target.read(), box.folder, f"FROM {sql.RECORDS}")
    rejected_sql = f"FROM roster_lines WHERE NOT ({sql.IS_RECORD} OR {sql.IS_HEADER})"
    assert_matches_sql(quarantine.read(), box.folder, rejected_sql)


def test_deduplicates_across_restarts(box, run_roughly):
    target = box.new_table("deliveries")

    def start_stream(df, schedule):
        return loads.deduplicate_stream(
            df, [*employees.COLUMNS, "exported_at"], target, schedule
        )

    run_roughly("warehouse_employees", start_stream, (target, "append"))
    assert_matches_sql(target.read(), box.folder, streams.DELIVERIES_SQL)


def test_late_arriving_row_does_not_overwrite_newer_row(box, run_roughly):
    store = box.keyed_store()
    target = box.target("keyed", store)

    def start_stream(df, schedule):
        return syncs.upsert_latest(df, [target], schedule)

    def assert_store_up_to_date(source_sql):
        expected_sql = streams.FRESHEST_KEYED_STORE_SQL.replace(
            "warehouse_employees", source_sql
        )
        assert_matches_sql(
            ParquetTable(box.spark, str(store)).read(), box.folder, expected_sql
        )

    run_roughly(
        "warehouse_employees", start_stream, (store, "upsert"), assert_store_up_to_date
    )
    assert_matches_sql(store.read(), box.folder, streams.FRESHEST_KEYED_STORE_SQL)
    null_id_sql = f"SELECT *, 'id_null' AS reason FROM {sql.WAREHOUSE} WHERE id IS NULL"
    assert_matches_sql(target.quarantine.read(), box.folder, null_id_sql)


@pytest.mark.parametrize(
    "second_store", [Sandbox.relational_store, Sandbox.database_store]
)
def test_recovers_from_crash_between_store_upserts(box, run_roughly, second_store):
    warehouse = box.new_table("employees")
    keyed_store = box.keyed_store()
    relational_store = second_store(box)
    targets = [
        box.target("keyed", keyed_store),
        box.target("relational", relational_store),
    ]

    def start_stream(lines_df, schedule):
        return syncs.replicate(lines_df, warehouse, targets, schedule)

    def assert_stores_up_to_date(source_sql):
        expected_sql = streams.STORES_FROM_LINES_SQL.replace("roster_lines", source_sql)
        assert_matches_sql(read_serving_stores(targets), box.folder, expected_sql)

    run_roughly(
        "roster_lines", start_stream, (keyed_store, "upsert"), assert_stores_up_to_date
    )
    assert_matches_sql(
        read_serving_stores(targets), box.folder, streams.STORES_FROM_LINES_SQL
    )
    assert_matches_sql(warehouse.read(), box.folder, f"FROM {sql.RECORDS}")
    rejected_rows = fetch_sql_rows(
        box.folder, f"FROM {sql.RECORDS} WHERE NOT {sql.RELATIONAL_ROW_IS_VALID}"
    )
    assert_rows(targets[1].quarantine.read().drop("reason"), rejected_rows)


# The malformed lines are synthetic.
@pytest.mark.parametrize(
    "texts, refused_ids",
    [
        (["1,a,30,c,d,1", "1,a,30,c,d,1", "2,,,,,"], []),
        (
            ["1,a,30,c,d,1", ",b,,,,", ",b,,,,", f"2,a,30,c,d,{2**40}", None],
            [None, None, 2],
        ),
        ([",b,,,,"], [None]),
        (["a note", "", None], []),
    ],
    ids=["none refused", "some refused", "all refused", "no records"],
)
def test_quarantine_writes_scan_only_rejected_rows(spark, tmp_path, texts, refused_ids):
    lines = [(1, line_no, text) for line_no, text in enumerate(texts)]
    sandbox = Sandbox(spark, write_dataset(tmp_path, {"roster_lines": lines}))
    warehouse = sandbox.new_table("employees")
    schedule = Schedule(str(tmp_path / "checkpoint"))
    keyed_target = sandbox.target("keyed", sandbox.keyed_store())
    relational_target = sandbox.target("relational", sandbox.relational_store())
    targets = [keyed_target, relational_target]
    with scans_of(warehouse) as scans:
        await_all(
            syncs.replicate(
                sandbox.stream("roster_lines"), warehouse, targets, schedule
            )
        )

    rows_read = sum(pq.read_table(path).num_rows for files in scans for path in files)
    assert rows_read == len(targets) * len(refused_ids)
    assert_matches_sql(warehouse.read(), sandbox.folder, f"FROM {sql.RECORDS}")
    assert_matches_sql(
        read_serving_stores(targets), sandbox.folder, streams.STORES_FROM_LINES_SQL
    )
    assert_rows(
        keyed_target.quarantine.read().select("id"), [(None,)] * refused_ids.count(None)
    )
    assert_rows(relational_target.quarantine.read().select("id"), zip(refused_ids))


def test_ingest_health_does_not_double_count_lines(box, run_roughly):
    health_table = box.new_table("health")

    def start_stream(lines_df, schedule):
        return monitors.ingest_health(
            lines_df, box.read("roster_files"), health_table, schedule
        )

    run_roughly("roster_lines", start_stream, (health_table, "replace"))
    assert_matches_sql(health_table.read(), box.folder, streams.INGEST_HEALTH_SQL)


def test_late_arriving_uploads_are_merged_into_bursts(box, run_roughly):
    bursts_table = box.new_table("bursts")

    def start_stream(uploads_df, schedule):
        return monitors.upload_bursts(uploads_df, bursts_table, schedule)

    run_roughly("roster_files", start_stream, (bursts_table, "replace"))
    assert_matches_sql(bursts_table.read(), box.folder, streams.UPLOAD_BURSTS_SQL)
