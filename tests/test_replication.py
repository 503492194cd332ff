"""Test that replication keeps all four tables consistent across crashes, retries and reruns."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from loadbay import employees
from loadbay.errors import SetupError
from loadbay.plans.erasure import erase_ids
from loadbay.plans.replication import Journal, Replication, Target, replicate
from loadbay.sources.external import CatalogTable
from loadbay.sources.jdbc import JdbcStore
from loadbay.sources.stores import TableStore
from loadbay.sources.tables import ParquetTable
from tests.support import (
    HEADER,
    KEYED_STORE_SCHEMA,
    WAREHOUSE_SCHEMA,
    SimulatedCrash,
    assert_rows,
    make_df,
    loaded,
    get_query_plan,
    collect_rows,
    scans_of,
    simulate_crash_at,
    write_files,
)

# The malformed lines are synthetic.
FILES = {
    "staff_10.csv": [
        HEADER,
        "1,later,30,c,d,100 a month",
        "n/a,no id,30,c,d,100",
        "a note",
    ],
    "staff_9.csv": ["1,sooner,30,c,d,100", f"2,rich,30,c,d,{2**40}"],
}
FAR_FUTURE = 40_000


@pytest.fixture
def job(spark, new_table, database, schema_file, tmp_path):
    existing_df = make_df(
        spark,
        [(*loaded(id, "stored")[:6], f"B{id}") for id in (1, 7)],
        KEYED_STORE_SCHEMA,
    )
    stores = {
        "keyed": TableStore(new_table(existing_df), employees.KEYED_STORE),
        "relational": JdbcStore(database, "staff", employees.RELATIONAL_STORE),
    }
    return Replication(
        file_pattern=write_files(tmp_path / "inbox", FILES),
        schema_file=schema_file,
        warehouse=new_table(
            make_df(spark, [loaded(2, "known", load=FAR_FUTURE)], WAREHOUSE_SCHEMA)
        ),
        copy=new_table(spark.range(3)),
        targets=[Target(name, store, new_table()) for name, store in stores.items()],
    )


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))


def assert_replicated(job, runs=1):
    keyed_df, relational_df = (target.store.read() for target in job.targets)
    assert job.warehouse.read().count() == 1 + 4 * runs
    assert_rows(job.copy.read(), collect_rows(job.warehouse.read()))
    expected_keyed_rows = [(1, "later", "B1"), (2, "rich", None), (7, "stored", "B7")]
    assert_rows(keyed_df.select("id", "name", "badge"), expected_keyed_rows)
    assert_rows(relational_df.select("id", "name"), [(1, "later"), (2, "known")])


def test_rerun_appends_to_warehouse_but_leaves_stores_unchanged(job, journal):
    report = replicate(job, journal)
    assert list(report) == ["append", "clone", "copy", "sync_keyed", "sync_relational"]
    assert report["sync_keyed"] == {"rows_read": 5, "refused": 1, "rows_sent": 2}
    assert report["sync_relational"] == {"rows_read": 5, "refused": 2, "rows_sent": 2}
    assert_replicated(job)
    replicate(job, journal)
    assert_replicated(job, runs=2)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_run_recovers_from_crash_before_each_journal_write(
    spark, job, journal, in_catalog
):
    if in_catalog:
        warehouse = CatalogTable(spark, "replicated")
        warehouse.replace(job.warehouse.read())
        job = replace(
            job, warehouse=warehouse, copy=CatalogTable(spark, "replicated_copy")
        )
    original_record = journal.record
    crashed_entries = set()

    def crash_once_per_entry(run_id, entry, metrics):
        if entry not in crashed_entries:
            crashed_entries.add(entry)
            raise SimulatedCrash
        original_record(run_id, entry, metrics)

    with mock.patch.object(journal, "record", crash_once_per_entry):
        while "sync_relational" not in crashed_entries:
            with pytest.raises(SimulatedCrash):
                replicate(job, journal, "2024/03/01", retries=0)
        replicate(job, journal, "2024/03/01", retries=0)
    assert_replicated(job)


def test_resumed_run_still_appends_after_later_run_completes(job, journal):
    with simulate_crash_at(job.warehouse, "append"), pytest.raises(SimulatedCrash):
        replicate(job, journal, "monday", retries=0)
    for run_id in ("tuesday", "monday"):
        replicate(job, journal, run_id)
    assert_replicated(job, runs=2)


def test_failed_task_is_retried_once_and_restart_skips_completed_tasks(job, journal):
    with (
        simulate_crash_at(job.targets[1].store, "upsert") as mock_upsert,
        mock.patch("loadbay.plans.replication.sleep") as mock_sleep,
        pytest.raises(SimulatedCrash),
    ):
        replicate(job, journal, "nightly")
    assert mock_upsert.call_count == 2
    mock_sleep.assert_called_once_with(120)

    versions = job.warehouse.version(), job.copy.version()
    replicate(job, journal, "nightly")
    assert (job.warehouse.version(), job.copy.version()) == versions
    assert_replicated(job)


def test_later_dated_file_takes_precedence_across_months(job, journal, tmp_path):
    files = {
        "staff_2024-02-29.csv": ["1,a,30,c,d,900"],
        "staff_2024-03-01.csv": ["1,a,30,c,d,200"],
    }
    replicate(
        replace(job, file_pattern=write_files(tmp_path / "dated", files)), journal
    )
    for target in job.targets:
        assert_rows(target.store.read().filter("id = 1").select("salary"), [(200,)])


@pytest.mark.parametrize(
    "other, fault", [("staff.csv", "no load id"), ("b_07.csv", "share")]
)
def test_rejects_missing_and_duplicate_load_ids(job, journal, tmp_path, other, fault):
    file_pattern = write_files(
        tmp_path / "unclear", dict.fromkeys(["a_7.csv", other], ["1,a,30,c,d,1"])
    )
    with pytest.raises(SetupError, match=fault):
        replicate(replace(job, file_pattern=file_pattern), journal, retries=0)
    assert job.warehouse.read().count() == 1


def test_resumed_run_repopulates_copy_truncated_by_another_run(job, journal):
    with (
        simulate_crash_at(job.targets[0].store, "upsert"),
        pytest.raises(SimulatedCrash),
    ):
        replicate(job, journal, "first", retries=0)
    with simulate_crash_at(job.copy, "append"), pytest.raises(SimulatedCrash):
        replicate(job, journal, "second", retries=0)
    replicate(job, journal, "first")
    assert_replicated(job, runs=2)


def test_copy_is_scanned_twice_and_aggregated_once_for_both_stores(job, journal):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        if any(
            path.count(str(job.copy).removeprefix("file:"))
            for path in writer._df.inputFiles()
        ):
            plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        replicate(job, journal)
    assert sorted(plan.count("hashpartitioning") for plan in plans) == [0, 1]


def interrupt_before_recording(task, job, journal):
    original_record = journal.record

    def crash_on_task(run_id, entry, metrics):
        if entry == task:
            raise SimulatedCrash
        original_record(run_id, entry, metrics)

    with (
        mock.patch.object(journal, "record", crash_on_task),
        pytest.raises(SimulatedCrash),
    ):
        replicate(job, journal, "nightly", retries=0)


def test_restart_counts_written_rows_without_table_scan(job, journal):
    for task, table in ("append", job.warehouse), ("copy", job.copy):
        interrupt_before_recording(task, job, journal)
        with scans_of(table) as scans:
            interrupt_before_recording(task, job, journal)
        assert not scans
    report = replicate(job, journal, "nightly")
    assert (report["append"], report["copy"]) == (
        {"rows_written": 4},
        {"rows_written": 5},
    )
    assert_replicated(job)


def test_restart_detects_written_rows_after_warehouse_compaction(job, journal):
    interrupt_before_recording("append", job, journal)
    job.warehouse.replace(job.warehouse.read())
    assert replicate(job, journal, "nightly")["append"] == {"rows_written": 4}
    assert_replicated(job)


def test_restart_between_store_syncs_reuses_staged_upserts(
    spark, job, journal, new_table
):
    staging_dir = str(new_table())
    crashed_job, restarted_job = (
        replace(job, saved_winners=ParquetTable(spark, staging_dir)) for _ in range(2)
    )
    interrupt_before_recording("sync_keyed", crashed_job, journal)
    with scans_of(job.copy) as scans:
        report = replicate(restarted_job, journal, "nightly", retries=0)
    assert len(scans) == 1
    assert report["sync_relational"] == {"rows_read": 5, "refused": 2, "rows_sent": 2}
    rejected_rows = [("no id", "id_null"), ("rich", "salary_range")]
    assert_rows(
        job.targets[1].quarantine.read().select("name", "reason"), rejected_rows
    )
    assert_replicated(job)
    assert restarted_job.saved_winners.read().isEmpty()


def test_staged_upserts_do_not_restore_id_erased_from_copy(
    spark, job, journal, new_table
):
    job = replace(job, saved_winners=new_table())
    interrupt_before_recording("sync_keyed", job, journal)
    erase_ids(spark.range(1, 2), {"warehouse": job.warehouse, "copy": job.copy})
    replicate(job, journal, "nightly", retries=0)
    assert_rows(job.targets[1].store.read().select("id", "name"), [(2, "known")])
    assert not job.saved_winners.parts() and not job.saved_winners.superseded_folders()


def test_staged_upserts_are_recomputed_when_store_constraints_change(
    job, journal, new_table
):
    job = replace(job, saved_winners=new_table())
    interrupt_before_recording("sync_keyed", job, journal)
    relaxed_target = replace(
        job.targets[1], store=TableStore(new_table(), employees.KEYED_STORE)
    )
    replicate(
        replace(job, targets=[job.targets[0], relaxed_target]),
        journal,
        "nightly",
        retries=0,
    )
    assert_rows(
        relaxed_target.store.read().select("id", "name"), [(1, "later"), (2, "rich")]
    )


@pytest.mark.parametrize(
    "rows, served",
    [([], []), ([loaded(None)], []), ([loaded(3, None), loaded(3, None)], [(3, None)])],
)
def test_staged_upserts_handle_empty_input_nulls_and_duplicates(
    spark, job, journal, new_table, tmp_path, rows, served
):
    job = replace(
        job,
        file_pattern=write_files(tmp_path / "quiet", {"staff_1.csv": [HEADER]}),
        warehouse=new_table(make_df(spark, rows, WAREHOUSE_SCHEMA)),
        saved_winners=new_table(),
    )
    interrupt_before_recording("sync_keyed", job, journal)
    replicate(job, journal, "nightly", retries=0)
    assert_rows(job.targets[1].store.read().select("id", "name"), served)
