"""Tests for loading files on disk and line tables. All malformed input is synthetic."""

import logging
from unittest import mock

import pytest

from loadbay import employees
from loadbay.errors import RowCountMismatchError
from loadbay.operators.records import judge_strictly
from loadbay.plans import line_loads, uploads
from loadbay.plans.redrive import redrive_quarantine
from loadbay.sources.line_tables import read_line_table
from tests.support import (
    HEADER,
    LISTING_SCHEMA,
    SimulatedCrash,
    assert_rows,
    at,
    make_df,
    line_table,
    settings,
    simulate_crash_at,
    write_files,
)

ANN = (1, "Ann", 30, "Oslo", "Sales", 100)
ANN_LINE = "1,Ann,30,Oslo,Sales,100"
MALFORMED_LINES = [
    HEADER,
    ANN_LINE,
    "2,Bo,41,Rome,Legal,200see the note",
    "a note",
    "",
    "more notes",
]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def test_row_count_mismatch_leaves_both_tables_unchanged(spark, new_table):
    def validate_and_drop_first_line(lines, layout):
        return judge_strictly(lines, layout).filter("line_no > 1")

    tables = new_table(spark.range(1)), new_table(spark.range(1))
    with (
        mock.patch.object(line_loads, "judge_strictly", validate_and_drop_first_line),
        pytest.raises(RowCountMismatchError),
    ):
        line_loads.load_with_quarantine(
            line_table(spark, {1: [ANN_LINE, ANN_LINE, "?"]}), *tables
        )
    for table in tables:
        assert_rows(table.read(), [(0,)])


def test_line_numbers_are_sequential_across_file_splits(spark, inbox):
    files = {
        "large.txt": [f"line {n}" * (n % 3) for n in range(900)],
        "a.txt": ["x"],
        "b": ["x"],
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        lines_df = read_line_table(spark, write_files(inbox, files))
    expected = [
        (f"file:{inbox}/{name}", line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert_rows(lines_df, expected)


def test_json_lines_export_round_trips(spark, tmp_path):
    lines_df = line_table(spark, {1: [HEADER, ANN_LINE, 'x,"\\é\x1f",,,,']})
    line_loads.export_json_lines(lines_df, str(tmp_path / "json"))
    records_df = spark.read.schema(employees.SCHEMA).json(str(tmp_path / "json"))
    assert_rows(records_df, [ANN, (None, '"\\é\x1f"', None, "", "", None)])


def test_failed_file_writes_no_rows(spark, new_table):
    lines_df = line_table(spark, {1: MALFORMED_LINES, 2: ["a note", ANN_LINE]})
    target = new_table()
    report_df = line_loads.load_whole_files(
        lines_df, make_df(spark, [(3,)], "file_id bigint"), target
    )
    assert_rows(
        report_df.select("file_id", "status"),
        [(1, "failed"), (2, "loaded"), (3, "empty")],
    )
    assert_rows(target.read(), [(2, 2, *ANN)])


def test_header_applies_to_distant_lines_and_mismatches_are_quarantined(
    spark, new_table
):
    lines_df = line_table(
        spark, {1: [" Name ,ID", "Bo,2", ANN_LINE, HEADER, ANN_LINE]}, step=10**6
    )
    quarantine = new_table()
    loaded_df = line_loads.load_by_header(lines_df, new_table(), quarantine)
    assert_rows(
        loaded_df.select(*employees.COLUMNS), [(2, "Bo", None, None, None, None), ANN]
    )
    assert_rows(quarantine.read(), [(1, 3 * 10**6, ANN_LINE)])


def test_redrive_is_idempotent_after_crash_between_table_writes(spark, new_table):
    repairable_lines = [
        '1,Ann,30,Oslo,"Sales","1,00"',
        ANN_LINE + ",,",
        ANN_LINE.replace(",", ";"),
    ]
    unrepairable_lines = [HEADER, ANN_LINE + ",G4", "1;Ann;old;Oslo;Sales;100"]
    target, quarantine = new_table(), new_table()
    lines_df = line_table(
        spark, {1: [ANN_LINE, *repairable_lines, *unrepairable_lines]}
    )
    line_loads.load_with_quarantine(lines_df, target, quarantine)
    with simulate_crash_at(quarantine, "replace"), pytest.raises(SimulatedCrash):
        redrive_quarantine(quarantine, target)
    repairs_df = redrive_quarantine(quarantine, target).select("mend")
    assert_rows(repairs_df, zip(["quoted", "trailing", "semicolon"]))
    assert_rows(redrive_quarantine(quarantine, target), [])
    assert_rows(target.read().select(*employees.COLUMNS), [ANN] * 4)
    assert_rows(quarantine.read().select("line_text"), zip(unrepairable_lines))


def test_load_is_idempotent_after_crash_before_ledger_write(spark, new_table):
    listing_df = make_df(
        spark, [(n, "a.csv", None, at(days=n)) for n in (1, 2, 3)], LISTING_SCHEMA
    )
    lines_df = line_table(spark, {1: [ANN_LINE], 3: [ANN_LINE], 4: [ANN_LINE]})
    target, ledger = new_table(), new_table()
    with simulate_crash_at(ledger, "append"), pytest.raises(SimulatedCrash):
        uploads.load_new_uploads(
            listing_df.filter("file_id = 1"), lines_df, target, ledger, 1
        )
    added_counts = [
        uploads.load_new_uploads(listing_df, lines_df, target, ledger, run_no)
        for run_no in (2, 3)
    ]
    assert added_counts == [2, 0]
    assert_rows(target.read().select("file_id"), zip([1, 3]))
    assert_rows(ledger.read().select("file_id"), zip([1, 2, 3]))


def test_empty_reupload_clears_path_and_older_upload_is_ignored(spark, new_table):
    lines_df = line_table(spark, {1: [ANN_LINE], 2: [ANN_LINE], 4: [ANN_LINE]})
    target, ledger = new_table(), new_table()

    def load_uploads(*entries):
        rows = [(file_id, path, None, at(days=day)) for file_id, path, day in entries]
        uploads.load_latest_uploads(
            make_df(spark, rows, LISTING_SCHEMA), lines_df, target, ledger
        )

    load_uploads((1, "a.csv", 10), (2, "b.csv", 20))
    with simulate_crash_at(ledger, "append"), pytest.raises(SimulatedCrash):
        load_uploads((3, "a.csv", 30))
    load_uploads((3, "a.csv", 30), (4, "b.csv", 1))
    assert_rows(target.read().select("file_path", "file_id"), [("b.csv", 2)])
