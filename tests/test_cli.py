"""End-to-end tests for the CLI commands. All input files are synthetic."""

import pytest
from pyspark.sql.functions import length, struct, to_json

from loadbay import employees
from loadbay.cli import main, open_table
from loadbay.sources.jdbc import URL_SETTING, JdbcStore
from tests.support import HEADER, assert_rows, line_table, settings, write_files

LINES = [
    HEADER,
    "1,Ann,30,Oslo,Sales,100",
    "2,Bo,41,Rome,Legal,200 net",
    "3;Cy;52;Bern;IT;300",
]


@pytest.fixture
def inbox(tmp_path):
    return write_files(tmp_path / "inbox", {"staff.csv": LINES})


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def assert_ids(spark, table, expected_ids):
    assert_rows(open_table(spark, str(table)).read().select("id"), zip(expected_ids))


def length_as_id(line):
    return to_json(struct(length(line).alias("id")))


def test_each_load_command_applies_its_parsing_rules(
    spark, inbox, schema_file, tmp_path
):
    run("land-text", inbox, tmp_path / "raw", "--staging", tmp_path / "staging")
    assert open_table(spark, f"{tmp_path}/raw").read().count() == len(LINES)
    run("load-csv", inbox, tmp_path / "csv")
    assert_ids(spark, tmp_path / "csv", [1, 2, None])
    run("load-lenient", inbox, schema_file, tmp_path / "lenient")
    assert_ids(spark, tmp_path / "lenient", [1, 2])
    run("load-by-header", inbox, tmp_path / "named", tmp_path / "misfits")
    assert_ids(spark, tmp_path / "named", [1, 2])
    run("load-strict", inbox, tmp_path / "strict", "--delimiter", ";")
    assert main(["load-strict", inbox, f"{tmp_path}/strict"]) == 1
    assert_ids(spark, tmp_path / "strict", [3])


def test_custom_transform_is_loaded_by_name(spark, inbox, schema_file, tmp_path):
    transform = f"{__name__}:length_as_id"
    run(
        "load-lenient", inbox, schema_file, tmp_path / "table", "--transform", transform
    )
    assert_ids(spark, tmp_path / "table", map(len, LINES))


def test_redrive_recovers_quarantined_lines(spark, inbox, tmp_path):
    run("load-with-quarantine", inbox, tmp_path / "table", tmp_path / "quarantine")
    run("redrive", tmp_path / "quarantine", tmp_path / "table")
    assert_ids(spark, tmp_path / "table", [1, 3])
    quarantined_df = open_table(spark, f"{tmp_path}/quarantine").read()
    assert_rows(
        quarantined_df.select("line_no", "reason"), [(1, "header"), (3, "bad_salary")]
    )


def test_copies_rows_across_all_table_types(
    spark, inbox, schema_file, database, tmp_path
):
    connector = f"connector:orc?path={tmp_path}/orc"
    run("load-lenient", inbox, schema_file, "catalog:loaded_staff")
    run("copy", "catalog:loaded_staff", connector)
    run("refill", connector, tmp_path / "copy")
    run("sync-table", tmp_path / "copy", tmp_path / "store", "--order")
    with settings(spark, {URL_SETTING: database.url}):
        run("sync-database", tmp_path / "store", "staff", "--order")
    assert database.first_integer('SELECT SUM("salary") FROM staff') == 300


def test_plain_parquet_is_not_treated_as_empty_table(
    spark, inbox, schema_file, tmp_path
):
    spark.range(7, 8).to(employees.SCHEMA).write.parquet(f"{tmp_path}/plain")
    assert main(["load-lenient", inbox, schema_file, f"{tmp_path}/plain"]) == 1
    run("adopt", tmp_path / "plain", tmp_path / "table")
    run("load-lenient", inbox, schema_file, tmp_path / "table")
    assert_ids(spark, tmp_path / "table", [7, 1, 2])


def test_batch_and_streaming_replication(spark, inbox, schema_file, database, tmp_path):
    line_table(spark, {1: ["4,Di,25,Oslo,IT,400"]}).write.parquet(f"{tmp_path}/lines")
    store_args = (tmp_path / "home", tmp_path / "keyed", "--database-table", "staff")
    with settings(spark, {URL_SETTING: database.url}):
        run("replicate", inbox, schema_file, *store_args)
        run("replicate-stream", tmp_path / "lines", *store_args)
    assert_ids(spark, tmp_path / "keyed", [1, 2, 4])
    assert JdbcStore(database, "staff", employees.RELATIONAL_STORE).read().count() == 3


def test_maintenance_commands_on_published_warehouse_and_keyed_database(
    spark, schema_file, database, tmp_path, capsys
):
    daily_files = {
        "2024-02-29/staff.csv": LINES,
        "2024-03-01/staff.csv": ["1,Ann,30,Oslo,Sales,50"],
    }
    input_glob = write_files(tmp_path / "days", daily_files) + "/*"
    warehouse = f"view:all_staff={tmp_path}/staff"
    store = "database:keyed"
    with settings(spark, {URL_SETTING: database.url}):
        options = "--warehouse", warehouse, "--load-id", "2024-..-.."
        run("replicate", input_glob, schema_file, tmp_path / "home", store, *options)
        database.execute('UPDATE keyed SET "salary" = 7 WHERE "id" = 2')
        run("import-store-edits", store, warehouse, tmp_path / "review")
        column_options = "--columns", "salary", "--types", "id int, salary int"
        run("patch", warehouse, "database:pay", *column_options)
    assert database.first_integer('SELECT SUM("salary") FROM pay') == 57
    run("export", warehouse, tmp_path / "export")
    run("snapshot", warehouse, tmp_path / "report")

    open_table(spark, f"{tmp_path}/leavers").replace(spark.range(1, 2))
    run("erase", tmp_path / "leavers", warehouse)
    assert_rows(spark.sql("SELECT id FROM all_staff"), [(2,), (2,)])
    capsys.readouterr()
    run("unused", warehouse)
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_named_query_result_is_saved_and_shown(spark, staff_dir, tmp_path, capsys):
    run("query", "profile_columns", staff_dir, "--output", tmp_path / "profile")
    run("show", tmp_path / "profile")
    assert "distinct_count" in capsys.readouterr().out
