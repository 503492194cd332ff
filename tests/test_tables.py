"""Tests that writes are atomic for every table type."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from loadbay.errors import SchemaMismatchError, WriteConflictError
from loadbay.sources.external import CatalogTable, ConnectorTable
from loadbay.sources.published import PublishedTable
from loadbay.sources.tables import ParquetTable
from tests.support import (
    WAREHOUSE_SCHEMA,
    SimulatedCrash,
    assert_rows,
    at,
    with_task_failure,
    make_df,
    simulate_crash_at,
)

ID_NAME_SCHEMA = "id bigint, name string"
EXISTING_ROWS = [(1, "a"), (1, "a"), (None, None)]


@pytest.fixture(params=["folder", "catalog", "connector"])
def table(request, spark, tmp_path):
    if request.param == "catalog":
        yield CatalogTable(spark, "spark_catalog.default.staff")
        spark.sql("DROP TABLE IF EXISTS staff")
    elif request.param == "connector":
        yield ConnectorTable(spark, "orc", {"path": str(tmp_path / "staff")})
    else:
        yield ParquetTable(spark, str(tmp_path / "staff"))


def refuse():
    raise SimulatedCrash


def test_append_creates_table_and_preserves_duplicates(spark, table):
    assert not table.exists()
    assert [
        table.append(make_df(spark, EXISTING_ROWS, ID_NAME_SCHEMA)) for _ in range(2)
    ] == [3, 3]
    assert_rows(table.read(), EXISTING_ROWS * 2)


def test_replace_accepts_rows_read_from_same_table(spark, table):
    table.replace(make_df(spark, EXISTING_ROWS, ID_NAME_SCHEMA))
    table.replace(table.read().select("name").distinct())
    assert_rows(table.read(), [("a",), (None,)])


def test_task_and_audit_failures_preserve_existing_rows(spark, table):
    table.replace(make_df(spark, EXISTING_ROWS, ID_NAME_SCHEMA))
    new_df = make_df(spark, [(2, "b")], ID_NAME_SCHEMA)
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(with_task_failure(new_df))
        with pytest.raises(SimulatedCrash):
            write(new_df, audit=refuse)
    assert_rows(table.read(), EXISTING_ROWS)


def test_append_overwrites_part_with_same_name(spark, new_table):
    table = new_table()
    for part, id in (("monday", 1), ("tuesday", 2), ("monday", 3)):
        table.append(make_df(spark, [(id, part)], ID_NAME_SCHEMA), part=part)
    assert_rows(table.read(), [(3, "monday"), (2, "tuesday")])
    assert len(table.superseded_folders()) == 1


def test_existing_rows_remain_readable_after_schema_evolution(spark, new_table):
    table = new_table(make_df(spark, [(1, "a")], ID_NAME_SCHEMA))
    evolved_df = make_df(spark, [(4, "x7")], "grade bigint, id string")
    with pytest.raises(SchemaMismatchError):
        table.append(evolved_df)
    table.append(evolved_df, widen=True)
    assert_rows(table.read(), [("1", "a", None), ("x7", None, 4)])


def test_reader_keeps_snapshot_after_replace(spark, new_table):
    table = new_table(make_df(spark, EXISTING_ROWS, ID_NAME_SCHEMA))
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert_rows(snapshot_df, EXISTING_ROWS)


def test_concurrent_append_raises_write_conflict_on_later_commit(spark, new_table):
    table = new_table()
    with pytest.raises(WriteConflictError):
        table.append(spark.range(1), audit=lambda: table.append(spark.range(7, 8)))
    assert_rows(table.read(), [(7,)])


def test_failed_write_cleans_up_only_its_own_staging_files(spark, new_table, tmp_path):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    (staging_dir / "unrelated.txt").touch()
    with pytest.raises(SimulatedCrash):
        new_table().replace(spark.range(3), audit=refuse, staging=str(staging_dir))
    assert [path.name for path in Path(staging_dir).iterdir()] == ["unrelated.txt"]


def test_published_table_stays_consistent_in_sql_after_failed_writes(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "staff, all"), "published_staff")
    table.clear(make_df(spark, [], ID_NAME_SCHEMA).schema)
    assert_rows(spark.sql("FROM published_staff"), [])
    for row in EXISTING_ROWS:
        table.append(make_df(spark, [row], ID_NAME_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(with_task_failure(spark.range(5)))
    with simulate_crash_at(spark, "sql"), pytest.raises(SimulatedCrash):
        table.replace(spark.range(5))
    assert_rows(spark.newSession().sql("FROM published_staff"), EXISTING_ROWS)
    assert_rows(table.read(), EXISTING_ROWS)
    table.append(make_df(spark, [("x7", 4)], "id string, grade bigint"), widen=True)
    assert_rows(spark.sql("FROM published_staff"), table.read().collect())


def get_table_size_bytes(table):
    return sum(file.stat().st_size for file in Path(str(table)[5:]).rglob("*.parquet"))
