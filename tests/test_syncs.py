"""Tests that sync behavior is consistent across store types."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from loadbay import employees
from loadbay.errors import SetupError
from loadbay.sources.jdbc import Database, JdbcStore, MySqlDialect
from loadbay.sources.stores import TableStore
from tests.support import (
    WAREHOUSE_SCHEMA,
    assert_rows,
    at,
    make_df,
    loaded,
    settings,
)

STORE_SPEC = employees.RELATIONAL_STORE

CONSTRAINT_VIOLATIONS = {
    "id_null": loaded(None),
    "id_range": loaded(2**31),
    "salary_range": loaded(1, salary=-(2**31) - 1, load=9),
    "name_length": loaded(1, name="x" * 101, load=9),
}


@pytest.fixture(params=["table", "tiny_buckets", "database"])
def store(request, new_table):
    if request.param == "database":
        return JdbcStore(request.getfixturevalue("database"), "staff", STORE_SPEC)
    return TableStore(new_table(), STORE_SPEC, 1000 if request.param == "table" else 1)


def served(rows):
    return [row[:6] for row in rows]


def test_jdbc_store_writes_only_changed_rows(spark, database):
    store = JdbcStore(database, "staff", STORE_SPEC)

    def sync_and_count_writes(*names):
        df = make_df(
            spark, [loaded(id, name) for id, name in enumerate(names)], WAREHOUSE_SCHEMA
        )
        return store.apply(df.select(*STORE_SPEC.columns)).rows_written

    assert sync_and_count_writes("a", "a", "a", None, None) == 5
    assert sync_and_count_writes("a", "a", "a", None, None) == 0
    assert sync_and_count_writes("a ", "A", None, "", None) == 4


def test_upsert_deduplicates_rows_staged_by_task_retry(spark, database):
    store = JdbcStore(database, "staff", STORE_SPEC)
    for name in ("inserted", "updated"):
        rows = [loaded(1, name), loaded(2, None)]
        assert (
            store.upsert(
                make_df(spark, rows * 2, WAREHOUSE_SCHEMA).select(*STORE_SPEC.columns)
            )
            == 2
        )
        assert_rows(store.read(), served(rows))


def test_mysql_upsert_uses_on_duplicate_key_update(spark):
    columns = list(StructType.fromDDL("id int, name string"))
    assert MySqlDialect().upsert("staff", "staging", columns, ["id"]) == [
        "INSERT INTO staff (`id`, `name`) SELECT s.`id`, s.`name` FROM staging s "
        "ON DUPLICATE KEY UPDATE staff.`name` = s.`name`"
    ]


def test_connection_details_are_read_from_settings_and_omitted_from_repr(spark):
    # The URL and password are dummy values.
    jdbc_conf = {
        "spark.loadbay.jdbc.url": "jdbc:mysql://db.invalid",
        "spark.loadbay.jdbc.password": "pw",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_settings(spark)
    assert database.options == {"password": "pw"} and isinstance(
        database.dialect, MySqlDialect
    )
    assert repr(database) == "Database()"
    with pytest.raises(SetupError):
        Database.from_settings(spark)
    with pytest.raises(SetupError):
        JdbcStore(database, "staff; DROP TABLE staff", STORE_SPEC)
