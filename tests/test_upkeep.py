"""Tests that exports, erasures and imports of manual edits tolerate failures and can be rerun."""

from pathlib import Path
from unittest import mock

import pytest

from loadbay import employees
from loadbay.errors import RowCountMismatchError
from loadbay.operators.lookup import HotKeys
from loadbay.plans import exports
from loadbay.plans.erasure import erase_ids
from loadbay.sources.schemas import parse_descriptor
from tests.support import (
    HEADER,
    NO_BROADCAST,
    WAREHOUSE_SCHEMA,
    SimulatedCrash,
    assert_rows,
    make_df,
    line_table,
    loaded,
    scans_of,
    settings,
    simulate_crash_at,
)


def test_export_writes_data_schema_and_manifest_and_survives_failed_rerun(
    spark, new_table, tmp_path
):
    source = new_table(
        make_df(
            spark, [loaded(None, 'a\n"b"', city="", department=None)], WAREHOUSE_SCHEMA
        )
    )
    target = f"{tmp_path}/out"
    expected_record = ',"a\n""b""",30,"",,100'
    exports.export_csv(source, employees.COLUMNS, target)
    export_dir = Path(exports.current_export(spark, target).uri.removeprefix("file:"))
    ((file_name, record_count),) = spark.read.csv(
        str(export_dir / "manifest"), header=True
    ).collect()
    assert ((export_dir / file_name).read_text(), record_count) == (
        f"{HEADER}\n{expected_record}\n",
        "1",
    )
    assert (
        parse_descriptor((export_dir / "schema.json").read_text()) == employees.SCHEMA
    )

    with mock.patch.object(exports, "_digest", side_effect="ab"), pytest.raises(
        RowCountMismatchError
    ):
        exports.export_csv(source, ["age"], target)
    assert_rows(
        exports.read_export(spark, target).select("record_text"), [(expected_record,)]
    )
    assert_rows(
        exports.export_csv(source, ["age"], target).select("record_text"), [("30",)]
    )


def test_interrupted_erasure_completes_on_rerun_and_purges_id_from_all_files(
    spark, new_table
):
    tables = {
        "lines": new_table(
            line_table(spark, {1: [" 7", "0x7,cut", "77,other", "a note"]})
        ),
        "warehouse": new_table(
            make_df(spark, map(loaded, (7, 7, 8, None)), WAREHOUSE_SCHEMA)
        ),
    }
    ids_df = make_df(spark, [(7,), (7,), (None,)], "id int")
    with simulate_crash_at(tables["warehouse"], "replace"), pytest.raises(
        SimulatedCrash
    ):
        erase_ids(ids_df, tables)
    assert_rows(
        erase_ids(ids_df, tables), [("lines", 0, 0, 2, 1), ("warehouse", 2, 1, 2, 1)]
    )
    assert_rows(
        erase_ids(ids_df, tables), [("lines", 0, 0, 2, 1), ("warehouse", 0, 0, 2, 1)]
    )
    all_files_df = spark.read.parquet(f"{tables['warehouse']}/data/*")
    assert_rows(all_files_df.select("id"), [(8,), (None,)])


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_erasure_scans_table_once_each_to_count_rewrite_and_verify(
    spark, new_table, joins
):
    table = new_table(spark.range(10_000).selectExpr("id % 50 AS id"))
    ids_df = make_df(spark, [(7,)], "id int")
    with settings(spark, joins), scans_of(table) as scans:
        erase_ids(ids_df, {"staff": table})
    assert len(scans) == 3
    assert table.read().count() == 9_800


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_erasure_handles_nulls_duplicates_and_empty_tables(spark, new_table, joins):
    # The malformed lines are synthetic test data.
    lines_df = line_table(spark, {1: [" 7", "0x7,cut", "77,other", "", None]})
    tables = {
        "landed.lines": new_table(lines_df),
        "warehouse": new_table(
            make_df(spark, map(loaded, (7, 7, 9, 8, 8, None, None)), WAREHOUSE_SCHEMA)
        ),
        "all listed": new_table(make_df(spark, [(9,)], "id int")),
        "none listed": new_table(make_df(spark, [(8,), (None,)], "id int")),
        "empty": new_table(make_df(spark, [], WAREHOUSE_SCHEMA)),
    }
    ids_df = make_df(spark, [(7,), (7,), (9,), (0,), (None,)], "id int")
    with settings(spark, joins):
        assert_rows(
            erase_ids(ids_df.limit(0), tables).select("erased_rows"), [(0,)] * 5
        )
        report_df = erase_ids(ids_df, tables)
    expected_counts = [
        (2, 1, 3, 1),
        (3, 2, 4, 1),
        (1, 1, 0, 0),
        (0, 0, 2, 1),
        (0, 0, 0, 0),
    ]
    assert_rows(
        report_df,
        [(name, *counts) for name, counts in zip(tables, expected_counts, strict=True)],
    )
    assert_rows(tables["warehouse"].read(), map(loaded, (8, 8, None, None)))
    assert tables["none listed"].version() == 1


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_erasure_fails_if_requested_id_remains_after_rewrite(spark, new_table, joins):
    table = new_table(spark.range(3))
    with settings(spark, joins), mock.patch.object(table, "replace"), pytest.raises(
        RowCountMismatchError
    ):
        erase_ids(spark.range(1), {"staff": table})


def test_erasure_salts_hot_keys_per_table(spark, new_table):
    skewed_dfs = {
        "large": spark.range(5_000).selectExpr("if(id % 5 = 0, NULL, id) AS id"),
        "small": spark.range(200).selectExpr("if(id % 2 = 0, 4, id) AS id"),
    }
    tables = {name: new_table(df) for name, df in skewed_dfs.items()}
    scatter_patch = mock.patch.object(
        HotKeys, "scatter", autospec=True, side_effect=HotKeys.scatter
    )
    with settings(spark, NO_BROADCAST), scatter_patch as scatter_spy:
        erase_ids(make_df(spark, [(1,)], "id int"), tables)
    actual_slices = [call.args[0].slices for call in scatter_spy.call_args_list]
    assert actual_slices == [HotKeys(df, "id").slices for df in skewed_dfs.values()]
