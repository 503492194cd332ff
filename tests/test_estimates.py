"""Tests that estimates and checksums match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from loadbay import employees
from loadbay.audits.estimates import (
    find_frequent_values,
    compute_key_ranges,
    estimate_salary_quantiles,
    sync_impact,
)
from loadbay.audits.stores import compute_range_checksums
from loadbay.queries import estimates, stores
from loadbay.queries import sql_parts as sql
from tests.support import (
    WAREHOUSE_SCHEMA,
    assert_rows,
    make_df,
    loaded,
    collect_rows,
    fetch_sql_rows,
)


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_non_null_ids(data_dir, table):
    return {
        id
        for (id,) in fetch_sql_rows(
            data_dir, f"SELECT id FROM {table} WHERE id IS NOT NULL"
        )
    }


def test_daily_and_cumulative_distinct_ids(spark, any_dir):
    ids_by_day = grouped(
        fetch_sql_rows(any_dir, f"SELECT loaded_at::DATE, id FROM {sql.WAREHOUSE}")
    )
    result = sorted(collect_rows(estimates.approx_distinct_ids(spark, any_dir)))
    seen = set()
    assert [row[0] for row in result] == sorted(ids_by_day)
    for day, row_count, daily_distinct, cumulative_distinct in result:
        ids = set(ids_by_day[day]) - {None}
        seen |= ids
        assert row_count == len(ids_by_day[day])
        assert (daily_distinct, cumulative_distinct) == pytest.approx(
            (len(ids), len(seen)), rel=0.03, abs=1
        )


def test_salary_percentiles_are_observed_values_within_rank_error(spark, any_dir):
    query = "SELECT department, salary FROM warehouse_employees WHERE salary NOTNULL ORDER BY salary"
    salaries_by_department = grouped(fetch_sql_rows(any_dir, query))
    result = collect_rows(estimates.approx_salary_quantiles(spark, any_dir))
    assert Counter(row[0] for row in result) == dict.fromkeys(salaries_by_department, 5)
    for department, pct, salary, count in result:
        salaries = salaries_by_department[department]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(salaries, salary) + 1
        max_rank = bisect_right(salaries, salary)
        assert count == len(salaries) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_finds_all_frequent_values_and_excludes_rare_values(spark, any_dir):
    result = collect_rows(estimates.approx_frequent_values(spark, any_dir))
    for name in employees.COLUMNS:
        query = (
            f"SELECT {name}::VARCHAR FROM warehouse_employees WHERE {name} IS NOT NULL"
        )
        exact = Counter(value for (value,) in fetch_sql_rows(any_dir, query))
        estimated = {value: count for column, value, count in result if column == name}
        threshold = exact.total() / 100
        assert {value for value, count in exact.items() if count >= threshold} <= set(
            estimated
        )
        for value, count in estimated.items():
            assert abs(count - exact[value]) <= threshold / 2 <= exact[value]


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    df = spark.range(0, 400_000, numPartitions=20).selectExpr(
        "CAST(CASE WHEN id < 4000 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS STRING) AS name",
        "'all' AS department",
        "id AS salary",
    )
    frequencies = {
        value: count for _, value, count in collect_rows(find_frequent_values(df))
    }
    assert frequencies == pytest.approx(
        {"-1": 4000, "-2": 132_000, "all": 400_000}, abs=1000
    )
    percentiles = {
        pct: salary for _, pct, salary, _ in collect_rows(estimate_salary_quantiles(df))
    }
    assert percentiles == pytest.approx(
        {pct: 4000 * pct for pct in (1, 25, 50, 75, 99)}, abs=1000
    )


def assert_even_ranges(ranges_df, ids):
    ranges, start = sorted(collect_rows(ranges_df)), 0
    assert [row[0] for row in ranges] == list(range(1, min(32, len(ids)) + 1))
    for _, low, high, count in ranges:
        assert (low, high) == (ids[start], ids[start + count - 1])
        assert abs(count - len(ids) / 32) <= len(ids) / 320 + 1
        start += count
    assert start == len(ids)


def test_key_ranges_cover_every_id_evenly(spark, any_dir):
    ids = sorted(get_non_null_ids(any_dir, "warehouse_employees"))
    assert_even_ranges(estimates.approx_key_ranges(spark, any_dir), ids)


@pytest.mark.parametrize("size", [1, 31, 33, 300_000])
def test_key_ranges_of_unevenly_spaced_ids(spark, size):
    cubed_ids_df = spark.range(size).select(expr("id * id * id AS id"))
    assert_even_ranges(compute_key_ranges(cubed_ids_df), [n**3 for n in range(size)])


def test_sync_impact(spark, any_dir):
    incoming = get_non_null_ids(any_dir, sql.RECORDS)
    result = {
        row[0]: row[1:]
        for row in collect_rows(estimates.estimate_sync_impact(spark, any_dir))
    }
    assert set(result) == {"keyed", "relational"}
    for store, (stored_count, *estimated) in result.items():
        stored = get_non_null_ids(any_dir, f"{store}_store")
        exact = [len(incoming - stored), len(incoming & stored), len(stored - incoming)]
        assert stored_count == len(stored)
        assert estimated == pytest.approx(exact, abs=0.02 * sum(exact))


def test_sync_impact_when_ids_exceed_sketch_capacity(spark):
    impact_df = sync_impact(
        spark.range(500_000), {"store": spark.range(400_000, 700_000)}
    )
    assert collect_rows(impact_df)[0][1:] == pytest.approx(
        (300_000, 400_000, 100_000, 200_000), abs=14_000
    )


def test_range_checksums_match_exactly_when_store_rows_match(spark, any_dir):
    def group_rows_by_range(store):
        rows = fetch_sql_rows(any_dir, f"SELECT {sql.COLUMNS} FROM {store} ORDER BY id")
        return grouped((row[0] // 1000, row) for row in rows)

    keyed = group_rows_by_range("keyed_store")
    relational = group_rows_by_range("relational_store")
    expected = [
        (n, len(keyed[n]), len(relational[n]), keyed[n] == relational[n])
        for n in keyed | relational
    ]
    result = stores.checksum_store_ranges(spark, any_dir)
    assert_rows(result.drop("keyed_checksum", "relational_checksum"), expected)


def test_checksum_detects_values_swapped_between_rows_or_columns(spark):
    original = [
        loaded(1, "a"),
        loaded(2, "b"),
        loaded(1000, city=None, department="x"),
        loaded(2000),
    ]
    swapped = [
        loaded(1, "b"),
        loaded(2, "a"),
        loaded(1000, city="x", department=None),
        loaded(2000),
    ]
    result = compute_range_checksums(
        make_df(spark, original, WAREHOUSE_SCHEMA),
        make_df(spark, swapped, WAREHOUSE_SCHEMA),
    )
    assert_rows(
        result.select("range_no", "in_step"), [(0, False), (1, False), (2, True)]
    )
