"""Test the skew-handling operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter
from fractions import Fraction
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, repeat

from loadbay.operators.clipping import sigma_clip
from loadbay.operators.components import connected_components
from loadbay.operators.lookup import Lookup
from loadbay.operators.quoting import (
    reassemble_multiline_records,
    multiline_record_fragments,
)
from loadbay.operators.running import with_range_buckets, with_running_aggregate
from loadbay.plans.history import merge_history
from loadbay.queries.warehouse import clip_salary_outliers
from tests.support import (
    NO_BROADCAST,
    NO_PARTITION_COALESCING,
    WAREHOUSE_SCHEMA,
    assert_rows,
    at,
    make_df,
    get_max_partition_fraction,
    line_table,
    loaded,
    get_query_plan,
    collect_rows,
    settings,
    fetch_sql_rows,
)


@pytest.mark.parametrize("hot_key", [7, None])
def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, hot_key):
    rows = [(hot_key if n % 2 else n, n) for n in range(2000)]
    labels = {hot_key: "hot", 4: "cold", -1: "unused"}
    skewed_df = make_df(spark, rows, "key bigint, n bigint")
    lookup = Lookup(make_df(spark, labels.items(), "key bigint, label string"), "key")
    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        joined_df = lookup.attach(skewed_df)
        assert_rows(joined_df, [(key, n, labels.get(key)) for key, n in rows])
        assert get_max_partition_fraction(joined_df) < 0.35
        assert_rows(
            lookup.keep_matching(skewed_df), [row for row in rows if row[0] in labels]
        )
        assert_rows(
            lookup.drop_matching(skewed_df),
            [row for row in rows if row[0] not in labels],
        )


def test_lookup_broadcast_decision_uses_uncompressed_size(spark):
    lookup = Lookup(spark.range(100).withColumn("text", repeat(lit("x"), 10_000)), "id")
    for threshold, join_strategy in (
        ("2MB", "BroadcastHashJoin"),
        ("500k", "SortMergeJoin"),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert join_strategy in get_query_plan(lookup.attach(spark.range(10)))


@pytest.mark.parametrize("include_current", [True, False])
def test_running_total_spans_blocks_without_partition_skew(spark, include_current):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), n, rng.choice([None, 1, 5]))
        for n in range(-50, 950)
    ]
    expected, totals = [], {}
    for group, n, value in rows:
        previous_total = totals.get(group)
        totals[group] = (
            previous_total if value is None else (previous_total or 0) + value
        )
        expected.append((n, totals[group] if include_current else previous_total))
    totals_df = with_running_aggregate(
        make_df(spark, rows, "group int, n int, value bigint"),
        "total",
        col("value"),
        F.sum,
        group=["group"],
        order=["n"],
        block=floor(col("n") / 7),
        include_current=include_current,
    )
    with settings(spark, NO_PARTITION_COALESCING):
        assert_rows(totals_df.select("n", "total"), expected)
        assert get_max_partition_fraction(totals_df.dropna(subset=["total"])) < 0.25


def test_history_merge_is_order_independent_and_idempotent(spark, new_table):
    rng = random.Random(4)
    minutes = sorted(rng.sample(range(600), 150))
    rows = [
        loaded(1, rng.choice(["a", "a", "b", None]), exported=at(minutes=m))
        for m in minutes
    ]
    versions = [
        next(run) for _, run in itertools.groupby(rows, key=lambda row: row[:6])
    ]
    end_times = [*(row[-1] for row in versions[1:]), None]
    history, observations = new_table(), new_table()
    for batch in (2, 0, 1, 0):
        merge_history(
            make_df(spark, rows[batch::3], WAREHOUSE_SCHEMA), history, observations
        )
    assert_rows(
        history.read(),
        [(*r[:6], r[-1], end) for r, end in zip(versions, end_times, strict=True)],
    )


def test_history_merge_rewrites_only_affected_buckets(spark, new_table):
    tables = new_table(), new_table()
    merge_history(
        make_df(
            spark, [loaded(id, exported=at()) for id in range(99)], WAREHOUSE_SCHEMA
        ),
        *tables,
    )
    parts_before = [table.parts().items() for table in tables]
    merge_history(
        make_df(spark, [loaded(5, "b", exported=at(days=1))], WAREHOUSE_SCHEMA), *tables
    )
    assert [
        len(old - table.parts().items()) for old, table in zip(parts_before, tables)
    ] == [1, 1]
    assert tables[0].read().count() == 100


def test_range_buckets_split_hot_key_with_subsecond_timestamps(spark):
    rows = [(7 if n % 2 else n, at(microseconds=n)) for n in range(4000)]
    bucketed_df = with_range_buckets(
        make_df(spark, rows, "id bigint, time timestamp"), "id", "time"
    )
    assert max(
        Counter(collect_rows(bucketed_df.select("range_no"))).values()
    ) < 0.2 * len(rows)


def test_unclosed_quote_in_large_file_yields_small_fragments_without_data_loss(spark):
    # Synthetic malformed file with line numbers spaced 1,000 apart.
    texts = ['1,"never closed', *map(str, range(1999))]
    lines_df = line_table(spark, {1: texts}, step=1000)
    with settings(spark, NO_PARTITION_COALESCING):
        fragments_df = multiline_record_fragments(lines_df).select(
            "first_line_no", "record_text"
        )
        assert get_max_partition_fraction(fragments_df) < 0.35
    sorted_fragments = [text for _, text in sorted(collect_rows(fragments_df))]
    assert max(text.count("\n") for text in sorted_fragments) < 50
    assert (
        "\n".join(sorted_fragments)
        == "\n".join(texts)
        == reassemble_multiline_records(lines_df).first().record_text
    )


def test_connected_components_span_tasks_for_chain_and_star_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 120)
    star = list(range(2000, 2060))
    pair = [-(2**63), 2**63 - 1]
    edges = [
        *itertools.pairwise(chain),
        *((node, star[-1]) for node in star),
        pair,
        pair[::-1],
    ]
    edges += [(5000, 5000), (None, 5001)]
    edges_df = make_df(spark, rng.sample(edges, len(edges)), "a bigint, b bigint")
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, pair)
        for node in nodes
    ]
    assert_rows(connected_components(edges_df, edges_per_chunk=25), expected)


def compute_expected_clipped_stats(rows):
    """Sigma-clip with exact fractions; yield (group, kept, removed, min, max, mean, passes)."""
    for group, size in Counter(
        group for group, value in rows if value is not None
    ).items():
        values = [Fraction(v) for g, v in rows if g == group and v is not None]
        for passes in itertools.count():
            avg, variance = mean(values), pvariance(values)
            inliers = [value for value in values if (value - avg) ** 2 <= 9 * variance]
            if len(inliers) == len(values):
                break
            values = inliers
        yield group, len(inliers), size - len(inliers), min(inliers), max(
            inliers
        ), float(avg), passes


@pytest.mark.parametrize("end_values", [5, 1000])
def test_clipping_matches_exact_arithmetic(spark, end_values):
    groups = {
        "long tails": [
            *range(100),
            *(sign * 9**n for n in range(3, 12) for sign in (1, -1)),
        ],
        "on the limit": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "huge": [2**63 - 1] * 20 + [2**63 - 2, -(2**63)],
        "all null": [None],
        None: [5, 5, None],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(spark, rows, "team string, pay bigint")
    assert_rows(
        sigma_clip(df, "team", "pay", end_values=end_values),
        compute_expected_clipped_stats(rows),
    )


def test_salary_clipping_matches_reference_implementation(spark, any_dir):
    rows = fetch_sql_rows(any_dir, "SELECT department, salary FROM warehouse_employees")
    assert_rows(
        clip_salary_outliers(spark, any_dir), compute_expected_clipped_stats(rows)
    )
