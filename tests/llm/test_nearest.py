import math
import random

from pyspark.sql.functions import col, lit

from loadbay.llm import queries
from loadbay.llm.nearest import quantize, route_to_groups, top_k
from tests.llm.support import assert_matches_corpus_sql
from tests.support import assert_rows, make_df, collect_rows


def make_vectors_df(spark, rows):
    df = make_df(spark, rows, "vec_id bigint, vector array<bigint>")
    return df.withColumns(dict.fromkeys(["group", "cell", "score", "row"], lit("own")))


def brute_force(query_rows, data, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, vec))), n)
            for n, vec in data
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, min(-neg_score, 2**63 - 1)


def make_clustered_vectors(count):
    rng = random.Random(0)
    return [
        (
            vec_id,
            [1000 * (axis == vec_id % 8) + rng.randint(-9, 9) for axis in range(8)],
        )
        for vec_id in range(count)
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.nearest_vectors(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries.NEAREST_VECTORS_SQL)


def test_bounds_prune_distant_groups_without_losing_recall(spark):
    rows = make_clustered_vectors(1200)
    queries_df = make_vectors_df(spark, rows[::5])
    vectors_df = make_vectors_df(spark, rows)
    grouped, candidates = route_to_groups(
        queries_df, vectors_df, k=5, queries_per_group=30
    )
    assert (
        candidates.count()
        < 0.4 * len(rows) * grouped.select("group").distinct().count()
    )
    result = top_k(queries_df, vectors_df, 5, queries_per_tile=30, vectors_per_tile=70)
    assert_rows(result, brute_force(rows[::5], rows, 5))


def test_handles_duplicate_vectors_ties_and_edge_cases(spark):
    rows = make_clustered_vectors(60) + [
        (vec_id, [3, 900, 0, 0, 0, 0, 0, 0]) for vec_id in range(100, 160)
    ]
    rows += [(200, [0] * 8), (201, []), (202, [-5, 7])]
    rows += [(203, [2**30, 2**30 - 1]), (204, [2**30 + 1])]
    rows += [(205, [2**40]), (206, [2**41]), (207, [2**42])]
    excluded_rows = [
        (300, None),
        (301, [1, None]),
        (None, [9]),
        rows[0],
        (202, [-6, 9]),
    ]
    df = make_vectors_df(spark, rows + excluded_rows)
    result = top_k(df, df, 3, queries_per_tile=16, vectors_per_tile=25)
    assert_rows(result, brute_force(rows, rows, 3))


def test_fewer_than_k_candidates(spark):
    df = make_vectors_df(spark, [(1, [0, 0]), (2, [0, 0])])
    assert_rows(top_k(df, df, 5), [(1, 1, 2, 0), (2, 1, 1, 0)])


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    df = make_df(
        spark, [([0.5, -0.001, math.nan, -math.inf, None, 1e30],)], "x array<float>"
    )
    assert collect_rows(df.select(quantize(col("x"), 256))) == [
        ([128, -1, *[None] * 4],)
    ]


def test_empty_input(spark):
    assert_rows(top_k(make_vectors_df(spark, []), make_vectors_df(spark, []), 5), [])
