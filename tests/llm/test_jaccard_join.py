import itertools
import random
from fractions import Fraction
from functools import partial

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from loadbay.llm import queries
from loadbay.llm.buckets import (
    jaccard_at_least,
    find_similarity_components,
    count_overlaps,
)
from loadbay.llm.jaccard_join import (
    drop_near_duplicates,
    compute_prefixes,
    cluster_near_duplicates,
)
from tests.llm.support import (
    are_similar,
    assert_matches_corpus_sql,
    assert_columns_preserved,
    documents,
    replace_words,
    component_labels,
    edge_case_rows,
    random_text,
    shingles,
)
from tests.support import assert_rows, make_df

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=5)


def to_sorted_arrays(sets):
    return [np.array(sorted(tokens), np.uint64) for tokens in sets]


def brute_force(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        (row for row in shingle_sets if row[0] is not None), 2
    )
    labels = component_labels((a, b) for (a, x), (b, y) in pairs if are_similar(x, y))
    return [
        (doc_id, len(tokens), labels.get(doc_id, doc_id))
        for doc_id, tokens in shingle_sets
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.near_copy_classes(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries.NEAR_COPY_CLASSES_SQL)


def test_handles_transitive_and_borderline_matches_boilerplate_and_edge_cases(
    spark, small_batches
):
    words = random_text("chain", 400).split()
    base = random_text("base", 110)
    boilerplate = random_text("plate", 60)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [replace_words(base, seed, 1 + seed % 3) for seed in range(120)]
    texts += [f"{boilerplate} {random_text(seed, 5 + seed % 12)}" for seed in range(60)]
    texts += [
        random_text("edge", 44),
        random_text("edge", 54),
        random_text("past", 44),
        random_text("past", 55),
    ]
    texts += ["Two words", "two\tWORDS", "two words more", "É x", "é x"]
    texts += [random_text("long", 90_000)]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), tile_side=16), brute_force(rows)
    )


def test_leader_clustering_and_tiling_preserve_connected_components(
    spark, small_batches
):
    rng = random.Random(1)
    sets = [frozenset(rng.sample(range(16), 8)) for _ in range(90)]
    assignments = itertools.product(range(90), (0, 1))
    postings = [
        (bucket, node, 8, 0, rng.random() < 0.4) for node, bucket in assignments
    ]
    edges = [
        (a, b)
        for (bucket_a, a, *_, indexed_a), (
            bucket_b,
            b,
            *_,
            indexed_b,
        ) in itertools.combinations(postings, 2)
        if bucket_a == bucket_b
        and (indexed_a or indexed_b)
        and are_similar(sets[a], sets[b], 75)
    ]
    components = find_similarity_components(
        make_df(
            spark,
            postings,
            "bucket long, node long, size int, rank int, indexed boolean",
        ),
        make_df(spark, enumerate(map(list, sets)), "node long, tokens array<long>"),
        partial(jaccard_at_least, Fraction(3, 4)),
        tile_side=10,
    )
    assert edges
    assert_rows(components, component_labels(edges).items())


@given(SETS, SETS)
def test_overlap_counts_match_set_intersections(left, right):
    expected = [[len(a & b) for b in right] for a in left]
    assert (
        count_overlaps(to_sorted_arrays(left), to_sorted_arrays(right)).tolist()
        == expected
    )


@given(SETS, st.integers(0, 4), st.integers(1, 100))
def test_similar_sets_share_prefix_token_for_any_ordering(sets, order, threshold_pct):
    prefixes = compute_prefixes(
        to_sorted_arrays(sets), Fraction(threshold_pct, 100), order
    )
    for (a, prefix_a), (b, prefix_b) in itertools.combinations(zip(sets, prefixes), 2):
        assert not are_similar(a, b, threshold_pct) or set(prefix_a) & set(prefix_b)


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 1)),
        (4, None),
        (5, None),
        (None, text),
    ]
    assert_columns_preserved(drop_near_duplicates(documents(spark, rows)), rows[1:])


def test_empty_input(spark):
    assert_rows(cluster_near_duplicates(documents(spark, [])), [])
