import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadbay.llm import queries
from loadbay.llm.suffix_dedup import (
    find_repeated_spans,
    find_unique_suffixes,
    remove_repeated_spans,
)
from loadbay.llm.windows import compute_minimizer_runs
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    contiguous_ranges,
)
from tests.support import assert_rows, collect_rows

BINARY_TEXTS = st.text("ab", min_size=20, max_size=200).map(str.encode)


def windows(data, width):
    return [data[start : start + width] for start in range(len(data) - width + 1)]


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.repeated_bytes(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries.REPEATED_BYTES_SQL)


@pytest.mark.parametrize("width, runs_per_bucket", [(200, 4), (13, 1000)])
def test_frequent_passages_periodic_texts_and_edge_cases(
    spark, small_batches, width, runs_per_bucket
):
    rng = random.Random(0)
    frequent_passage = random_text("hot", 60)
    texts = [
        random_text(seed, 30)
        + frequent_passage[: 60 + 3 * seed]
        + random_text(-seed, 30)
        for seed in range(1, 80)
    ]
    texts += [
        "x" * width,
        "y" * (width + 1),
        "to be " * 500,
        "".join(rng.choices("01", k=3000)),
    ]
    texts += [random_text("long", 100_000)[470_000:480_000]]
    rows = [*enumerate(texts), *edge_case_rows()]
    texts_with_id = (
        (text or "").encode() for doc_id, text in rows if doc_id is not None
    )
    counts = Counter(
        window for data in texts_with_id for window in windows(data, width)
    )

    result = find_repeated_spans(documents(spark, rows), width, runs_per_bucket)
    result = collect_rows(result.select("doc_id", "text", "spans", "kept_bytes"))
    assert len(result) == len(rows)
    for doc_id, text, spans, kept_bytes in result:
        data = (text or "").encode()
        doc_windows = windows(data, width) if doc_id is not None else []
        starts = [
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ]
        removed = {offset for start in starts for offset in range(start, start + width)}
        assert spans == contiguous_ranges(removed)
        assert kept_bytes == bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )


@given(BINARY_TEXTS, st.integers(1, 20))
def test_radix_sort_flags_exactly_the_unique_windows(data, depth):
    doc_windows = windows(data, depth)
    suffixes = np.arange(len(doc_windows))
    is_unique = find_unique_suffixes(
        np.frombuffer(data, np.uint8), suffixes, 0 * suffixes, depth
    )
    assert is_unique.tolist() == [
        doc_windows.count(window) == 1 for window in doc_windows
    ]


@given(BINARY_TEXTS, st.integers(1, 9))
def test_equal_windows_have_same_signature_and_different_runs(data, ngram_size):
    doc_windows = windows(data, 9)
    signatures = {}
    covered = []
    for signature, start, stop in zip(
        *compute_minimizer_runs(np.frombuffer(data, np.uint8), 9, ngram_size)
    ):
        assert len(set(doc_windows[start:stop])) == stop - start
        assert all(
            signatures.setdefault(window, signature) == signature
            for window in doc_windows[start:stop]
        )
        covered += doc_windows[start:stop]
    assert covered == doc_windows


def test_span_removal_drops_partial_characters_and_updates_length(spark):
    # Each pair of characters shares its first or last UTF-8 byte, so span boundaries split them.
    rows = [(1, "1é shared é2"), (2, "3ũ shared è4"), (3, "5😀"), (4, None)]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(99))
    cleaned_df = remove_repeated_spans(docs_df, width=8)
    assert_columns_preserved(
        cleaned_df.drop("n_chars"), [(1, "12"), (2, "34"), *rows[2:]]
    )
    assert_rows(
        cleaned_df.select("doc_id", "n_chars"), [(1, 2), (2, 2), (3, 99), (4, 99)]
    )


def test_empty_table_returns_no_rows(spark):
    assert_rows(remove_repeated_spans(documents(spark, [])), [])
