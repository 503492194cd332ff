import re
from collections import defaultdict

from pyspark.sql.functions import col, create_map, lit

from loadbay.llm import queries
from loadbay.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import (
    NO_BROADCAST,
    NO_PARTITION_COALESCING,
    assert_rows,
    get_max_partition_fraction,
    get_query_plan,
    collect_rows,
    settings,
)

RESULT_COLUMNS = "doc_id", "text", "keep_id", "group_size", "kept"
LOW_SKEW_THRESHOLD_SETTINGS = NO_PARTITION_COALESCING | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force(rows):
    groups = defaultdict(list)
    for index, (doc_id, text) in enumerate(rows):
        groups[index if doc_id is None else normal(text)].append((doc_id, text))
    for group in groups.values():
        group.sort(key=lambda row: row[0])
        for rank, row in enumerate(group):
            yield *row, group[0][0], len(group), rank == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.exact_copies(spark, corpus_dir)
    assert_matches_corpus_sql(result, corpus_dir, queries.EXACT_COPIES_SQL)


def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark):
    text = random_text(1, 200).replace(" ", " \t\n", 50)
    data = normal(text).encode()
    hashes = [
        sum(b * pow(x, i, p) for i, b in enumerate(data)) % p for x, p in POLYNOMIALS
    ]
    for chunk_bytes in 7, 2**16:
        result = compute_fingerprints(documents(spark, [(1, text)] * 2), chunk_bytes)
        assert collect_rows(result.select("fingerprint", "repeats")) == [
            ([len(data), *hashes], 2)
        ]


def test_handles_edge_cases_and_hot_key(spark):
    long_text = random_text("long", 100_000)
    rows = [
        *edge_case_rows(),
        (1, long_text.replace(" ", "\r\n")),
        (2, long_text + "!"),
        (3, "a\xa0b"),
        (4, "A b"),
    ]
    rows += [(i, "a" + " \x0b\x0c"[i % 3] * i + "b") for i in range(10, 200)]
    docs = documents(spark, rows).withColumn("Kept", lit("replaced"))
    with settings(spark, NO_BROADCAST):
        assert_rows(
            mark_exact_duplicates(docs).select(*RESULT_COLUMNS), brute_force(rows)
        )


def test_resolves_fingerprint_collisions(spark):
    anagrams = ["same abc", "same bca", "same abc", "same cab", "same bca"]
    rows = list(enumerate(anagrams))
    byte_sum = [(1, 251)]
    marked = mark_exact_duplicates(
        documents(spark, rows), chunk_bytes=3, polynomials=byte_sum
    )
    assert_rows(marked.select(*RESULT_COLUMNS), brute_force(rows))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [(2, "a b"), (1, "a\nb"), (1, "a\nb"), (3, None), (4, ""), (None, "a b")]
    deduplicated = drop_exact_duplicates(documents(spark, rows))
    assert_columns_preserved(deduplicated, [(1, "a\nb"), (3, None), (None, "a b")])


def test_hot_key_is_deduplicated_without_partition_skew(spark):
    doc_id = col("id") % 2 * col("id")
    docs = spark.range(4000, numPartitions=8).select(
        "id",
        doc_id.alias("doc_id"),
        doc_id.cast("string").alias("text"),
        create_map("id", "id"),
    )
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        marked = mark_exact_duplicates(docs)
        assert get_max_partition_fraction(marked) < 0.25
    assert_rows(marked.select("id"), [(i,) for i in range(4000)])
    counts = marked.groupBy("group_size", "kept").count()
    assert_rows(counts, [(1, True, 2000), (2000, True, 1), (2000, False, 1999)])


def test_uses_sort_merge_join_for_aqe_skew_handling(spark, corpus_dir):
    deduplicated = drop_exact_duplicates(
        queries.read_table(spark, corpus_dir, "documents")
    )
    assert "SortMergeJoin" in get_query_plan(deduplicated)
    assert not any(
        operator in get_query_plan(deduplicated) for operator in ("Broadcast", "Window")
    )


def test_empty_input(spark):
    assert_rows(mark_exact_duplicates(documents(spark, [])), [])
