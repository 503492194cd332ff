"""Exact n-gram Jaccard self-join with prefix filtering under multiple global orderings.

If two sets meet the similarity threshold, their prefixes overlap under any global token ordering.
The first ordering is by ascending frequency, and its prefixes define the candidate buckets.
The others are random permutations. A candidate pair is verified only if its prefixes overlap under
every ordering. Based on Rong et al., "Efficient and scalable processing of string similarity
join", TKDE 2013, with the shorter indexing prefix of Xiao et al., WWW 2008.

Most documents have no near duplicate, and their frequency-ordered prefix has only unique tokens.
Counting shingles in a fixed part of the hash range rules out nearly all such documents, so only the
remaining candidates have all their shingles counted and sorted. This introduces no false
negatives. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import flat_map_rows
from loadbay.llm.buckets import (
    SETS_PER_TILE_SIDE,
    Sets,
    jaccard_at_least,
    find_similarity_components,
    count_overlaps,
)
from loadbay.llm.documents import (
    KEY,
    select_texts,
    select_texts_with_id,
    disable_broadcast,
)
from loadbay.llm.windows import mix64, build_shingle_set, hash_words
from loadbay.workspace import materialize, scratch_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ORDERS = 3


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    orders: int = ORDERS,
    tile_side: int = SETS_PER_TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` yields one shingle. A
    null, empty or blank text yields none and matches nothing. Rows that share an id are compared
    separately but belong to the same component. A row with a null id has no component. The result
    does not depend on ``orders`` or ``tile_side``.
    """
    if not 0 < threshold <= 1:
        raise SetupError("the similarity threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with scratch_tables(docs.sparkSession) as persist:
        screened = _screen_candidates(
            select_texts(docs), shingle_words, min_similarity, persist
        )
        candidates = disable_broadcast(screened.filter("suspect"))
        candidate_texts = select_texts_with_id(docs).join(candidates, KEY, "left_semi")
        sorted_sets, duplicate_edges = _deduplicate_sets(
            candidate_texts, shingle_words, persist
        )
        components = find_similarity_components(
            persist(_build_prefix_postings(sorted_sets, min_similarity)),
            sorted_sets.select("node", "tokens"),
            partial(_filter_and_verify, min_similarity, orders),
            duplicate_edges,
            tile_side,
        )
        labelled = screened.join(components, col("doc_id") == col("node"), "left")
        component_id = coalesce("component", "doc_id").alias("component_id")
        return materialize(
            labelled.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return rows whose id is null or the smallest in their component, with the input schema."""
    clusters = cluster_near_duplicates(docs, threshold)
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        disable_broadcast(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def compute_prefixes(sets: Sets, threshold: Fraction, order: int) -> Sets:
    """Return each set's prefix, in input order if ``order`` is 0, else in a global permutation."""

    def compute_prefix(tokens: np.ndarray) -> np.ndarray:
        length = len(tokens) - math.ceil(threshold * len(tokens)) + 1
        if order:
            tokens = np.partition(mix64(mix64(tokens + np.uint64(order))), length - 1)
        return tokens[:length]

    return [compute_prefix(tokens) for tokens in sets]


def _filter_and_verify(
    threshold: Fraction, orders: int, left: Sets, right: Sets
) -> np.ndarray:
    matches = np.ones((len(left), len(right)), bool)
    for order in range(orders):
        matches &= (
            count_overlaps(
                compute_prefixes(left, threshold, order),
                compute_prefixes(right, threshold, order),
            )
            > 0
        )
        if not matches.any():
            return matches
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    candidates = [left[row] for row in rows], [right[column] for column in columns]
    matches[np.ix_(rows, columns)] &= jaccard_at_least(threshold, *candidates)
    return matches


def _size_and_probes(width: int, threshold: Fraction, text: bytes) -> tuple[list, list]:
    """Return the shingle count and a hash-range sample of probes at 1.5x the prefix fraction."""
    shingles = build_shingle_set(hash_words(text), width)
    max_hash = np.uint64(min(math.floor((1 - threshold) * 3 * 2**63), 2**64 - 1))
    return [len(shingles)], [shingles[shingles <= max_hash].view(np.int64)]


def _digest_and_set(width: int, text: bytes) -> tuple[list, list]:
    shingles = build_shingle_set(hash_words(text), width)
    return [xxhash.xxh3_128_digest(shingles)], [shingles.view(np.int64)]


def _prefix_length(min_overlap_ratio: Fraction) -> Column:
    """Return the prefix length for a set that must share ``min_overlap_ratio`` of its ``size``."""
    max_mismatch_ratio = 1 - min_overlap_ratio
    return expr(
        f"bigint(size) * {max_mismatch_ratio.numerator} div {max_mismatch_ratio.denominator} + 1"
    )


def _screen_candidates(
    texts: DataFrame, width: int, threshold: Fraction, persist: Callable
) -> DataFrame:
    """Return each set's ``size``, flagged ``suspect`` unless its unique probes fill a prefix."""
    with scratch_tables(texts.sparkSession) as persist_temp:
        extract_probes = partial(_size_and_probes, width, threshold)
        probes = persist_temp(
            flat_map_rows(
                texts, KEY, extract_probes, "size bigint, probes array<bigint>"
            )
        )
        key_aggs = [F.min(name).alias(name) for name in KEY]
        by_token = probes.select(*KEY, explode("probes").alias("token")).groupBy(
            "token"
        )
        unique_probes = by_token.agg(count("*").alias("holders"), *key_aggs).filter(
            "holders = 1"
        )
        unique_counts = probes.drop("probes").join(
            unique_probes.groupBy(*KEY).count(), KEY, "left"
        )
        may_share_prefix = coalesce("count", lit(0)) < _prefix_length(threshold)
        return persist(
            unique_counts.select(
                *KEY, "size", ((col("size") > 0) & may_share_prefix).alias("suspect")
            )
        )


def _deduplicate_sets(
    texts: DataFrame, width: int, persist: Callable
) -> tuple[DataFrame, DataFrame]:
    """Return distinct frequency-sorted sets, keyed by smallest id, and edges to duplicates."""
    with scratch_tables(texts.sparkSession) as persist_temp:
        extract_shingles = partial(_digest_and_set, width)
        shingle_sets = persist_temp(
            flat_map_rows(
                texts, KEY, extract_shingles, "digest binary, tokens array<bigint>"
            )
        )
        distinct_sets = persist_temp(
            shingle_sets.groupBy("digest")
            .agg(F.min("doc_id").alias("node"), any_value("tokens").alias("tokens"))
            .withColumn("set_no", monotonically_increasing_id())
        )
        members = shingle_sets.select("digest", "doc_id").join(distinct_sets, "digest")
        edges = members.select(col("node").alias("a"), col("doc_id").alias("b"))
        return persist(_sort_tokens_by_frequency(distinct_sets, persist_temp)), persist(
            edges
        )


def _sort_tokens_by_frequency(sets: DataFrame, persist: Callable) -> DataFrame:
    """Sort each node's ``tokens`` by ascending set frequency; ``own`` counts its unique tokens."""
    set_tokens = sets.select("set_no", explode("tokens").alias("token"))
    shared_tokens = persist(
        set_tokens.groupBy("token").count().filter(col("count") > 1)
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"].alias(
        "shared"
    )
    shared_by_set = persist(
        set_tokens.join(shared_tokens, "token").groupBy("set_no").agg(sorted_tokens)
    )
    return sets.join(shared_by_set, "set_no").select(
        "node",
        concat(array_except("tokens", "shared"), "shared").alias("tokens"),
        size("tokens").alias("size"),
        (size("tokens") - size("shared")).alias("own"),
    )


def _build_prefix_postings(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one posting per shared token in each set's prefix.

    ``rank`` is the set's fraction of unique tokens; the lowest makes the best bucket leader.
    The smaller set of a similar pair must share a larger fraction of its tokens, so a shorter
    indexing prefix is sufficient. Tokens in that prefix are flagged as ``indexed``.
    """
    num_shared = greatest(_prefix_length(threshold) - col("own"), lit(0)).cast("int")
    prefix_tokens = posexplode(F.slice("tokens", col("own") + 1, num_shared)).alias(
        "place", "bucket"
    )
    is_indexed = col("own") + col("place") < _prefix_length(
        2 * threshold / (1 + threshold)
    )
    rank = col("own") / col("size")
    return sorted_sets.select("node", "size", "own", prefix_tokens).select(
        "bucket", "node", "size", rank.alias("rank"), is_indexed.alias("indexed")
    )
