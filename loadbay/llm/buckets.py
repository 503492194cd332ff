"""Find connected components of similar sets from candidate buckets without enumerating all pairs.

Buckets can be heavily skewed: one may hold a third of the corpus. Members are therefore first
compared only with a bucket leader, which connects most near-duplicates. Pairs within a component
are redundant, so only outliers (members outside their bucket's largest component, flagged in the
``stray`` column) still need comparing with the rest. These comparisons are split into tiles of
bounded size, and each tile returns only a spanning forest. The resulting components are identical
to those from verifying every pair in every bucket.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.llm.batches import Batches, run_starts, rebatch_by_key
from loadbay.operators.components import connected_components
from loadbay.workspace import observe_metrics, scratch_tables

Sets = Sequence[np.ndarray]
SimilarityFn = Callable[[Sets, Sets], np.ndarray]
"""Returns a boolean matrix indicating which left sets are similar to which right sets."""

SETS_PER_TILE_SIDE = 512

_TOKENS_PER_TILE_SIDE = 2**19
_TOKENS_PER_PRODUCT = 2**12
_MAX_LEADER_PASSES = 4
_LEADER_PASS_THRESHOLD_TILE_SIDES = 8
_EDGE_SCHEMA = "a bigint, b bigint"


def find_similarity_components(
    postings: DataFrame,
    sets: DataFrame,
    similar: SimilarityFn,
    known_edges: DataFrame | None = None,
    tile_side: int = SETS_PER_TILE_SIDE,
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for each node with an edge.

    ``sets`` has ``node`` and ``tokens``. ``postings`` has ``bucket``, ``node``, the node's
    ``size``, its ``rank`` (the lowest becomes leader) and ``indexed``. Two members of a bucket are
    candidates if at least one is indexed. The result does not depend on ranks or ``tile_side``.
    """
    edges = known_edges
    members = postings.withColumns({"component": col("node"), "stray": lit(True)})
    with scratch_tables(postings.sparkSession) as checkpoint:
        for _ in range(_MAX_LEADER_PASSES):
            leader = F.min(struct("rank", "node", "component")).alias("leader")
            leaders = checkpoint(
                members.filter("indexed AND stray").groupBy("bucket").agg(leader)
            )
            with_leaders = checkpoint(members.join(leaders, "bucket", "left"))
            leader_edges = checkpoint(_find_leader_edges(with_leaders, sets, similar))
            edges = leader_edges if edges is None else edges.unionByName(leader_edges)
            components = connected_components(edges).drop("size")

            non_leaders = with_leaders.filter(
                ~col("node").eqNullSafe(col("leader.node"))
            )
            labelled = non_leaders.select(postings.columns).join(
                components, "node", "left"
            )
            labelled = labelled.withColumn("component", coalesce("component", "node"))
            members, max_outliers = _find_unresolved_members(
                checkpoint(labelled), checkpoint
            )
            if max_outliers <= _LEADER_PASS_THRESHOLD_TILE_SIDES * tile_side:
                break
        if not max_outliers:
            return components

        tiled = _assign_tiles(members, tile_side, checkpoint).join(sets, "node")
        tile_edges, observation = observe_metrics(
            tiled.withColumn("tile", explode("tile"))
            .repartition("tile")
            .sortWithinPartitions("tile", "on_right")
            .mapInArrow(partial(_find_edges_in_tiles, similar), _EDGE_SCHEMA),
            links=count("*"),
        )
        edges = edges.unionByName(checkpoint(tile_edges))
        return (
            connected_components(edges).drop("size")
            if observation.get["links"]
            else components
        )


def count_overlaps(left: Sets, right: Sets) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right sets."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    counts = np.zeros((len(left), len(right)), np.int64)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for a, b in zip(
        _iter_incidence_matrices(left, shared), _iter_incidence_matrices(right, shared)
    ):
        counts += (a @ b.T).astype(np.int64)
    return counts


def jaccard_at_least(threshold: Fraction, left: Sets, right: Sets) -> np.ndarray:
    """Check which pairs meet the Jaccard similarity threshold, using exact integer arithmetic."""
    intersection = count_overlaps(left, right)
    union = np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _iter_incidence_matrices(
    sets: Sets, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-token incidence matrix for each block of a sorted vocabulary."""
    tokens = np.concatenate(sets)
    in_vocab = np.isin(tokens, vocabulary)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[in_vocab]
    blocks, columns = np.divmod(
        np.searchsorted(vocabulary, tokens[in_vocab]), _TOKENS_PER_PRODUCT
    )
    for block in np.unique(blocks):
        matrix = np.zeros(
            (len(sets), min(len(vocabulary), _TOKENS_PER_PRODUCT)), np.float32
        )
        matrix[rows[blocks == block], columns[blocks == block]] = 1
        yield matrix


def _as_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy())[
        1:-1
    ]


def _find_leader_edges(
    with_leaders: DataFrame, sets: DataFrame, similar: SimilarityFn
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(_as_arrays(batch["a_tokens"]), _as_arrays(batch["b_tokens"]))
            is_similar = np.fromiter((similar([a], [b]).item() for a, b in pairs), bool)
            yield batch.select(["a", "b"]).filter(is_similar)

    candidates = with_leaders.filter(col("component") != col("leader.component"))
    pairs = candidates.select(
        col("leader.node").alias("a"), col("node").alias("b")
    ).distinct()
    # Join the leader's set last, so rows are large enough for a skewed leader's partition to be split.
    for endpoint in "b", "a":
        tokens = sets.select(
            col("node").alias(endpoint), col("tokens").alias(f"{endpoint}_tokens")
        )
        pairs = pairs.join(tokens, endpoint)
    return pairs.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _find_unresolved_members(
    members: DataFrame, checkpoint: Callable
) -> tuple[DataFrame, int]:
    """Return the members of multi-component buckets and the maximum outlier count per bucket."""
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"), bool_or("indexed").alias("indexed")
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", "members").alias("main"),
        (F.sum("members") - F.max("members")).alias("strays"),
        bool_or("indexed").alias("indexed"),
    )
    mixed_buckets, observation = observe_metrics(
        buckets.filter("strays > 0 AND indexed"), most=F.max("strays")
    )
    unresolved = members.join(
        checkpoint(mixed_buckets.select("bucket", "main")), "bucket"
    )
    flagged = unresolved.withColumn("stray", col("component") != col("main"))
    return flagged, observation.get["most"] or 0


def _assign_tiles(
    members: DataFrame, tile_side: int, checkpoint: Callable
) -> DataFrame:
    """Assign nodes to sides of the comparison grids, listing each assignment's tiles in ``tile``.

    Each bucket has two grids: indexed outliers against all members, and non-indexed outliers against
    the indexed members of the largest component. Near-duplicates co-occur in hundreds of buckets, so
    buckets with the same largest component and the same first outlier share one pair of grids.
    """

    def assign_side(grid: int, on_right: bool, condition: Column) -> Column:
        grid_id = xxhash64("main", "first_stray", lit(grid)).alias("grid")
        return when(condition, struct(grid_id, lit(on_right).alias("on_right")))

    def count_tiles_along(side: Column) -> Column:
        weight = greatest(col("size") / _TOKENS_PER_TILE_SIDE, lit(1 / tile_side))
        return ceil(F.sum(when(side, weight)))

    is_outlier = col("stray")
    indexed = col("indexed")
    on_right = col("on_right")
    candidate_assignments = array(
        assign_side(0, False, is_outlier & indexed),
        assign_side(0, True, lit(True)),
        assign_side(1, False, is_outlier & ~indexed),
        assign_side(1, True, ~is_outlier & indexed),
    )
    first_outliers = (
        members.filter(is_outlier)
        .groupBy("bucket")
        .agg(F.min("node").alias("first_stray"))
    )
    assignments = checkpoint(
        members.join(checkpoint(first_outliers), "bucket")
        .select(
            "node", "component", "size", inline(array_compact(candidate_assignments))
        )
        .distinct()
    )
    dimensions = count_tiles_along(~on_right).alias("rows"), count_tiles_along(
        on_right
    ).alias("columns")
    grids = assignments.groupBy("grid").agg(*dimensions)

    def compute_tile_id(opposite_index: Column) -> Column:
        row = when(on_right, opposite_index).otherwise(pmod(xxhash64("node"), "rows"))
        column = when(~on_right, opposite_index).otherwise(
            pmod(xxhash64("node"), "columns")
        )
        return xxhash64("grid", row, column)

    opposite_indices = sequence(
        lit(0), when(on_right, col("rows")).otherwise(col("columns")) - 1
    )
    tiles = transform(opposite_indices, compute_tile_id).alias("tile")
    return assignments.join(checkpoint(grids.dropna()), "grid").select(
        "node", "component", "on_right", tiles
    )


def _find_edges_in_tiles(similar: SimilarityFn, batches: Batches) -> Batches:
    for assignments in rebatch_by_key(batches, "tile"):
        sets = _as_arrays(assignments["tokens"].combine_chunks())
        nodes, components, on_right = (
            assignments[name].to_numpy() for name in ("node", "component", "on_right")
        )
        starts = run_starts(assignments["tile"].to_numpy())
        edges = []
        for start, stop in zip(starts, [*starts[1:], len(assignments)]):
            right_start = stop - np.count_nonzero(on_right[start:stop])
            if start < right_start < stop:
                is_cross_component = (
                    components[start:right_start, None] != components[right_start:stop]
                )
                adjacency = is_cross_component & similar(
                    sets[start:right_start], sets[right_start:stop]
                )
                edges += [
                    (start + row, right_start + column)
                    for row, column in _spanning_forest(adjacency)
                ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": nodes[a], "b": nodes[b]})


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(row, column)`` edges of a spanning forest of the given bipartite graph."""
    tree_ids = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        adjacent_trees, first_indices = np.unique(tree_ids[columns], return_index=True)
        tree_ids[np.isin(tree_ids, adjacent_trees)] = adjacent_trees[0]
        yield from ((row, column) for column in columns[first_indices])
