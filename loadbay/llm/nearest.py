"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce",
VLDB 2012. An extra coordinate maps all vectors onto a sphere, where a higher inner product means a
shorter distance. Queries and data are partitioned into cells by nearest pivot. Per-cell statistics
bound the distance from a pivot to its queries' nearest neighbors, so each group of adjacent query
cells receives only the data within those bounds. Large groups are split into tiles, each tile is
scored by matrix multiplication, and the per-tile top-k results are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import slice_by_size, concat_ranges
from loadbay.workspace import (
    local_dataframe,
    materialize,
    observe_metrics,
    scratch_tables,
)

MAX_PIVOTS = 1024
QUERIES_PER_TILE = 4096
VECTORS_PER_TILE = 16_384

_SCORES_PER_PRODUCT = 2**21
_ROUNDING_MARGIN = 1e-5


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is non-finite or exceeds int64."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_tile: int = QUERIES_PER_TILE,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query.

    Both inputs need ``vec_id`` and ``vector``, an integer array. The output has ``query_id``,
    ``rank``, ``vec_id`` and ``score``. A query never matches its own id, and ties go to the smaller
    id. Short vectors are zero-padded. Rows with a null id, vector or component are skipped. Rows
    that share an id are deduplicated to the greatest vector. A score that overflows 64 bits is
    clamped but keeps its rank. Empty input returns no rows, and other columns are ignored. Tile
    sizes do not affect the result.
    """
    if k < 1:
        raise SetupError("k must be at least 1")
    with scratch_tables(data.sparkSession) as persist:
        routed = route_to_groups(queries, data, k, queries_per_tile, persist)
        if routed is None:
            schema = "query_id bigint, rank int, vec_id bigint, score bigint"
            return local_dataframe(data.sparkSession, [], schema)
        routed_queries, candidates = routed
        row_strips = _count_strips(routed_queries, queries_per_tile)
        column_strips = _count_strips(candidates, vectors_per_tile)
        tiles = _assign_tiles(
            routed_queries, "row", row_strips, "column", column_strips
        ).cogroup(_assign_tiles(candidates, "column", column_strips, "row", row_strips))
        tile_results = tiles.applyInArrow(
            lambda left, right: _compute_tile_top_k(left, right, k),
            "query_id bigint, vec_id bigint, score bigint, excess double",
        )
        sort_keys = desc("score"), desc("excess"), "vec_id"
        score_window = Window.partitionBy("query_id").orderBy(*sort_keys)
        rank = row_number().over(score_window).alias("rank")
        ranked = tile_results.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.filter(col("rank") <= k))


def route_to_groups(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_group: int,
    persist: Callable = materialize,
) -> tuple[DataFrame, DataFrame] | None:
    """Assign each query a ``group`` and replicate data rows to every group that may need them."""
    queries, query_stats = _prepare_vectors(queries, persist)
    data, data_stats = _prepare_vectors(data, persist)
    if not query_stats["rows"] or not data_stats["rows"]:
        return None
    sphere = _UnitSphereTransform(
        max(query_stats["width"], data_stats["width"]), data_stats["radius"]
    )
    num_pivots = min(MAX_PIVOTS, math.isqrt(data_stats["rows"]))
    sample = data.orderBy(xxhash64("vec_id"), "vec_id").limit(num_pivots).toArrow()
    sphere = replace(
        sphere, pivots=sphere.points(sample["vector"].combine_chunks(), False)
    )

    queries = persist(sphere.with_cells(queries, are_queries=True))
    cells, query_counts, search_radii = _compute_search_bounds(
        queries, sphere.with_cells(data, are_queries=False), sphere, k
    )
    tour = _nearest_neighbor_tour(sphere.distances(sphere.pivots[cells])[:, cells])
    cells, search_radii = cells[tour], search_radii[tour]
    group_starts = [
        group_slice.start
        for group_slice in slice_by_size(query_counts[tour], queries_per_group)
    ]
    cell_to_group = np.zeros(num_pivots, int)
    cell_to_group[cells] = (
        np.searchsorted(group_starts, np.arange(len(cells)), "right") - 1
    )

    @arrow_udf("array<int>")
    def find_target_groups(vectors: pa.Array) -> pa.Array:
        within_radius = (
            sphere.distances(sphere.points(vectors, False))[:, cells] <= search_radii
        )
        group_mask = np.logical_or.reduceat(within_radius, group_starts, axis=1)
        offsets = np.r_[0, np.cumsum(group_mask.sum(axis=1))].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.nonzero(group_mask)[1].astype(np.int32)
        )

    group = lit(cell_to_group.tolist())[col("cell")].alias("group")
    candidates = data.select(
        "vec_id", "vector", explode(find_target_groups("vector")).alias("group")
    )
    return queries.select("vec_id", "vector", group), candidates


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors with at most ``width`` dimensions and norm ``radius`` onto the unit sphere."""

    width: int
    radius: float
    pivots: np.ndarray | None = None

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        """Normalize queries, preserving their rankings, or scale data and add a coordinate."""
        points = _to_matrix(vectors, self.width + 1).astype(float)
        if are_queries:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= max(self.radius, 1)
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            np.square(points).sum(axis=1, keepdims=True)
            + 1
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def with_cells(self, df: DataFrame, are_queries: bool) -> DataFrame:
        @arrow_udf("cell int, distance double")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = self.distances(self.points(vectors, are_queries))
            nearest = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
            return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

        return df.withColumn("place", find_nearest_pivot("vector")).select(
            "vec_id", "vector", "place.*"
        )


def _prepare_vectors(df: DataFrame, persist: Callable) -> tuple[DataFrame, dict]:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    valid = typed.filter(col("vec_id").isNotNull() & norm.isNotNull())
    deduplicated, observation = observe_metrics(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        rows=count("*"),
        width=F.max(size("vector")),
        radius=F.max(norm),
    )
    return persist(deduplicated), observation.get


def _compute_search_bounds(
    queries: DataFrame, data: DataFrame, sphere: _UnitSphereTransform, k: int
) -> tuple[np.ndarray, ...]:
    """Return the non-empty query cells, their query counts and the search radius of each pivot.

    If ``k + 1`` vectors lie within ``d`` of a pivot and a query within ``r``, its ``k`` nearest
    neighbors, excluding itself, lie within ``r + d`` of the query and ``2r + d`` of the pivot.
    """
    cell_stats = (
        queries.groupBy("cell")
        .agg(count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, query_counts, radii = (column.to_numpy() for column in cell_stats)
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = data.select("cell", "distance", rank.alias("place")).filter(
        col("place") <= k + 1
    )
    data_cells, data_distances, _ = (column.to_numpy() for column in nearest.toArrow())
    if len(data_distances) <= k:
        return cells, query_counts, np.full(len(cells), np.inf)
    pivot_distances = sphere.distances(sphere.pivots[cells])
    knn_bounds = [
        np.partition(row[data_cells] + data_distances, k)[k] for row in pivot_distances
    ]
    return cells, query_counts, 2 * radii + knn_bounds + _ROUNDING_MARGIN


def _nearest_neighbor_tour(distances: np.ndarray) -> list[int]:
    """Order cells by nearest unvisited neighbor, so that consecutive cells need similar data."""
    tour, unvisited = [0], distances.copy()
    while len(tour) < len(distances):
        unvisited[:, tour[-1]] = np.inf
        tour.append(int(unvisited[tour[-1]].argmin()))
    return tour


def _count_strips(df: DataFrame, rows_per_strip: int) -> Column:
    """Return the strip count for each row's group. Collects at most one row per pivot."""
    counts = dict(df.groupBy("group").count().collect())
    strip_counts = [
        math.ceil(counts.get(group, 1) / rows_per_strip)
        for group in range(max(counts) + 1)
    ]
    return lit(strip_counts)[col("group")]


def _assign_tiles(
    df: DataFrame,
    hash_axis: str,
    hash_strips: Column,
    replica_axis: str,
    replica_strips: Column,
):
    """Hash each row to one strip on ``hash_axis`` and replicate it to every tile in that strip."""
    bucketed = df.withColumn(hash_axis, pmod(F.hash("vec_id"), hash_strips))
    replicated = bucketed.withColumn(
        replica_axis, explode(sequence(lit(0), replica_strips - 1))
    )
    return replicated.groupBy("group", "row", "column")


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    width = lengths.max(initial=min_width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * width, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_tile_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    batch_results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        query_matrix = _to_matrix(queries["vector"].combine_chunks())
        data_matrix = _to_matrix(
            data["vector"].combine_chunks(), query_matrix.shape[1]
        )[:, : query_matrix.shape[1]]
        # Floating-point products are much faster, and exact if no partial sum exceeds 2**53.
        score_bound = math.prod(
            np.linalg.norm(matrix, axis=1).max()
            for matrix in (query_matrix, data_matrix)
        )
        score_dtype = np.int64 if score_bound < 2**62 else object
        compute_dtype = float if score_bound < 2**52 else score_dtype
        query_matrix, data_matrix = query_matrix.astype(
            compute_dtype
        ), data_matrix.astype(compute_dtype)
        for batch in slice_by_size(
            np.full(len(query_matrix), len(data_ids)), _SCORES_PER_PRODUCT
        ):
            scores = (query_matrix[batch] @ data_matrix.T).astype(score_dtype)
            rows, columns = _top_k_indices(
                scores, query_ids[batch, None] == data_ids, min(k, len(data_ids))
            )
            batch_results.append(
                [query_ids[batch][rows], data_ids[columns], scores[rows, columns]]
            )
    results = np.hstack(batch_results)
    clamped = results.clip(-(2**63), 2**63 - 1).astype(np.int64)
    overflow = (results[2] - clamped[2]).astype(float)
    return pa.table([*clamped, overflow], ["query_id", "vec_id", "score", "excess"])


def _top_k_indices(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top ``k`` non-excluded scores; lower indices win ties."""
    scores[excluded] = scores.min() - 1
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (above | tied & (tied.cumsum(axis=1) <= remaining_slots)) & ~excluded
    )
