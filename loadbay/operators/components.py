"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each
pass labels every node with the ID of the nearby node with the lowest random priority, and relabels
the edges to match. The graph shrinks by a constant factor per pass regardless of topology, so long
chains take a logarithmic number of passes. Here "nearby" means connected within one task's chunk
of edges, which extends beyond direct neighbors and reduces the number of passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from loadbay.operators.lookup import Lookup
from loadbay.workspace import materialize, observe_metrics

EDGES_PER_CHUNK = 250_000
"""Number of edges a task buffers before contracting them."""


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of the edge list ``(a, b)``, ignoring self-loops.

    Returns ``node``, ``component`` (the component's minimum node ID) and ``size`` (its node count).
    """
    edges, edge_count = _distinct_edges(edges)
    mappings = []
    while edge_count or not mappings:
        # Full chunks contract further, so use fewer partitions as the edge count drops.
        coalesced_df = edges.coalesce(max(math.ceil(edge_count / edges_per_chunk), 1))
        mapping = Lookup(
            _compute_contraction_labels(coalesced_df, len(mappings), edges_per_chunk),
            "node",
        )
        mappings.append(mapping)
        edges, edge_count = _distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    # Compose the mappings in reverse, starting with the smallest, to keep the total work linear.
    labels = mappings.pop()
    for previous in reversed(mappings):
        composed_df = _relabel_nodes(
            previous.rows.withColumnRenamed("label", "next"), "next", labels
        )
        labels = Lookup(composed_df.withColumnRenamed("next", "label"), "node")
    components_df = labels.rows.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        Lookup(components_df, "label")
        .attach(labels.rows)
        .select("node", "component", "size")
    )


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    distinct_df = edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    distinct_df, metrics = observe_metrics(distinct_df, count=count("*"))
    return materialize(distinct_df), metrics.get["count"]


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unmapped nodes unchanged."""
    (other,) = set(df.columns) - {column}
    joined_df = mapping.attach(
        df.select(col(column).alias("node"), col(other).alias("other"))
    )
    return joined_df.select(
        col("other").alias(other), coalesce("label", "node").alias(column)
    )


def _compute_contraction_labels(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def contract(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = (
            c.to_numpy() for c in pa.Table.from_batches(batches)
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[a_priority, b_priority][first_idx]
        priority_order = np.argsort(priorities, kind="stable")
        nodes = nodes[priority_order]
        priorities = priorities[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root[root], root):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "label": nodes[root], "priority": priorities[root]}
        )

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                edge_count += chunk[-1].num_rows
                if edge_count >= edges_per_chunk:
                    yield contract(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield contract(chunk)

    return (
        edges.select("a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b"))
        .mapInArrow(contract_in_chunks, "node bigint, label bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("label", "priority").alias("label"))
    )
