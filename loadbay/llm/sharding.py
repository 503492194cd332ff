"""Shard rows using a consistent hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", SODA 2018. A
key maps to the next virtual node clockwise from its hash. If that node's shard is full, the key
overflows clockwise to the first node whose shard has capacity.

All keys in an arc share a probe sequence, so the allocation is computed from per-arc row counts
alone. Only these counts, one per virtual node, are collected to the driver. Rows are processed
with built-in functions only.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    when,
    xxhash64,
)

from loadbay.errors import SetupError
from loadbay.llm.documents import pack_row, unpack_row
from loadbay.operators.running import with_random_rank
from loadbay.workspace import write_parquet

VIRTUAL_NODES = 256


class _SlotAllocation(NamedTuple):
    """A range of ``rows`` consecutive shard slots for an arc's rows, starting at ``first_rank``."""

    home: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    tie_break: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's index within its shard), both contiguous from 0.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the
    mean by that fraction, and fewer rows are reassigned when rows or shards are added.

    Null keys are treated like any other key. Rows with the same key start at the same node and
    overflow as usual, each getting its own slot. ``tie_break`` columns order these rows and let
    them be spread across tasks; the order of remaining ties is unspecified. Empty input returns
    no rows, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise SetupError(
            "shards and virtual nodes must be positive, and slack not negative"
        )
    spark = df.sparkSession
    positions, node_shards = _build_hash_ring(spark, num_shards, virtual_nodes)
    row_hash = xxhash64(*key, *tie_break).alias("identity")
    hashed = df.select(pack_row(), xxhash64(*key).alias("point"), row_hash)
    with_arc = hashed.withColumn("arc", _find_next_node(col("point"), positions))

    arc_counts = dict(with_arc.groupBy("arc").count().collect())
    capacities = _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack)
    allocations = [
        alloc._asdict()
        for alloc in _allocate_slots(arc_counts, node_shards, capacities)
    ]
    schema = "home int, first_rank bigint, rows bigint, shard int, first_slot bigint"
    allocations_df = spark.range(1, numPartitions=1).select(
        inline(_array_literal(allocations, f"struct<{schema}>"))
    )

    offset = col("rank") - col("first_rank")
    join_condition = (
        (col("arc") == col("home")) & (offset >= 0) & (offset < col("rows"))
    )
    # Each allocation exhausts an arc or fills a shard, so at most nodes + shards are broadcast.
    assigned = with_random_rank(with_arc, "rank", "arc", ["identity"]).join(
        broadcast(allocations_df), join_condition
    )
    return unpack_row(assigned, shard=col("shard"), slot=col("first_slot") + offset)


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write a new directory partitioned by shard, with file name order matching slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, output_dir, partition_by="shard")


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return sorted node positions and their shards. Adding shards never moves existing nodes."""
    shard = expr(f"id div {virtual_nodes}")
    replica = col("id") % virtual_nodes
    node_ids = spark.range(num_shards * virtual_nodes, numPartitions=1)
    nodes = sorted(node_ids.select(xxhash64(shard, replica), shard).collect())
    return [position for position, _ in nodes], [shard_id for _, shard_id in nodes]


def _find_next_node(key_hash: Column, positions: Sequence[int]) -> Column:
    """Binary search the ring for the index of the first node at or after ``key_hash``."""
    ring = _array_literal(positions, "bigint")
    steps = lit([2**bit for bit in reversed(range(len(positions).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(ring, index + step - 1) < key_hash, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance) % len(positions)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slots(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[_SlotAllocation]:
    """Allocate slots by probing one node per round, so a shard's own rows precede overflow rows."""
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_counts.items()))
    for distance in range(len(node_shards)):
        for arc, remaining in list(pending.items()):
            shard = node_shards[(arc + distance) % len(node_shards)]
            allocated = min(remaining, capacities[shard] - loads[shard])
            if allocated:
                yield _SlotAllocation(
                    arc, arc_counts[arc] - remaining, allocated, shard, loads[shard]
                )
                loads[shard] += allocated
                pending[arc] -= allocated
            if allocated == remaining:
                del pending[arc]


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
