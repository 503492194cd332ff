"""Running aggregates over ordered groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, xxhash64

from loadbay.session import shuffle_partitions
from loadbay.workspace import materialize

LINES_PER_BLOCK = 50_000


def with_range_buckets(
    df: DataFrame, *order: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Range-partition by ``order`` into roughly equal buckets, numbered in ``range_no``.

    Boundaries follow the data distribution, so a hot key spans buckets in proportion to its row
    count while most other keys fall in one. Boundaries are sampled, so the result is materialized
    to keep them stable.
    """
    partitioned_df = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    return keep(partitioned_df.withColumn("range_no", spark_partition_id()))


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    agg_func: Callable[[str], Column],
    *,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` within each group.

    A plain window would sort an entire group in one task. Instead, groups are split by ``block``,
    which must be non-decreasing in ``order``. Each block is reduced to one value map-side, these
    partial aggregates are accumulated per group, and the result is prepended to the next block as
    an extra row. ``agg_func`` must therefore be able to merge its own partial results, as
    ``F.sum``, ``F.min`` and ``F.max`` can. The output retains the ``block`` column.
    """
    blocks_df = df.withColumns({"block": block, output_col: value})
    prefix_window = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        blocks_df.groupBy(*group, "block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(prefix_window),
                "is_own_row": lit(False),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(*group, "block")
        .orderBy("is_own_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        blocks_df.withColumn("is_own_row", lit(True))
        .unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(running_window))
        .filter("is_own_row")
        .drop("is_own_row")
    )


def with_running_aggregate_per_file(
    lines: DataFrame, output_col: str, value: Column, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Apply ``with_running_aggregate`` to a line table, per file in line order."""
    block = floor(col("line_no") / LINES_PER_BLOCK)
    return with_running_aggregate(
        lines,
        output_col,
        value,
        agg_func,
        group=["file_id"],
        order=["line_no"],
        block=block,
    )


def with_random_rank(
    df: DataFrame, output_col: str, group: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based rank within each group, ordered by a deterministic hash of ``id_cols``.

    Bucketing by hash range distributes a group of any size evenly across tasks.
    """
    hashed_df = df.withColumn("draw", xxhash64(lit(output_col), *id_cols))
    block = floor(col("draw") / 2.0**64 * shuffle_partitions(df.sparkSession))
    increment = lit(1).cast("long")
    ranked_df = with_running_aggregate(
        hashed_df,
        output_col,
        increment,
        F.sum,
        group=[group],
        order=["draw", *id_cols],
        block=block,
    )
    return ranked_df.withColumn(output_col, col(output_col) - 1).drop("draw", "block")
