"""Approximate statistics from fixed-size sketches, built per partition and then merged."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from loadbay.functions.dates import utc_day

# Sketch sizes and their error bounds.
_HLL_BITS = 15  # standard error of 0.6% of the count
_THETA_BITS = 16  # standard error of 0.4% of the union size
_KLL_SIZE = 4096  # rank error within 0.07% of the row count, at 99% confidence

_MAX_KLL_SIZE = 65535
_MERGE_BUCKETS = 256


def estimate_distinct_ids_by_day(df: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct id counts for each load day.

    The cumulative count merges the daily sketches, so the input is scanned only once.
    """
    dated_df = df.withColumn("load_day", utc_day(col("loaded_at")))
    daily_sketches = _aggregate_sketches(
        dated_df, ["load_day"], hll_sketch_agg("id", _HLL_BITS), hll_union_agg
    )
    cumulative_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "load_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_ids"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "ids_so_far"
        ),
    )


def estimate_salary_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate salary percentiles per department. Each estimate is a salary observed in it."""
    sketches = _build_quantile_sketches(df, ["department"], "salary", _KLL_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    return sketches.select(
        "department",
        percentile_entries.alias("pct", "salary"),
        col("row_count").alias("salary_count"),
    )


def find_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values that account for at least ``min_support`` of a column's non-null rows.

    There are no false negatives. Values above half the threshold may appear as false positives,
    and the count error is less than a quarter of the threshold.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    unpivoted_df = string_df.unpivot(
        [], df.columns, "column_name", "value_text"
    ).dropna()
    max_items_tracked = lit(int(30 / min_support))
    sketches = _aggregate_sketches(
        unpivoted_df,
        ["column_name"],
        call_function("approx_top_k_accumulate", "value_text", max_items_tracked),
        lambda sketch: call_function("approx_top_k_combine", sketch, max_items_tracked),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(int(2 / min_support)))
    return (
        sketches.select("*", inline(top_k).alias("value_text", "estimated_rows"))
        .filter(col("estimated_rows") >= col("row_count") * min_support * 0.75)
        .select("column_name", "value_text", "estimated_rows")
    )


def compute_key_ranges(df: DataFrame, num_ranges: int = 32) -> DataFrame:
    """Split the distinct ids into ranges of roughly equal size, with an exact count per range."""
    ids = df.select("id").dropna().distinct()
    sketch_df = _build_quantile_sketches(
        ids, [], "id", min(max(_KLL_SIZE, 256 * num_ranges), _MAX_KLL_SIZE)
    )
    probabilities = lit([i / num_ranges for i in range(1, num_ranges + 1)])
    upper_bounds = kll_sketch_get_quantile_bigint("sketch", probabilities)
    (bounds,) = sketch_df.select(when(col("row_count") > 0, upper_bounds)).first()
    above_bound_flags = [
        (col("id") > bound).cast("int") for bound in sorted(set(bounds or []))[:-1]
    ]
    return ids.groupBy(sum(above_bound_flags, lit(1)).alias("range_no")).agg(
        F.min("id").alias("low_id"),
        F.max("id").alias("high_id"),
        count("*").alias("id_count"),
    )


def sync_impact(incoming_df: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate how many ids a sync would insert, match and leave untouched in each store.

    Theta sketches support intersection, which avoids shuffling or joining the ids.
    """
    input_dfs = [incoming_df, *stores.values()]
    tagged_dfs = [
        df.select(lit(side).alias("side"), "id") for side, df in enumerate(input_dfs)
    ]
    union_sketches = partial(theta_union_agg, lgNomEntries=_THETA_BITS)
    sketches = _aggregate_sketches(
        reduce(DataFrame.union, tagged_dfs),
        ["side"],
        theta_sketch_agg("id", _THETA_BITS),
        union_sketches,
    )

    def get_side_column(side: int, column: str) -> Column:
        return when(col("side") == side, col(column))

    incoming_sketch = union_sketches(get_side_column(0, "sketch"))
    reports = []
    for side, name in enumerate(stores, start=1):
        store_sketch = union_sketches(get_side_column(side, "sketch"))
        stored_count = coalesce(F.sum(get_side_column(side, "row_count")), lit(0))
        matched_count = least(
            theta_sketch_estimate(theta_intersection(incoming_sketch, store_sketch)),
            stored_count,
        )
        reports.append(
            struct(
                lit(name).alias("store"),
                stored_count.alias("stored_ids"),
                theta_sketch_estimate(
                    theta_difference(incoming_sketch, store_sketch)
                ).alias("new_ids"),
                matched_count.alias("matched_ids"),
                (stored_count - matched_count).alias("untouched_ids"),
            )
        )
    return sketches.agg(array(*reports).alias("reports")).select(inline("reports"))


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute ``row_count`` and ``sketch`` for each group.

    Sketches are merged in buckets first, so no task has to fetch one from every other task.
    """
    buckets = df.groupBy(
        *group_cols, (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    )
    return (
        buckets.agg(count("*").alias("row_count"), sketch_agg.alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"), merge_fn("sketch").alias("sketch"))
    )


def _build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], column: str, sketch_size: int
) -> DataFrame:
    sketch_agg = kll_sketch_agg_bigint(column, sketch_size)
    merge_fn = partial(kll_merge_agg_bigint, k=sketch_size)
    return _aggregate_sketches(
        df.filter(col(column).isNotNull()), group_cols, sketch_agg, merge_fn
    )
