"""Sigma clipping: iteratively remove outliers from each group until none remain.

Clipping only removes values from the two tails of a group. One Spark step therefore summarizes each
group as its moments and a bounded number of its lowest and highest values, and a task iterates on
that summary. Only groups that exhaust a tail before converging need another step.
All arithmetic uses integers, so values exactly on a bound are classified correctly.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    udf,
)

from loadbay.operators.lookup import Lookup
from loadbay.workspace import materialize, observe_metrics

END_VALUES = 1000
"""Values per tail. Up to this limit, Spark applies a window's top-k filter before the shuffle."""

_HALF_BITS = 32
_CLIP_STATE_SCHEMA = "low bigint, high bigint, passes int, kept bigint, mean double"


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sigma: int = 3,
    end_values: int = END_VALUES,
) -> DataFrame:
    """Clip an integer column at ``sigma`` population standard deviations, per group.

    Returns each group's ``kept`` and ``removed`` row counts, the ``low``, ``high`` and ``mean`` of
    the retained values, and the number of ``passes`` that removed rows. Null values are ignored.
    """
    histogram_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, col(value_col).cast("long").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    active_df = histogram_df.withColumns(
        {"passes": lit(0), "total": lit(None).cast("long")}
    )
    is_active = col("kept").isNull()
    converged_dfs = []
    while True:
        state, metrics = observe_metrics(
            _run_clip_passes(
                _summarize_histogram(active_df, group_col, end_values), group_col, sigma
            ),
            open_groups=count_if(is_active),
        )
        state = Lookup(state, group_col)
        converged_dfs.append(state.rows.filter(~is_active))
        if not metrics.get["open_groups"]:
            break
        is_remaining = is_active & col("value").between(col("low"), col("high"))
        active_df = state.attach(histogram_df, "inner").filter(is_remaining)

    removed_count = (col("total") - col("kept")).alias("removed")
    result_df = reduce(DataFrame.union, converged_dfs)
    return result_df.select(
        group_col, "kept", removed_count, "low", "high", "mean", "passes"
    )


def _summarize_histogram(
    histogram_df: DataFrame, group_col: str, end_values: int
) -> DataFrame:
    value, weight = col("value"), col("weight")
    # Squared 64-bit values overflow even a decimal sum, so aggregate the 32-bit halves separately.
    upper = shiftright(value, _HALF_BITS).cast("decimal(10,0)")
    lower = value.bitwiseAND(2**_HALF_BITS - 1).cast("decimal(10,0)")
    terms = (upper, lower, upper * upper, upper * lower, lower * lower)
    moments_df = histogram_df.groupBy(group_col).agg(
        struct(
            F.sum(weight).alias("count"),
            array(*(F.sum(term * weight).cast("string") for term in terms)).alias(
                "sums"
            ),
            F.max("passes").alias("passes"),
            coalesce(F.max("total"), F.sum(weight)).alias("total"),
        ).alias("moments")
    )

    def select_tail(name: str, sort_order: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(group_col).orderBy(sort_order))
        tail_df = histogram_df.withColumn("place", rank).filter(
            col("place") <= end_values
        )
        return tail_df.select(group_col, array(value, weight).alias(name))

    return (
        moments_df.unionByName(
            select_tail("lowest", value.asc()), allowMissingColumns=True
        )
        .unionByName(select_tail("highest", value.desc()), allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            any_value("moments", True).alias("moments"),
            sort_array(collect_list("lowest")).alias("lowest"),
            sort_array(collect_list("highest"), asc=False).alias("highest"),
        )
    )


def _run_clip_passes(summary_df: DataFrame, group_col: str, sigma: int) -> DataFrame:
    """Clip each group's summary until it converges.

    If a tail is exhausted first, return the current bounds with a null ``kept``.
    """

    def clip(count: int, sums: list, passes: int, lowest: list, highest: list) -> tuple:
        upper, lower, upper_upper, upper_lower, lower_lower = map(int, sums)
        total = (upper << _HALF_BITS) + lower
        sum_sq = (
            (upper_upper << 2 * _HALF_BITS)
            + (2 * upper_lower << _HALF_BITS)
            + lower_lower
        )
        while True:
            scaled_margin = math.isqrt(sigma**2 * (count * sum_sq - total**2))
            low, high = (
                -((scaled_margin - total) // count),
                (total + scaled_margin) // count,
            )
            outliers = [pair for pair in lowest if pair[0] < low]
            outliers += [pair for pair in highest if pair[0] > high]
            if not outliers:
                return lowest[0][0], highest[0][0], passes, count, total / count
            passes += 1
            lowest = [pair for pair in lowest if pair[0] >= low]
            highest = [pair for pair in highest if pair[0] <= high]
            if not (lowest and highest):
                low, high = lowest[0][0] if lowest else low, (
                    highest[0][0] if highest else high
                )
                return low, high, passes, None, None
            for value, weight in outliers:
                count -= weight
                total -= weight * value
                sum_sq -= weight * value**2

    state = udf(clip, _CLIP_STATE_SCHEMA, useArrow=True)(
        "moments.count", "moments.sums", "moments.passes", "lowest", "highest"
    )
    state_df = summary_df.select(group_col, "moments.total", state.alias("progress"))
    return state_df.select(group_col, "total", "progress.*")
