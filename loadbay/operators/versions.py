"""Collapse timestamped record snapshots into a version history (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from loadbay.operators.running import with_range_buckets


def collapse_to_versions(
    snapshots_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and run of equal values, with ``valid_from`` and ``valid_to``.

    ``snapshots_df`` must have one row per key and timestamp. To avoid sorting all rows of a hot
    key in one task, versions are first computed within range buckets of roughly equal row count,
    however close their timestamps are. Only a bucket's first and last versions can depend on other
    buckets, so only those are then sorted per key.
    """
    df = snapshots_df.select(
        *key, struct(*value_cols).alias("state"), col(time_col).alias("valid_from")
    )
    df = with_range_buckets(df, *key, "valid_from").withColumnRenamed(
        "range_no", "slot"
    )
    bucket_window = Window.partitionBy(*key, "slot").orderBy("valid_from")
    bucket_versions_df = (
        df.withColumn("starts", _differs_from_previous(bucket_window))
        .filter("starts")
        .withColumn("valid_to", lead("valid_from").over(bucket_window))
        .withColumn("opens_slot", row_number().over(bucket_window) == 1)
    )
    is_boundary = col("opens_slot") | col("valid_to").isNull()

    # A bucket's first row may continue an earlier version, but still supplies its end time.
    key_window = Window.partitionBy(*key)
    is_new_version = ~col("opens_slot") | _differs_from_previous(
        key_window.orderBy("valid_from")
    )
    next_change = when(col("starts"), col("valid_from")).otherwise(col("valid_to"))
    lookahead_window = key_window.orderBy(desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_df = (
        bucket_versions_df.filter(is_boundary)
        .withColumn("starts", is_new_version)
        .withColumn(
            "valid_to", coalesce("valid_to", F.min(next_change).over(lookahead_window))
        )
        .filter("starts")
    )
    versions_df = bucket_versions_df.filter(~is_boundary).unionByName(boundary_df)
    return versions_df.select(*key, "state.*", "valid_from", "valid_to")


def _differs_from_previous(window: WindowSpec) -> Column:
    return ~col("state").eqNullSafe(lag("state").over(window))
