"""Deduplicate rows by key and upsert them into a store's existing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, broadcast, col, struct, when
from pyspark.sql.types import StructType

from loadbay.errors import SchemaMismatchError
from loadbay.operators.limits import StoreSpec, get_common_key
from loadbay.operators.lookup import Lookup
from loadbay.sources.schemas import align_to_schema


def greatest_row(columns: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate a group to its maximum row by ``columns``, as a struct of those columns.

    Nulls sort first and strings compare by code point. The maximum is partially aggregated
    map-side, so a hot key shuffles only one row per task.
    """
    row = struct(*columns)
    return F.max(row if among is None else when(among, row))


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key by ``order_cols``; ``value_cols`` break ties deterministically."""
    latest = greatest_row([*order_cols, *value_cols])
    return df.groupBy(*key).agg(latest.alias("winner")).select(*key, "winner.*")


def build_upsert_batch(
    df: DataFrame, spec: StoreSpec, order_cols: Sequence[str]
) -> DataFrame:
    """Build a store's upsert batch: the latest row per key among the rows it accepts."""
    return latest_per_key(spec.accepted(df), spec.key, order_cols, spec.values).select(
        *spec.columns
    )


def build_multi_store_batch(
    df: DataFrame, specs: Sequence[StoreSpec], order_cols: Sequence[str]
) -> DataFrame:
    """Build batches for stores that share a key in one aggregation. See ``select_store_batch``."""
    key = get_common_key(specs)
    agg_exprs = [
        greatest_row([*order_cols, *spec.values], among=spec.refusal().isNull()).alias(
            f"winner_{i}"
        )
        for i, spec in enumerate(specs)
    ]
    return df.dropna(subset=list(key)).groupBy(*key).agg(*agg_exprs)


def select_store_batch(
    multi_store_df: DataFrame, index: int, spec: StoreSpec
) -> DataFrame:
    """Extract the batch for the spec at ``index`` from a ``build_multi_store_batch`` result."""
    batch_df = multi_store_df.dropna(subset=[f"winner_{index}"]).select(
        *spec.key, f"winner_{index}.*"
    )
    return batch_df.select(*spec.columns)


def cast_to_stored_types(batch_df: DataFrame, target_schema: StructType) -> DataFrame:
    if unknown_cols := set(batch_df.columns) - set(target_schema.names):
        raise SchemaMismatchError(f"the store lacks the columns {sorted(unknown_cols)}")
    return align_to_schema(
        batch_df, StructType([target_schema[name] for name in batch_df.columns])
    )


def merge_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Return the target rows after upserting a batch, each labeled with its ``change_kind``.

    Both inputs must have one row per key. Batch columns overwrite target columns, even with null;
    other target columns are preserved, and are null for new keys. ``change_kind`` is ``insert``,
    ``update``, ``none`` (in the batch but unchanged) or ``untouched`` (not in the batch).
    Requires one shuffle by key, into ``tasks`` partitions if specified.
    """
    target = _pack_as_struct(target_df, key, "held")
    source = _pack_as_struct(cast_to_stored_types(batch_df, target_df.schema), key)
    union_df = target.unionByName(source, allowMissingColumns=True)
    agg_exprs = (any_value(side, True).alias(side) for side in ("held", "sent"))
    paired_df = (
        (union_df.repartition(tasks, *key) if tasks else union_df)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    return _resolve_merged_rows(paired_df, target_df.columns, batch_df.columns)


def merge_broadcast_rows(target_df: DataFrame, batch: Lookup) -> DataFrame:
    """Upsert like ``merge_rows``, but broadcast the batch to avoid shuffling the target."""
    key = list(batch.key)
    target = _pack_as_struct(target_df, key, "held")
    source = _pack_as_struct(batch.rows, key)
    matched_keys_df = batch.keep_matching(target_df.select(*key))
    inserts_df = source.join(broadcast(matched_keys_df), key, "left_anti").coalesce(1)
    paired_df = target.join(broadcast(source), key, "left").unionByName(
        inserts_df, allowMissingColumns=True
    )
    return _resolve_merged_rows(paired_df, target_df.columns, batch.rows.columns)


def _pack_as_struct(
    df: DataFrame, key: Sequence[str], alias: str = "sent"
) -> DataFrame:
    return df.select(*key, struct("*").alias(alias))


def _resolve_merged_rows(
    paired_df: DataFrame, target_cols: Sequence[str], source_cols: Sequence[str]
) -> DataFrame:
    target, source = col("held"), col("sent")
    change_kind = (
        when(source.isNull(), "untouched")
        .when(target.isNull(), "insert")
        .when(
            source == struct(*(target[name].alias(name) for name in source_cols)),
            "none",
        )
        .otherwise("update")
    )

    def merge_column(name: str) -> Column:
        if name in source_cols:
            return (
                when(source.isNotNull(), source[name])
                .otherwise(target[name])
                .alias(name)
            )
        return target[name].alias(name)

    return paired_df.select(
        change_kind.alias("change_kind"), *map(merge_column, target_cols)
    )
