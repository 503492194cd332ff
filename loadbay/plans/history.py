"""Maintain the employee version history (SCD Type 2) that a plain upsert would overwrite."""

import logging

from pyspark.sql import DataFrame

from loadbay import employees
from loadbay.operators.lookup import Lookup
from loadbay.operators.upsert import latest_per_key
from loadbay.operators.versions import collapse_to_versions
from loadbay.sources.buckets import Buckets
from loadbay.sources.tables import ParquetTable
from loadbay.workspace import scratch_tables

log = logging.getLogger(__name__)


def merge_history(
    batch_df: DataFrame, history: ParquetTable, snapshots: ParquetTable
) -> DataFrame:
    """Merge warehouse rows into a history table with ``valid_from`` and ``valid_to``.

    Versions are ordered by ``exported_at``, so a late-arriving row may split one in two. Whether
    the old values resume after it depends on later unchanged rows, so ``snapshots`` retains one
    row per id and export. Both tables are bucketed by id. Only the batch's ids are recomputed, and
    only their buckets are read and written. Batches may arrive in any order and the merge is
    idempotent, so an interrupted merge can be retried.
    """
    order_cols = employees.LOAD_ORDER
    value_cols = employees.VALUES
    valid_df = batch_df.dropna(subset=["id", "exported_at"]).select(
        "id", "exported_at", *order_cols, *value_cols
    )
    snapshots.create_if_missing(valid_df.schema)
    with scratch_tables(batch_df.sparkSession) as materialize:
        id_lookup = Lookup(valid_df.select("id").distinct(), "id", keep=materialize)
        snapshot_buckets = Buckets.touched_by(
            id_lookup.rows, id_lookup.row_count, snapshots, id_lookup.key
        )
        combined_df = id_lookup.keep_matching(snapshot_buckets.read()).unionByName(
            valid_df
        )
        snapshots_df = materialize(
            latest_per_key(combined_df, ["id", "exported_at"], order_cols, value_cols)
        )
        versions_df = collapse_to_versions(
            snapshots_df, ["id"], "exported_at", value_cols
        )

        history.create_if_missing(versions_df.schema)
        history_buckets = Buckets.touched_by(
            id_lookup.rows, id_lookup.row_count, history, id_lookup.key
        )
        for buckets, updated_df in (snapshot_buckets, snapshots_df), (
            history_buckets,
            versions_df,
        ):
            buckets.replace(
                id_lookup.drop_matching(buckets.read()).unionByName(updated_df),
                gather=True,
            )
            buckets.table.clean_up()
    log.info("renewed the versions of %d ids in %s", id_lookup.row_count, history)
    return history.read()
