"""Serving stores: tables with one row per key, updated through upserts."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from loadbay.operators.limits import StoreSpec
from loadbay.operators.lookup import Lookup
from loadbay.operators.upsert import (
    cast_to_stored_types,
    merge_broadcast_rows,
    merge_rows,
)
from loadbay.sources.buckets import ROWS_PER_BUCKET, Buckets
from loadbay.sources.tables import ParquetTable, Table
from loadbay.workspace import observe_metrics, scratch_tables


class UpsertResult(NamedTuple):
    """The number of rows in a batch and the number the store wrote to apply it."""

    rows_sent: int
    rows_written: int


class Store(ABC):
    """The serving store interface used by sync jobs."""

    spec: StoreSpec

    @abstractmethod
    def create_if_missing(self) -> None:
        """Create an empty store from the spec if it does not already exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored rows, including columns that no sync job writes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> UpsertResult:
        """Atomically upsert a batch, which must satisfy the spec and have one row per key.

        Columns missing from the batch keep their values and are null for new keys. The store is
        created if it does not exist. Changes are visible when this method returns.
        """

    def upsert(self, batch_df: DataFrame) -> int:
        """``apply`` a batch and return the number of rows sent."""
        return self.apply(batch_df).rows_sent


class TableStore(Store):
    """A store backed by a warehouse table.

    A ``ParquetTable`` is bucketed by key, and each batch rewrites only the affected buckets. An
    externally managed table requires a full overwrite, so a database is the better choice for
    small batches in that case.
    """

    def __init__(
        self, table: Table, spec: StoreSpec, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        self.table = table
        self.spec = spec
        self.rows_per_bucket = rows_per_bucket

    def __str__(self) -> str:
        return str(self.table)

    def create_if_missing(self) -> None:
        self.table.create_if_missing(self.spec.schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame) -> UpsertResult:
        table, key = self.table, self.spec.key
        self.create_if_missing()
        with scratch_tables(batch_df.sparkSession) as materialize:
            updates = Lookup(
                cast_to_stored_types(batch_df, table.schema()), *key, keep=materialize
            )
            if not updates.row_count:
                return UpsertResult(0, 0)
            if isinstance(table, ParquetTable):
                return UpsertResult(
                    updates.row_count, self._rewrite_buckets(table, updates)
                )
            merged_df = merge_rows(table.read(), updates.rows, key).drop("change_kind")
            return UpsertResult(updates.row_count, table.replace(merged_df))

    def _rewrite_buckets(self, table: ParquetTable, updates: Lookup) -> int:
        size = self.rows_per_bucket
        buckets = Buckets.touched_by(
            updates.rows, updates.row_count, table, updates.key, size
        )
        if buckets.are_laid_out and updates.is_broadcast:
            merged_df = merge_broadcast_rows(buckets.read(), updates)
        else:
            merged_df = merge_rows(
                buckets.read(), updates.rows, updates.key, tasks=buckets.count
            )
        merged_df, observation = observe_metrics(
            merged_df.drop("change_kind"), rows=count("*")
        )
        buckets.replace(merged_df)
        table.clean_up()
        return observation.get["rows"]
