"""Hash-bucket a table by key, so that updating a few keys rewrites only a few partitions."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod

from loadbay.sources.tables import ParquetTable

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8

_BUCKET_NAME = re.compile(r"bucket-\d+-of-(\d+)-by-(.*)")


@dataclass(frozen=True)
class Buckets:
    """Table partitions (``parts``) to rewrite using a layout of ``count`` hash buckets."""

    table: ParquetTable
    key: Sequence[str]
    count: int
    parts: frozenset[str]
    are_laid_out: bool
    """Whether the partitions already use this bucket layout."""

    @classmethod
    def touched_by(
        cls,
        batch_df: DataFrame,
        batch_size: int,
        table: ParquetTable,
        key: Sequence[str],
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> "Buckets":
        """Return the buckets of an existing table that are affected by a batch's keys.

        The batch's key types must match the table's. The whole table is selected if it is not yet
        bucketed, or if the affected buckets would exceed twice their target size and the table
        needs at least twice as many buckets. A table is therefore rebucketed only when it doubles.
        """
        partitions = frozenset(table.parts())
        if num_buckets := _bucket_count(partitions, key):
            bucket_names_df = batch_df.select(_bucket(key, num_buckets)).distinct()
            affected = frozenset(name for (name,) in bucket_names_df.collect())
            if table.row_count(affected) + batch_size <= 2 * rows_per_bucket * len(
                affected
            ):
                return cls(table, key, num_buckets, affected, are_laid_out=True)
        num_needed = max(
            MIN_BUCKETS, math.ceil((table.row_count() + batch_size) / rows_per_bucket)
        )
        if num_buckets and num_needed < 2 * num_buckets:
            # These buckets are skewed by a hot key, which adding buckets would not split.
            return cls(table, key, num_buckets, affected, are_laid_out=True)
        return cls(table, key, num_needed, partitions, are_laid_out=False)

    def read(self) -> DataFrame:
        return self.table.read(self.parts)

    def replace(self, df: DataFrame, gather: bool = False) -> None:
        """Overwrite these partitions in a single commit. Other partitions keep their files."""
        self.table.replace_parts(df, _bucket(self.key, self.count), self.parts, gather)


def _bucket(key: Sequence[str], num_buckets: int) -> Column:
    """Return each row's bucket name, hashing the same way as ``repartition(num_buckets, *key)``."""
    bucket_id = pmod(F.hash(*key), num_buckets).cast("string")
    return concat(
        lit("bucket-"), bucket_id, lit(f"-of-{num_buckets}-by-{'+'.join(key)}")
    )


def _bucket_count(partitions: frozenset[str], key: Sequence[str]) -> int | None:
    """Return the bucket count, or None unless all partitions share one layout on this key."""
    layouts = {
        match and match.groups() for match in map(_BUCKET_NAME.fullmatch, partitions)
    }
    if len(layouts) != 1 or None in layouts:
        return None
    num_buckets, bucket_columns = layouts.pop()
    return int(num_buckets) if bucket_columns == "+".join(key) else None
