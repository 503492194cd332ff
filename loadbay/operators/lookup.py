"""Many-to-one lookup joins that handle skewed join keys."""

import operator
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from loadbay.session import broadcast_threshold, shuffle_partitions
from loadbay.workspace import materialize, observe_metrics

_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8
_MAX_CACHED_COUNTS = 64

_input_count_cache: dict[tuple, dict[int, int]] = {}


class Lookup:
    """A lookup table with at most one row per key, materialized once and sized during the write.

    If its size is within ``spark.sql.autoBroadcastJoinThreshold``, joins broadcast it and the
    other side is not shuffled. Otherwise both sides are shuffled, and each hot key is salted
    across tasks in proportion to its row count. Detecting hot keys takes an extra pass over the
    input, unless the caller supplies them as ``hot_keys``.
    Joins are null-safe: a null key matches a null key.
    """

    def __init__(
        self,
        rows: DataFrame,
        *key: str,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ):
        row_bytes = (
            _estimate_bytes(struct(*rows.columns), rows.schema) + _ROW_OVERHEAD_BYTES
        )
        rows, metrics = observe_metrics(
            rows, row_count=F.count("*"), size=F.sum(row_bytes)
        )
        self.key = key
        self.rows = keep(rows)
        self.row_count: int = metrics.get["row_count"]
        self.size_bytes: int = metrics.get["size"] or 0

    @property
    def is_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_threshold(self.rows.sparkSession)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns onto ``rows``; ``inner`` drops unmatched rows."""
        return self._join(rows, how)

    def keep_matching(
        self, rows: DataFrame, hot_keys: "HotKeys | None" = None
    ) -> DataFrame:
        """Return the rows whose key is in the lookup (left semi join)."""
        return self._join(rows, "left_semi", hot_keys)

    def drop_matching(
        self, rows: DataFrame, hot_keys: "HotKeys | None" = None
    ) -> DataFrame:
        """Return the rows whose key is not in the lookup (left anti join)."""
        return self._join(rows, "left_anti", hot_keys)

    def _join(
        self, rows: DataFrame, how: str, hot_keys: "HotKeys | None" = None
    ) -> DataFrame:
        if self.is_broadcast:
            return _join_null_safe(rows, broadcast(self.rows), self.key, how)
        return (hot_keys or HotKeys(rows, *self.key)).join(rows, self.rows, how)


class HotKeys:
    """Detects and salts skewed keys that would overload a task in a shuffle.

    Key counts are computed lazily and cached for later joins on the same input and key. Stale
    counts affect performance but not correctness. To use precomputed counts, pass one row per key
    and set ``count`` to the name of the count column.
    """

    def __init__(self, rows: DataFrame, *key: str, count: str | None = None):
        self._rows = rows
        self._count = count
        self.key = key

    @classmethod
    def of_unique(cls, rows: DataFrame, *key: str) -> "HotKeys":
        """Create an instance for rows with unique keys. No key is hot, so counting is skipped."""
        hot_keys = cls(rows, *key)
        hot_keys.slices = {}
        return hot_keys

    @cached_property
    def slices(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, by key hash.

        A bucket holds half an average partition's rows, and a key is hot if it needs more than one.
        The driver therefore collects fewer than twice as many keys as there are shuffle partitions.
        """
        num_partitions = shuffle_partitions(self._rows.sparkSession)
        cache_key = self._rows.semanticHash(), self.key, self._count, num_partitions
        if (cached := _input_count_cache.get(cache_key)) is not None:
            return cached
        key_hash = xxhash64(*self.key).alias("key_hash")
        if self._count:
            counts_df = self._rows.select(key_hash, col(self._count).alias("count"))
        else:
            counts_df = self._rows.groupBy(key_hash).count()
        bucket_size = counts_df.agg(F.sum("count") / num_partitions / 2).scalar()
        num_buckets = ceil(col("count") / greatest(bucket_size, lit(1))).alias("slices")
        buckets = dict(
            counts_df.select("key_hash", num_buckets)
            .filter(col("slices") > 1)
            .collect()
        )
        if len(_input_count_cache) >= _MAX_CACHED_COUNTS:
            _input_count_cache.clear()
        return _input_count_cache.setdefault(cache_key, buckets)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Sort-merge join to a table with one row per key, salting any hot keys."""
        if not self.slices:
            return _join_null_safe(rows, lookup_df.hint("merge"), self.key, how)
        replicated_df = self.repeat(lookup_df).hint("merge")
        return _join_null_safe(
            self.scatter(rows), replicated_df, (*self.key, "salt"), how
        ).drop("salt")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a ``salt`` column that distributes each hot key's rows across its buckets."""
        num_buckets = self._slices_of_row()
        # The partition ID spreads out identical rows and is stable across task retries.
        salt = pmod(xxhash64(spark_partition_id(), *rows.columns), num_buckets)
        return rows.withColumn(
            "salt", when(num_buckets > 1, salt).otherwise(0).cast("int")
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``salt`` value that ``scatter`` can assign to its key."""
        return rows.withColumn(
            "salt", explode(sequence(lit(0), self._slices_of_row() - 1))
        )

    def _slices_of_row(self) -> Column:
        buckets = self.slices
        key_hash = xxhash64(*self.key)
        if not buckets:
            return lit(1)
        bucket_map = map_from_arrays(
            lit(list(buckets)).cast("array<long>"), lit(list(buckets.values()))
        )
        return when(key_hash.isin(*buckets), bucket_map[key_hash]).otherwise(1)


def _join_null_safe(
    left: DataFrame, right: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    aliases = {name: f"matched_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            operator.add,
            (_estimate_bytes(value[f.name], f.dataType) for f in data_type),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("long") + _SLOT_BYTES
    if isinstance(data_type, AtomicType):
        return lit(_SLOT_BYTES)
    return _estimate_bytes(to_json(value), StringType()) * _SLOT_BYTES
