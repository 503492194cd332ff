"""Expressions that compare, label and aggregate whole rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    shiftright,
    when,
    xxhash64,
)

# Hashes are summed in chunks small enough that four trillion rows cannot overflow a 64-bit sum.
_PIECE_BITS = 21


def first_true_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse an expensive expression's result.

    Spark pushes a filter below a projection by inlining the projected expression, which
    would parse each line again. It does not push a filter below a generator.
    """
    return explode(array(expr))


def exact_sum(value: Column) -> Column:
    """Sum a group's 64-bit integers without overflow; return 0 if there are none."""
    return coalesce(F.sum(value.cast("decimal(28,0)")), lit(0)).cast("decimal(38,0)")


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent checksum that is sensitive to duplicates.

    The checksum concatenates the row count with sums of two differently seeded row hashes. Sums
    are combined map-side, so no input rows are shuffled. It detects accidental corruption but is
    not cryptographically secure.
    """
    # Spark's hash skips nulls, so a null indicator is hashed with each column.
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    chunk_sums = [
        F.sum(
            shiftright(row_hash, chunk_index * _PIECE_BITS).bitwiseAND(
                2**_PIECE_BITS - 1
            )
        )
        for row_hash in (xxhash64(lit(seed), *hash_inputs) for seed in (1, 2))
        for chunk_index in range(64 // _PIECE_BITS)
    ]
    return concat_ws(":", count("*"), *chunk_sums)
