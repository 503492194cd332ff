"""Infer a file's column order from its values, to detect swaps that positional loads miss.

Uses naive Bayes with two features per value: the value itself and its shape. Feature frequencies
for each column are learned from the warehouse. A file's scores are summed into a small
field-by-column matrix, and the column order with the highest total score is selected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadbay import employees
from loadbay.functions.text import count_occurrences
from loadbay.operators.headers import is_header_line
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import LENIENT, Layout

VALUE_BUCKETS = 2**15
"""Number of feature-hashing buckets, which bounds the model size without dropping any value."""

_CELLS_PER_CHUNK = 2**22


def infer_roles(
    lines_df: DataFrame,
    warehouse_df: DataFrame,
    layout: Layout = employees.LAYOUT,
    min_lines: int = 20,
) -> DataFrame:
    """Assign a ``column_name`` to each field of a file, using each name exactly once.

    Only non-header lines with the layout's field count are scored. Files with
    fewer than ``min_lines`` such lines are excluded.
    """
    line = col("line_text")
    is_header = is_header_line(line, layout, layout.names[:1])
    features_df = (
        lines_df.filter((layout.field_count(line) == layout.width) & ~is_header)
        .select("file_id", posexplode(layout.split(line)).alias("field", "text"))
        .withColumn("text", LENIENT.trim(col("text")))
        .select(
            "file_id",
            "field",
            posexplode(_hash_features(col("text"))).alias("clue_no", "clue"),
        )
    )
    scores = array(*(coalesce(F.sum(name), lit(0.0)) for name in layout.names))
    file_scores_df = (
        _fit_log_likelihood_ratios(warehouse_df, layout)
        .attach(features_df)
        .groupBy("file_id", "field")
        .agg(count_if(col("clue_no") == 0).alias("lines"), scores.alias("evidence"))
        .filter(col("lines") >= min_lines)
        .groupBy("file_id")
        .agg(sort_array(collect_list(struct("field", "evidence"))).alias("matrix"))
    )
    best_order = _best_column_assignment(flatten("matrix.evidence"), layout.width)
    return file_scores_df.select(
        "file_id", posexplode(best_order).alias("field", "column")
    ).select(
        "file_id",
        (col("field") + 1).alias("field_no"),
        get(lit(layout.names), "column").alias("column_name"),
    )


def _hash_features(text: Column) -> Column:
    """Hash a value and its shape: length, space count and whether a number ends in zero."""
    trailing_zero = when(
        text.between("0", ":"), text.endswith("0").cast("int")
    ).otherwise(-1)
    length, spaces = (
        least(count, lit(30))
        for count in (F.length(text), count_occurrences(text, " "))
    )
    return array(
        pmod(xxhash64(text), VALUE_BUCKETS), xxhash64(length, spaces, trailing_zero)
    )


def _fit_log_likelihood_ratios(warehouse_df: DataFrame, layout: Layout) -> Lookup:
    """Compute each feature's log-likelihood ratio per column, relative to an unseen feature."""
    # Smooth by the mean bucket count so that hash collisions are not treated as signal.
    weight = log1p(col("count") / (warehouse_df.count() / VALUE_BUCKETS + 0.5))
    strings_df = warehouse_df.select(
        *(col(name).cast("string") for name in layout.names)
    )
    weights_df = (
        strings_df.unpivot([], layout.names, "column", "text")
        .filter(col("text").isNotNull())
        .select("column", explode(_hash_features(col("text"))).alias("clue"))
        .groupBy("column", "clue")
        .count()
        .groupBy("clue")
        .agg(
            *(
                F.max(when(col("column") == name, weight)).alias(name)
                for name in layout.names
            )
        )
    )
    return Lookup(weights_df, "clue")


def _best_column_assignment(score_matrix: Column, width: int) -> Column:
    """Find the highest-scoring field-to-column assignment with bitmask dynamic programming.

    Fields are assigned in order, keeping only the best assignment for each subset of columns.
    """

    def solve_assignments(matrices: pa.Array) -> pa.Array:
        scores = matrices.flatten().to_numpy().reshape(-1, width, width)
        file_indices = np.arange(len(scores))
        best_scores = {0: np.zeros(len(file_indices))}
        last_column = np.zeros((2**width, len(file_indices)), np.int8)
        for mask in range(1, 2**width):
            columns = np.flatnonzero(mask >> np.arange(width) & 1)
            candidates = [
                best_scores[mask ^ 1 << i] + scores[:, len(columns) - 1, i]
                for i in columns
            ]
            best_scores[mask], last_column[mask] = (
                np.max(candidates, axis=0),
                columns[np.argmax(candidates, axis=0)],
            )
        order, mask = [], np.full(len(file_indices), 2**width - 1)
        for _ in range(width):
            order.insert(0, last_column[mask, file_indices].astype(np.int32))
            mask ^= 1 << order[0]
        return pa.array(list(np.transpose(order)), pa.list_(pa.int32()))

    def solve_in_chunks(matrices: pa.Array) -> pa.Array:
        chunk_size = max(_CELLS_PER_CHUNK >> width, 1)
        offsets = range(0, len(matrices), chunk_size)
        return pa.concat_arrays(
            [
                solve_assignments(matrices.slice(offset, chunk_size))
                for offset in offsets
            ]
        )

    return arrow_udf(solve_in_chunks, "array<int>")(score_matrix)
