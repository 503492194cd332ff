"""Detect duplicate uploads and changes between successive versions of a file path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, stack, struct, when

from loadbay import employees
from loadbay.functions.dates import HOUR, time_slot
from loadbay.functions.rows import content_digest
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import LINE_KEY, Layout, read_records
from loadbay.operators.running import (
    with_running_aggregate,
    with_running_aggregate_per_file,
)
from loadbay.operators.upsert import greatest_row
from loadbay.workspace import materialize


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a file with a lower id.

    An order-independent checksum finds candidates without shuffling the lines. Only files that
    share a checksum have their lines numbered for a second, order-sensitive checksum.
    """
    unordered_digests = _compute_group_digests(lines, "file_id", ["line_text"])
    duplicate_lookup = _build_duplicate_digest_lookup(unordered_digests, "file_id")
    candidate_lookup = Lookup(
        duplicate_lookup.keep_matching(unordered_digests).select("file_id"), "file_id"
    )
    numbered_lines = with_running_aggregate_per_file(
        candidate_lookup.keep_matching(lines), "position", lit(1).cast("long"), F.sum
    )
    duplicates_df = _find_duplicate_groups(
        numbered_lines, "file_id", ["position", "line_text"]
    )
    return duplicates_df.withColumnRenamed("row_count", "line_count")


def find_duplicate_loads(warehouse_df: DataFrame) -> DataFrame:
    """Find loads that appended exactly the same exported rows as a load with a lower id."""
    return _find_duplicate_groups(
        warehouse_df, "load_id", [*employees.COLUMNS, "exported_at"]
    )


def _find_duplicate_groups(
    df: DataFrame, group_col: str, content_cols: Sequence[str]
) -> DataFrame:
    digests = _compute_group_digests(df, group_col, content_cols)
    return (
        _build_duplicate_digest_lookup(digests, group_col)
        .attach(digests, "inner")
        .filter(col(group_col) != col("original"))
        .select(group_col, col("original").alias(f"original_{group_col}"), "row_count")
    )


def _compute_group_digests(
    df: DataFrame, group_col: str, content_cols: Sequence[str]
) -> DataFrame:
    agg_exprs = content_digest(content_cols).alias("digest"), count("*").alias(
        "row_count"
    )
    return materialize(df.groupBy(group_col).agg(*agg_exprs))


def _build_duplicate_digest_lookup(digests: DataFrame, group_col: str) -> Lookup:
    digest_counts = digests.groupBy("digest").agg(
        F.min(group_col).alias("original"), count("*").alias("n")
    )
    return Lookup(digest_counts.filter(col("n") > 1).drop("n"), "digest")


def diff_upload_versions(
    listing: DataFrame,
    lines: DataFrame,
    layout: Layout = employees.LAYOUT,
    key_col: str = "id",
) -> DataFrame:
    """List the keys ``added``, ``removed`` or ``changed`` between successive uploads of a path.

    Within an upload, the last line for each key is used. Each record is exploded into the version
    pairs its upload belongs to (at most two), so a single aggregation computes every diff.
    """
    versioned_lines = Lookup(_find_adjacent_uploads(listing), "file_id").attach(
        lines, "inner"
    )
    records = read_records(
        versioned_lines, layout, keep=(*LINE_KEY, "previous_id", "next_id")
    )

    def build_pair(later_col: str, earlier_col: str) -> Column:
        return struct(
            col(later_col).alias("later_id"), col(earlier_col).alias("earlier_id")
        )

    state = struct(*(name for name in layout.names if name != key_col)).alias("state")
    version_pairs = inline(
        array(build_pair("file_id", "previous_id"), build_pair("next_id", "file_id"))
    )
    is_later = col("file_id") == col("later_id")
    new_state = greatest_row(["line_no", "state"], among=is_later)["state"]
    old_state = greatest_row(["line_no", "state"], among=~is_later)["state"]
    change_kind = (
        when(old_state.isNull(), "added")
        .when(new_state.isNull(), "removed")
        .when(old_state != new_state, "changed")
    )
    return (
        records.select(*LINE_KEY, key_col, state, version_pairs)
        .dropna(subset=[key_col, "later_id", "earlier_id"])
        .groupBy("later_id", key_col, "earlier_id")
        .agg(change_kind.alias("change_kind"))
        .filter(col("change_kind").isNotNull())
        .withColumnsRenamed({"later_id": "file_id", "earlier_id": "previous_file_id"})
    )


def _find_adjacent_uploads(listing: DataFrame) -> DataFrame:
    """Return the previous and next upload of the same path for each upload that has either."""
    order_cols = ("uploaded_at", "file_id")
    with_previous_df = with_running_aggregate(
        listing.select("file_path", *order_cols),
        "previous",
        struct(*order_cols),
        F.max,
        group=["file_path"],
        order=order_cols,
        block=time_slot(col("uploaded_at"), HOUR),
        include_current=False,
    ).filter(col("previous").isNotNull())
    current_id = col("file_id")
    previous_id = col("previous.file_id")
    null_id = lit(None).cast("long")
    adjacency_rows = stack(
        lit(2), current_id, previous_id, null_id, previous_id, null_id, current_id
    )
    return (
        with_previous_df.select(
            adjacency_rows.alias("file_id", "previous_id", "next_id")
        )
        .groupBy("file_id")
        .agg(
            F.max("previous_id").alias("previous_id"), F.max("next_id").alias("next_id")
        )
    )
