"""Loads that account for every line instead of dropping it or failing the run.

They read a *line table*, ``(file_id, line_no, line_text)``, so that every loaded row and error
can be traced to its source line.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loadbay import employees
from loadbay.errors import RowCountMismatchError
from loadbay.operators.headers import parse_by_header
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import (
    LINE_KEY,
    STRICT,
    Layout,
    judge_strictly,
    read_records,
)
from loadbay.operators.transforms import encode_lines
from loadbay.sources.tables import Table
from loadbay.workspace import cached, materialize, observe_metrics

log = logging.getLogger(__name__)


def load_with_quarantine(
    lines: DataFrame,
    target: Table,
    quarantine: Table,
    layout: Layout = employees.LAYOUT,
) -> DataFrame:
    """Load the lines that pass strict parsing and quarantine the rest with a rejection reason.

    Both tables are staged first and committed only if their combined row count matches the input.
    Returns the quarantined rows.
    """
    is_valid = col("reason").isNull()
    input_df, input_metrics = observe_metrics(lines, lines=count("*"))
    rejected_df = (
        judge_strictly(input_df, layout)
        .filter(~is_valid)
        .select(*LINE_KEY, "reason", "line_text")
    )
    valid_df = (
        judge_strictly(lines, layout).filter(is_valid).select(*LINE_KEY, *layout.names)
    )
    rejected_df, rejected_metrics = observe_metrics(rejected_df, rows=count("*"))
    valid_df, loaded_metrics = observe_metrics(valid_df, rows=count("*"))

    def reconcile_row_counts() -> None:
        if (
            loaded_metrics.get["rows"] + rejected_metrics.get["rows"]
            != input_metrics.get["lines"]
        ):
            raise RowCountMismatchError(
                f"read {input_metrics.get['lines']} lines, but loaded {loaded_metrics.get['rows']} "
                f"and set aside {rejected_metrics.get['rows']}"
            )

    rejected_count = quarantine.replace(
        rejected_df, audit=lambda: target.replace(valid_df, audit=reconcile_row_counts)
    )
    loaded_count = loaded_metrics.get["rows"]
    log.info("loaded %d rows and set aside %d lines", loaded_count, rejected_count)
    return quarantine.read()


def load_whole_files(
    lines: DataFrame,
    listing_df: DataFrame,
    target: Table,
    layout: Layout = employees.LAYOUT,
) -> DataFrame:
    """Load each file all-or-nothing in strict mode, so one invalid file does not block the rest.

    Returns a report with one row per file in ``lines`` or ``listing_df``. Its ``status`` is
    ``loaded``, ``failed`` or ``empty`` (no record lines).
    """
    is_invalid = col("reason").startswith("bad_")
    report_df = materialize(
        judge_strictly(lines, layout)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("reason").isNull() | is_invalid).alias("record_lines"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        )
    )
    has_failed = col("bad_lines") > 0
    failed_files = Lookup(report_df.filter(has_failed).select("file_id"), "file_id")
    loaded_count = target.replace(
        read_records(failed_files.drop_matching(lines), layout, STRICT, keep=LINE_KEY)
    )
    log.info(
        "loaded %d rows into %s; %d files failed",
        loaded_count,
        target,
        failed_files.row_count,
    )

    status = when(has_failed, "failed").when(col("record_lines") == 0, "empty")
    return (
        report_df.join(listing_df.select("file_id"), "file_id", "full")
        .fillna(0, ["line_count", "record_lines", "bad_lines"])
        .select(
            "file_id",
            status.otherwise("loaded").alias("status"),
            *report_df.columns[1:],
            when(has_failed, 0).otherwise(col("record_lines")).alias("rows_loaded"),
        )
    )


def load_by_header(
    lines: DataFrame,
    target: Table,
    quarantine: Table,
    layout: Layout = employees.LAYOUT,
    markers: Sequence[str] = ("id", "name"),
) -> DataFrame:
    """Load files with reordered, extra or missing columns by matching header names.

    A header is any line with a field for each of ``markers``. Lines whose field count differs
    from their header's are quarantined.
    """
    is_valid = col("misfit_text").isNull()
    with cached(parse_by_header(lines, layout, markers)) as parsed_df:
        rejected_df = parsed_df.filter(~is_valid).select(
            *LINE_KEY, col("misfit_text").alias("line_text")
        )
        rejected_count = quarantine.replace(rejected_df)
        loaded_count = target.replace(parsed_df.filter(is_valid).drop("misfit_text"))
    log.info("loaded %d rows and set aside %d lines", loaded_count, rejected_count)
    return target.read()


def export_json_lines(
    lines: DataFrame, output_folder: str, layout: Layout = employees.LAYOUT
) -> DataFrame:
    """Write the record lines to a new folder as JSON Lines, and return each line's JSON."""
    encoded_df = encode_lines(lines, layout)
    encoded_df.select("json_text").write.text(output_folder)
    return encoded_df
