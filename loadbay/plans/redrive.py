"""Repair and reprocess quarantined lines without requiring the source files to be resent."""

import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, size, struct, when

from loadbay import employees
from loadbay.functions.rows import pushdown_barrier
from loadbay.functions.text import split_on
from loadbay.operators.quoting import split_quoted_fields, unquote_fields
from loadbay.operators.records import DIALECTS, LINE_KEY, STRICT, Layout
from loadbay.sources.tables import ParquetTable

log = logging.getLogger(__name__)


def redrive_quarantine(
    quarantine: ParquetTable, target: ParquetTable, layout: Layout = employees.LAYOUT
) -> DataFrame:
    """Move lines that can be repaired unambiguously from the quarantine to the target table.

    Expects the tables written by ``load_with_quarantine``. Returns the recovered records, with the
    repair strategy in ``mend``. A run interrupted between the two writes can be retried without
    creating duplicates.
    """
    quarantined_df = quarantine.read()
    part = f"after-quarantine-version-{quarantine.version()}"
    repaired_df = mended_records(quarantined_df, layout)
    appended_count = target.append(repaired_df.drop("mend"), part=part)
    remaining_count = quarantine.replace(
        quarantined_df.join(target.read([part]), list(LINE_KEY), "left_anti")
    )
    log.info(
        "moved %d records to %s; %d lines stay in %s",
        appended_count,
        target,
        remaining_count,
        quarantine,
    )
    return repaired_df


def mended_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the records that pass strict parsing with an alternative split strategy.

    The first strategy that yields the layout's field count is used: ``quoted``, which honors
    quoted fields; ``trailing``, which ignores trailing empty fields; or another of ``DIALECTS``.
    """
    line, fields = col("line_text"), col("fields")
    trimmed_line = regexp_replace(line, rf"(?:{re.escape(layout.delimiter)})++\z", "")
    splits = {
        "quoted": split_quoted_fields(line, layout),
        "trailing": layout.split(trimmed_line),
    }
    for name, delimiter in DIALECTS.items():
        if delimiter != layout.delimiter:
            splits[name] = split_on(line, delimiter)

    def try_split(strategy: str, split_fields: Column) -> Column:
        candidate = struct(lit(strategy).alias("mend"), split_fields.alias("fields"))
        return when(size(split_fields) == layout.width, candidate)

    first_match = pushdown_barrier(
        coalesce(*(try_split(*item) for item in splits.items()))
    )
    unquoted_fields = when(
        col("mend") == "quoted", unquote_fields(fields, layout)
    ).otherwise(fields)
    record = pushdown_barrier(struct(*layout.values(fields, STRICT)))
    return (
        lines.select(*LINE_KEY, first_match.alias("fit"))
        .dropna()
        .select(*LINE_KEY, "fit.*")
        .withColumn("fields", pushdown_barrier(unquoted_fields))
        .select(*LINE_KEY, "mend", record.alias("record"))
        .select(*LINE_KEY, "mend", "record.*")
        .dropna()
    )
