"""Incrementally load uploads from a landing folder.

A *listing* has one row per upload: ``file_id``, ``file_path`` and ``uploaded_at``. A *ledger*
table tracks which uploads have been loaded. Each job commits to its target before its ledger,
and a run interrupted between the two commits is safe to retry.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, trunc

from loadbay import employees
from loadbay.functions.dates import utc_day
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import LINE_KEY, Layout, read_records
from loadbay.operators.upsert import latest_per_key
from loadbay.sources.tables import ParquetTable
from loadbay.workspace import observe_metrics

log = logging.getLogger(__name__)


def load_new_uploads(
    listing: DataFrame,
    lines: DataFrame,
    target: ParquetTable,
    ledger: ParquetTable,
    run_no: int,
    layout: Layout = employees.LAYOUT,
) -> int:
    """Append records from listed uploads not yet in the ledger and return the appended count."""
    # Name the part after the ledger version so a retry rewrites it instead of adding a duplicate.
    part = f"after-ledger-version-{ledger.version()}"
    pending = listing.select("file_id")
    if ledger.exists():
        pending = pending.join(ledger.read(), "file_id", "left_anti")
    uploads, upload_lines = _select_upload_lines(
        pending.withColumn("run_no", lit(run_no)), lines
    )
    if uploads.row_count == 0 and target.exists():
        return 0
    records = read_records(upload_lines, layout, keep=(*LINE_KEY, "run_no"))
    rows_written = target.append(
        records.select(*LINE_KEY, *layout.names, "run_no"), part=part
    )
    ledger.append(uploads.rows)
    log.info(
        "run %d appended %d rows of %d uploads", run_no, rows_written, uploads.row_count
    )
    return rows_written


def load_latest_uploads(
    listing: DataFrame,
    lines: DataFrame,
    target: ParquetTable,
    ledger: ParquetTable,
    layout: Layout = employees.LAYOUT,
) -> int:
    """Replace each path's records with its latest upload and return the number of changed paths.

    Rows are replaced atomically. The table is partitioned by ``upload_week``, and only affected
    partitions are rewritten. An upload older than the one already loaded is ignored.
    """
    loaded_uploads = ledger.read() if ledger.exists() else listing.limit(0)
    columns = ("file_path", "uploaded_at", "file_id")
    candidates = listing.select(*columns, lit(False).alias("is_loaded")).union(
        loaded_uploads.select(*columns, lit(True))
    )
    latest = latest_per_key(
        candidates, ["file_path"], ["uploaded_at", "file_id"], ["is_loaded"]
    )
    pending, observation = observe_metrics(
        latest.filter(~col("is_loaded")).select(
            *columns, _upload_week().alias("upload_week")
        ),
        weeks=collect_set(col("upload_week").cast("string")),
    )
    uploads, upload_lines = _select_upload_lines(pending, lines)
    if uploads.row_count == 0 and target.exists():
        return 0

    records = read_records(
        upload_lines, layout, keep=("upload_week", "file_path", *LINE_KEY)
    )
    affected_weeks = set(observation.get["weeks"])
    if target.exists():
        changed_paths = Lookup(uploads.rows.select("file_path"), "file_path")
        outdated = changed_paths.keep_matching(
            target.read().select("file_path", "upload_week").distinct()
        )
        affected_weeks |= {
            str(week) for (week,) in outdated.select("upload_week").distinct().collect()
        }
        records = records.unionByName(
            changed_paths.drop_matching(target.read(affected_weeks))
        )
    target.replace_parts(records, col("upload_week"), drop=affected_weeks)
    ledger.append(uploads.rows.select(*columns))
    log.info(
        "loaded %d paths by rewriting %d weeks of %s",
        uploads.row_count,
        len(affected_weeks),
        target,
    )
    return uploads.row_count


def _upload_week() -> Column:
    return trunc(utc_day(col("uploaded_at")), "week")


def _select_upload_lines(
    uploads: DataFrame, lines: DataFrame
) -> tuple[Lookup, DataFrame]:
    """Materialize the uploads as a lookup and return it with the matching lines.

    File ids mostly increase over time, so a range filter lets the scan skip older data.
    """
    uploads, bounds = observe_metrics(
        uploads, lowest=F.min("file_id"), highest=F.max("file_id")
    )
    lookup = Lookup(uploads, "file_id")
    in_range = col("file_id").between(
        lit(bounds.get["lowest"]), lit(bounds.get["highest"])
    )
    return lookup, lookup.attach(lines.filter(in_range), "inner")
