"""Append streaming files and rows to tables with exactly-once semantics.

Each micro-batch is written as a table part named after the batch, so a replay overwrites it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, posexplode
from pyspark.sql.streaming import StreamingQuery

from loadbay import employees
from loadbay.functions.text import split_lines
from loadbay.operators.records import LINE_KEY, Layout, read_records
from loadbay.sources.tables import ParquetTable
from loadbay.streaming.batches import Schedule
from loadbay.workspace import run_concurrently


def land_text(
    df: DataFrame, target: ParquetTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Ingest a stream of whole files, ``(note_id, file_text)``, as numbered, timestamped lines."""
    lines_df = df.select("note_id", posexplode(split_lines(col("file_text")))).select(
        "note_id",
        (col("pos") + 1).cast("long").alias("line_no"),
        col("col").alias("value"),
        current_timestamp().alias("loaded_at"),
    )
    target.create_if_missing(lines_df.schema)
    return [
        schedule.start(
            "land", lines_df, lambda batch, name: target.append(batch, part=name)
        )
    ]


def load_with_quarantine(
    lines_df: DataFrame,
    target: ParquetTable,
    quarantine: ParquetTable,
    schedule: Schedule,
    layout: Layout = employees.LAYOUT,
) -> list[StreamingQuery]:
    """Parse record lines leniently and append them. Quarantine all other non-header lines."""

    def parse_records(df: DataFrame) -> DataFrame:
        return read_records(df, layout, keep=LINE_KEY)

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        rejected_df = batch_df.filter(layout.outcome(col("line_text")) == "dropped")
        writes = [
            lambda: target.append(parse_records(batch_df), part=batch_name),
            lambda: quarantine.append(rejected_df, part=batch_name),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    target.create_if_missing(parse_records(lines_df).schema)
    quarantine.create_if_missing(lines_df.schema)
    return [schedule.start("load", lines_df, load_batch)]


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], target: ParquetTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Append each distinct combination of ``key_cols`` once, however late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation combines duplicates before the shuffle. It tracks the first and last batch time
    for each key, and a key is new only while the two are equal. There is no watermark, so the
    state holds one entry per distinct key.
    """
    keys_df = (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new_keys(batch_df: DataFrame, batch_name: str) -> None:
        target.append(batch_df.filter("is_new").drop("is_new"), part=batch_name)

    target.create_if_missing(df.select(*key_cols).schema)
    return [schedule.start("distinct", keys_df, append_new_keys, "update")]
