"""Incrementally maintain small aggregate tables as files arrive.

Each table serves as its own state: a micro-batch is aggregated, merged with the existing rows and
committed under the batch name. A replayed batch whose name is already committed is skipped, so
writes are idempotent. No watermark is needed, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substring_index, unix_micros
from pyspark.sql.streaming import StreamingQuery

from loadbay import employees
from loadbay.functions.dates import MINUTE, time_slot, utc_hour
from loadbay.operators.records import LENIENT, Layout
from loadbay.sources.schemas import empty_dataframe
from loadbay.sources.tables import ParquetTable
from loadbay.streaming.batches import Schedule

_HEALTH_COUNTS = (
    "line_count",
    "header_lines",
    "record_lines",
    "dropped_lines",
    "null_id_lines",
)

Transform = Callable[[DataFrame], DataFrame]


def ingest_health(
    lines: DataFrame,
    listing: DataFrame,
    target: ParquetTable,
    schedule: Schedule,
    layout: Layout = employees.LAYOUT,
) -> list[StreamingQuery]:
    """Count header, record, dropped and null-ID lines per feed and upload hour.

    Lines are pre-aggregated per file before joining the listing, so a huge file does not skew the
    join. Lines from files missing from the listing are counted under a null feed and hour.
    """
    line = col("line_text")
    outcome = col("outcome")
    record_id = LENIENT.value(
        substring_index(line, layout.delimiter, 1), layout.schema[0]
    )
    conditions = (
        lit(True),
        outcome == "header",
        outcome == "record",
        outcome == "dropped",
        (outcome == "record") & record_id.isNull(),
    )

    def aggregate(batch: DataFrame) -> DataFrame:
        per_file = batch.withColumn("outcome", layout.outcome(line)).groupBy("file_id")
        return (
            per_file.agg(
                *(count_if(c).alias(n) for n, c in zip(_HEALTH_COUNTS, conditions))
            )
            .join(listing, "file_id", "left")
            .select(
                "feed",
                utc_hour(col("uploaded_at")).alias("hour_start"),
                *_HEALTH_COUNTS,
            )
        )

    def merge(counts: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in _HEALTH_COUNTS]
        return counts.groupBy("feed", "hour_start").agg(*totals)

    return _start_incremental_aggregation(
        "health", lines, aggregate, merge, target, schedule
    )


def upload_bursts(
    uploads: DataFrame,
    target: ParquetTable,
    schedule: Schedule,
    gap_seconds: int = 30 * MINUTE,
) -> list[StreamingQuery]:
    """Sessionize each feed's uploads into bursts separated by more than ``gap_seconds``.

    Uploads in the same time slot of that length always belong to one burst, so they are
    pre-aggregated map-side. The window then sees at most one row per slot, however many uploads a
    feed has.
    """
    start_time = col("first_upload_at")
    end_time = col("last_upload_at")
    agg_exprs = (
        F.min(start_time).alias("first_upload_at"),
        F.max(end_time).alias("last_upload_at"),
        F.sum("upload_count").alias("upload_count"),
        F.max("highest_file_id").alias("highest_file_id"),
    )

    def aggregate(batch: DataFrame) -> DataFrame:
        single_upload_bursts = batch.select(
            "feed",
            col("uploaded_at").alias("first_upload_at"),
            col("uploaded_at").alias("last_upload_at"),
            lit(1).alias("upload_count"),
            col("file_id").alias("highest_file_id"),
        )
        slot = time_slot(start_time, gap_seconds).alias("slot")
        return single_upload_bursts.groupBy("feed", slot).agg(*agg_exprs).drop("slot")

    def merge(bursts: DataFrame) -> DataFrame:
        feed_window = Window.partitionBy("feed").orderBy(start_time)
        prev_end = F.max(end_time).over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros(start_time) - unix_micros(prev_end)
        return (
            bursts.withColumn("starts", gap_micros > gap_seconds * 1_000_000)
            .withColumn("burst_no", count_if("starts").over(feed_window))
            .groupBy("feed", "burst_no")
            .agg(*agg_exprs)
            .drop("burst_no")
        )

    return _start_incremental_aggregation(
        "bursts", uploads, aggregate, merge, target, schedule
    )


def _start_incremental_aggregation(
    name: str,
    stream: DataFrame,
    aggregate: Transform,
    merge: Transform,
    target: ParquetTable,
    schedule: Schedule,
) -> list[StreamingQuery]:
    def process_batch(batch: DataFrame, batch_name: str) -> None:
        if batch_name not in target.parts():
            target.replace(
                merge(aggregate(batch).unionByName(target.read())), part=batch_name
            )

    target.create_if_missing(
        aggregate(empty_dataframe(stream.sparkSession, stream.schema)).schema
    )
    return [schedule.start(name, stream, process_batch)]
