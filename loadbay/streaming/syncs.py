"""Sync serving stores from a stream without letting late rows overwrite newer ones.

The stores do not track row versions. Instead, the streaming state holds the latest row per key,
and each micro-batch upserts that row for every key in the batch. Upserts are idempotent, so a
batch interrupted between two stores can safely be replayed.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.streaming import StreamingQuery

from loadbay import employees
from loadbay.operators.records import LINE_KEY, Layout, read_records
from loadbay.operators.upsert import select_store_batch, build_multi_store_batch
from loadbay.plans.replication import Target
from loadbay.session import default_settings
from loadbay.sources.tables import ParquetTable
from loadbay.streaming.batches import Schedule
from loadbay.workspace import cached, run_concurrently

# A task only sorts by part once it has this many files open, so writing two parts avoids the sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def upsert_latest(
    rows: DataFrame,
    targets: Sequence[Target],
    schedule: Schedule,
    order: Sequence[str] = employees.EXPORT_ORDER,
    archive: ParquetTable | None = None,
) -> list[StreamingQuery]:
    """Upsert the latest row per key, by ``order``, into stores that share the same key.

    A second query appends each store's rejected rows to its quarantine table, and all rows to
    ``archive`` if one is given.
    """
    latest = build_multi_store_batch(
        rows, [target.store.spec for target in targets], order
    )
    for target in targets:
        target.store.create_if_missing()
        target.quarantine.create_if_missing(target.store.spec.refused(rows).schema)
    if archive:
        archive.create_if_missing(rows.schema)

    def archive_and_quarantine(batch: DataFrame, batch_name: str) -> None:
        if archive:
            batch = _archive_batch(batch, batch_name, archive, targets)
        writes = [
            partial(
                target.quarantine.append,
                target.store.spec.refused(batch),
                part=batch_name,
            )
            for target in targets
        ]
        run_concurrently(batch.sparkSession, writes)

    def upsert_batch(batch: DataFrame, _batch_name: str) -> None:
        # Without caching, every action on the batch would reload and update the streaming state.
        with cached(batch) if len(targets) > 1 else nullcontext(batch) as updates:
            for index, target in enumerate(targets):
                target.store.upsert(
                    select_store_batch(updates, index, target.store.spec)
                )

    return [
        schedule.start("keep", rows, archive_and_quarantine),
        schedule.start("send", latest, upsert_batch, "update"),
    ]


def replicate(
    lines: DataFrame,
    warehouse: ParquetTable,
    targets: Sequence[Target],
    schedule: Schedule,
    layout: Layout = employees.LAYOUT,
) -> list[StreamingQuery]:
    """Parse incoming lines leniently, append them to the warehouse and upsert them into stores.

    The record from the last line of the latest file takes precedence, regardless of arrival order.
    """
    records = read_records(lines, layout, keep=LINE_KEY)
    return upsert_latest(records, targets, schedule, order=LINE_KEY, archive=warehouse)


def _archive_batch(
    batch: DataFrame, batch_name: str, archive: ParquetTable, targets: Sequence[Target]
) -> DataFrame:
    """Archive a batch in a single commit and return the rows rejected by any store.

    Rejected rows go into a separate part, so the quarantine writes do not scan the other rows.
    """
    rejected_part = f"{batch_name}-refused"
    is_rejected = coalesce(
        *(target.store.spec.refusal() for target in targets)
    ).isNotNull()
    part_col = when(is_rejected, rejected_part).otherwise(batch_name)
    with default_settings(batch.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        archive.replace_parts(batch, part_col, drop=[batch_name, rejected_part])
    return archive.read([rejected_part])
