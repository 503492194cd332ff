"""Load files into the warehouse, copy the table and sync the copy to every serving store.

Every task is idempotent: a retried append detects its rows by the run's unique load timestamp,
the insert only populates an empty copy, and syncs are safe to repeat. An interrupted run can
therefore be resumed from any point by restarting it with the same run id. The copy is shared
between runs, so it is verified, and reloaded if necessary, before a sync.
"""

import json
import logging
import uuid
import zlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import cache, partial, reduce
from hashlib import sha256
from time import sleep, time_ns
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from loadbay.errors import SetupError
from loadbay.operators.transforms import LineTransform
from loadbay.plans.copies import clone_empty
from loadbay.plans.loads import LENIENT_EMPLOYEES, typed_records
from loadbay.plans.syncs import SharedSource
from loadbay.sources.folders import Location
from loadbay.sources.schemas import read_descriptor
from loadbay.sources.stores import Store
from loadbay.sources.tables import ParquetTable, Table
from loadbay.sources.text import (
    Paths,
    digits_of_name,
    file_path,
    packing_small_files,
    read_lines,
)
from loadbay.workspace import local_dataframe

log = logging.getLogger(__name__)

Metrics = dict[str, int]


@dataclass(frozen=True)
class Target:
    """A named serving store and the quarantine table for its rejected rows."""

    name: str
    store: Store
    quarantine: ParquetTable


@dataclass(frozen=True)
class Replication:
    """Source and target configuration for a replication job.

    ``load_id`` derives a file's id from its path; the file with the higher id takes precedence. A
    multi-file run fails if a file has no id, or if ids are duplicated and ``files_share_loads``
    is not set.

    If the copy is a Parquet table, the deduplicated rows are checkpointed in ``saved_winners``
    until every store is synced, so a restart does not have to recompute them.
    """

    file_pattern: Paths
    schema_file: str
    warehouse: Table
    copy: Table
    targets: Sequence[Target]
    transform: LineTransform = LENIENT_EMPLOYEES
    load_id: Callable[[Column], Column] = digits_of_name
    files_share_loads: bool = False
    saved_winners: ParquetTable | None = None


class Journal:
    """A persistent log of each run's completed tasks, stored as one small file per task."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)

    def figures_of(self, run_id: str, task_name: str) -> Metrics | None:
        """Return a task's metrics, or ``None`` if the run has not completed it."""
        entry = self._entry(run_id, task_name)
        return json.loads(entry.read_text()) if entry.exists() else None

    def record(self, run_id: str, task_name: str, metrics: Metrics) -> None:
        self._entry(run_id, task_name).create_text(json.dumps(metrics))

    def _entry(self, run_id: str, task_name: str) -> Location:
        return (
            self.folder
            / f"run-{quote(run_id, safe='')}/{quote(task_name, safe='')}.json"
        )


def replicate(
    job: Replication,
    journal: Journal,
    run_id: str | None = None,
    *,
    retries: int = 1,
    retry_delay_seconds: float = 120,
) -> dict[str, Metrics]:
    """Execute the run's pending tasks in order and return the metrics of all its tasks.

    The run aborts if a task exhausts its retries.
    """
    run_id = run_id or uuid.uuid4().hex
    task_metrics = {}
    get_source = cache(
        lambda: _prepare_and_verify_copy(job, task_metrics["copy"]["rows_written"])
    )
    tasks = {
        "append": partial(_append_to_warehouse, job, journal, run_id),
        "clone": partial(_clone, job),
        "copy": partial(_copy, job),
        **{
            f"sync_{target.name}": partial(_sync, get_source, target)
            for target in job.targets
        },
    }
    for name, task in tasks.items():
        metrics = journal.figures_of(run_id, name)
        if metrics is None:
            metrics = _with_retries(name, task, retries, retry_delay_seconds)
            journal.record(run_id, name, metrics)
        log.info("run %s has finished %s: %s", run_id, name, metrics)
        task_metrics[name] = metrics
    if job.saved_winners and job.saved_winners.parts():
        _discard_saved_batches(job.saved_winners)
    return task_metrics


def read_serving_stores(targets: Sequence[Target]) -> DataFrame:
    """Union the synced columns of all stores, with a ``store`` column naming each row's source."""
    store_dfs = [
        target.store.read().select(
            lit(target.name).alias("store"), *target.store.spec.columns
        )
        for target in targets
    ]
    return reduce(DataFrame.unionByName, store_dfs)


def _with_retries(
    name: str, task: Callable[[], Metrics], retries: int, delay: float
) -> Metrics:
    for _ in range(retries):
        try:
            return task()
        except Exception:
            log.exception("%s failed; trying again in %g seconds", name, delay)
            sleep(delay)
    return task()


def _append_to_warehouse(job: Replication, journal: Journal, run_id: str) -> Metrics:
    spark = job.warehouse.spark
    warehouse = job.warehouse
    saved_timestamp = journal.figures_of(run_id, "stamp")
    timestamp = saved_timestamp or {"micros": _next_load_micros(warehouse, run_id)}
    loaded_at = timestamp_micros(lit(timestamp["micros"]))
    part = f"load-{timestamp['micros']}"
    if not saved_timestamp:
        journal.record(run_id, "stamp", timestamp)
    elif warehouse.exists():
        if rows_written := _count_loaded_rows(warehouse, part, loaded_at):
            return {"rows_written": rows_written}

    lines = _with_load_ids(read_lines(spark, job.file_pattern), job)
    records, audit = typed_records(
        lines, read_descriptor(spark, job.schema_file), job.transform
    )
    time_columns = {"loaded_at": loaded_at, "exported_at": lit(None).cast("timestamp")}
    options = {"part": part} if isinstance(warehouse, ParquetTable) else {}
    with packing_small_files(spark):
        return {
            "rows_written": warehouse.append(
                records.withColumns(time_columns), audit=audit, **options
            )
        }


def _count_loaded_rows(warehouse: Table, part: str, loaded_at: Column) -> int:
    """Count a load's rows, scanning the table only if the load has no dedicated part."""
    if isinstance(warehouse, ParquetTable) and part in warehouse.parts():
        return warehouse.row_count([part])
    return warehouse.read().filter(col("loaded_at") == loaded_at).count()


def _with_load_ids(lines: DataFrame, job: Replication) -> DataFrame:
    """Add ``load_id``, validating the ids from the scan's file listing before opening any file."""
    files = [{"uri": uri} for uri in lines.inputFiles()]
    if len(files) > 1:
        path_col = file_path(col("uri"))
        listing = local_dataframe(lines.sparkSession, files, "uri string")
        paths, load_ids = listing.select(
            path_col, job.load_id(path_col).cast("long")
        ).toArrow()
        path_by_id = {}
        for path, load_id in zip(paths.to_pylist(), load_ids.to_pylist(), strict=True):
            if load_id is None:
                raise SetupError(f"{path} has no load id")
            if (
                path_by_id.setdefault(load_id, path) != path
                and not job.files_share_loads
            ):
                raise SetupError(
                    f"{path} and {path_by_id[load_id]} share the load id {load_id}"
                )
    return lines.withColumn(
        "load_id", coalesce(job.load_id(file_path()).cast("long"), lit(0))
    )


def _next_load_micros(warehouse: Table, run_id: str) -> int:
    """Return the next load timestamp in microseconds, normally the current time.

    New rows must take precedence in upserts, so under clock skew it falls just after the latest
    load. The offset is hashed from the run id so an interrupted run and the next do not collide.
    """
    now_micros = time_ns() // 1000
    if not warehouse.exists():
        return now_micros
    (latest_micros,) = warehouse.read().agg(unix_micros(F.max("loaded_at"))).first()
    return max(
        now_micros, (latest_micros or 0) + 1 + zlib.crc32(run_id.encode()) % 1_000_000
    )


def _clone(job: Replication) -> Metrics:
    clone_empty(job.warehouse, job.copy)
    return {"rows_written": 0}


def _copy(job: Replication) -> Metrics:
    row_count = (
        job.copy.row_count()
        if isinstance(job.copy, ParquetTable)
        else job.copy.read().count()
    )
    return {"rows_written": row_count or job.copy.append(job.warehouse.read())}


def _prepare_and_verify_copy(job: Replication, rows_copied: int) -> SharedSource:
    """Prepare the copy for all stores, reloading it if another run has since truncated it."""
    source = _prepare_copy(job)
    if source.rows_read >= rows_copied:
        return source
    log.warning(
        "%s has %d of %d rows; refilling it", job.copy, source.rows_read, rows_copied
    )
    job.copy.replace(job.warehouse.read())
    return _prepare_copy(job)


def _prepare_copy(job: Replication) -> SharedSource:
    copy_df = job.copy.read()
    checkpoint = job.saved_winners
    specs = [target.store.spec for target in job.targets]
    if not (checkpoint and isinstance(job.copy, ParquetTable)):
        return SharedSource(copy_df, specs)
    # Committed files are immutable, so the same files and specs yield the same deduplicated rows.
    fingerprint = sha256(
        repr((sorted(copy_df.inputFiles()), specs)).encode()
    ).hexdigest()

    def checkpoint_once(deduplicated: DataFrame) -> DataFrame:
        if fingerprint not in checkpoint.parts():
            checkpoint.replace(deduplicated, part=fingerprint)
        return checkpoint.read()

    return SharedSource(copy_df, specs, keep_winners=checkpoint_once)


def _discard_saved_batches(checkpoint: ParquetTable) -> None:
    checkpoint.clear(checkpoint.schema())
    checkpoint.clean_up(retention=timedelta(0))
    if stale_folders := checkpoint.superseded_folders():
        log.warning(
            "the winners of stopped runs remain in the unused folders %s", stale_folders
        )


def _sync(source: Callable[[], SharedSource], target: Target) -> Metrics:
    return asdict(source().sync(target.store, target.quarantine))
