"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.errors import SetupError
from loadbay.session import default_settings, is_local_mode
from loadbay.sources.folders import Location
from loadbay.sources.schemas import empty_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 8
_ROW_GROUP_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], Location] = {}


def _application_folder(spark: SparkSession) -> Location:
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise SetupError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    cache_key = (spark.sparkContext.applicationId, base_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Location(spark, base_dir).session_folder(
            "loadbay"
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write rows to a new directory, using small row groups so files can be split across tasks."""
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=partition_by)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Checkpoint rows to Parquet, truncating their lineage. The result survives executor loss."""
    return _written(rows, scratch_path(rows.sparkSession, "rows"), partition_by)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits.

    Within the context, each action also cleans up its shuffle files as soon as it completes, so a
    multi-step job only needs the disk space of its largest step rather than of all steps combined.
    """
    with (
        _application_folder(spark).draft_folder(keep=False) as temp_dir,
        default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS),
    ):
        yield lambda rows: _written(rows, f"{temp_dir}/{uuid.uuid4().hex[:12]}")


def _written(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame of metadata or metrics without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    if not records:
        return empty_dataframe(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on ``rows`` computes without an extra pass.

    Use this only in the write stage: Spark counts each of that stage's tasks once, while tasks in
    earlier stages are double-counted when they are rerun after executor loss.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation
