"""Helpers that build small inputs and compare results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.sources.dataset import TABLE_SCHEMAS
from loadbay.sources.tables import ParquetTable

LINES_SCHEMA = TABLE_SCHEMAS["roster_lines"]
LISTING_SCHEMA = TABLE_SCHEMAS["roster_files"]
WAREHOUSE_SCHEMA = TABLE_SCHEMAS["warehouse_employees"]
KEYED_STORE_SCHEMA = TABLE_SCHEMAS["keyed_store"]
LINE_REVIEWS_SCHEMA = TABLE_SCHEMAS["line_reviews"]
HEADER = "id,name,age,city,department,salary"


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, ddl), StructType.fromDDL(ddl))


def line_table(
    spark: SparkSession, files: Mapping[int, Sequence[str]], step: int = 1
) -> DataFrame:
    """Build a DataFrame from the lines of each file ID, with line numbers ``step`` apart."""
    rows = [
        (file_id, line_no * step, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINES_SCHEMA)


def loaded(
    id, name="a", age=30, city="c", department="d", salary=100, load=1, exported=None
):
    """Build a warehouse row with load ID ``load``, loaded that many days after 2024-01-01."""
    return id, name, age, city, department, salary, load, at(days=load), exported


def write_files(base_dir: Path, files: Mapping[str, str | Sequence[str]]) -> str:
    """Write each file, given as raw text or lines, to its relative path under ``base_dir``."""
    for name, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        )
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point."""


def simulate_crash_at(target: object, method: str):
    """Return a context manager that patches a method to raise ``SimulatedCrash``."""
    return mock.patch.object(target, method, side_effect=SimulatedCrash)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with an assertion that fails inside a Spark task when evaluated."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(tuple, expected_rows))
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows, treating naive timestamps as UTC."""
    with connect_duckdb(data_dir) as connection:
        rows = connection.execute(query).fetchall()
    return [
        tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert df.columns == connection.sql(query).columns
    assert_rows(df, fetch_sql_rows(data_dir, query))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NON_UTC_TIME_ZONE = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def scans_of(table: ParquetTable) -> Iterator[list[list[str]]]:
    """Yield a list that records, for each Spark action scanning ``table``, its files read."""
    scans = []
    table_dir = str(table).removeprefix("file:") + "/"

    def patch_action(target: type, method: str):
        action = getattr(target, method)

        def record_scan(self, *args, **kwargs):
            df = self._df if target is DataFrameWriter else self
            if files := [path for path in df.inputFiles() if table_dir in path]:
                scans.append(files)
            return action(self, *args, **kwargs)

        return mock.patch.object(target, method, record_scan)

    df_class = type(table.spark.range(0))
    with (
        patch_action(DataFrameWriter, "parquet"),
        patch_action(df_class, "collect"),
        patch_action(df_class, "count"),
        patch_action(df_class, "isEmpty"),
    ):
        yield scans


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()
