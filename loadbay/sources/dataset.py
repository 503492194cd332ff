"""A staff dataset: a folder with one Parquet table, ``<name>.parquet``, for each name below."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
_EMPLOYEE_SCHEMA = (
    "id bigint, name string, age bigint, city string, department string, salary bigint"
)
_WAREHOUSE_SCHEMA = f"{_EMPLOYEE_SCHEMA}, load_id bigint, loaded_at timestamp_ltz, exported_at timestamp_ltz"

TABLE_SCHEMAS = {
    "roster_lines": _LINES_SCHEMA,
    "roster_files": "file_id bigint, file_path string, feed string, uploaded_at timestamp_ltz",
    "export_lines": _LINES_SCHEMA,
    "note_files": "note_id bigint, file_path string, uploaded_at timestamp_ltz, file_text string",
    "schema_files": "schema_id bigint, schema_json string",
    "json_records": "record_id bigint, schema_id bigint, payload string",
    "warehouse_employees": _WAREHOUSE_SCHEMA,
    "warehouse_copy": _WAREHOUSE_SCHEMA,
    "keyed_store": f"{_EMPLOYEE_SCHEMA}, badge string",
    "relational_store": (
        "id bigint, name string, age int, city string, department string, salary int"
    ),
    "line_reviews": "review_id bigint, file_id bigint, line_no bigint, is_record boolean",
}

FILES_PER_BATCH = 1000


class Dataset:
    """Reads the tables of a staff dataset with explicit schemas, avoiding schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str, columns: Sequence[str] | None = None) -> StructType:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        return (
            schema
            if columns is None
            else StructType([schema[column] for column in columns])
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a streaming DataFrame that also picks up newly added files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
