"""Tables managed by an external system: a Spark catalog or a warehouse accessed by connector."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loadbay.sources.folders import Location
from loadbay.sources.tables import Audit, Table, write_and_count
from loadbay.workspace import scratch_path


class StagedTable(Table):
    """A table that is bulk-loaded from staged Parquet files (write-audit-publish).

    Rows are written to a staging folder and audited before the table is modified, so bad input
    cannot corrupt it and a job can read the table it overwrites. Atomicity of the final write
    depends on the external system.
    """

    def replace(
        self, rows: DataFrame, *, audit: Audit | None = None, staging: str | None = None
    ) -> int:
        return self._load(rows, "overwrite", audit, staging)

    def append(self, rows: DataFrame, *, audit: Audit | None = None) -> int:
        return self._load(rows, "append", audit, None)

    def _load(
        self, rows: DataFrame, mode: str, audit: Audit | None, staging: str | None
    ) -> int:
        staging_root = Location(
            self.spark, staging or scratch_path(self.spark, "staging")
        )
        with staging_root.draft_folder(keep=False) as folder:
            row_count = write_and_count(rows, folder, audit)
            self._save(
                self.spark.read.schema(rows.schema).parquet(folder.uri).write.mode(mode)
            )
        return row_count

    @abstractmethod
    def _save(self, writer: DataFrameWriter) -> None:
        """Write the staged rows to the target table."""


class CatalogTable(StagedTable):
    """A table in the session's catalog, identified by a name like ``catalog.database.table``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.address = name.lower()

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.saveAsTable(self.name)


class ConnectorTable(StagedTable):
    """A table accessed through any Spark data source, identified by its format and options."""

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.source_format = source_format
        self._options = dict(options)
        self.address = (source_format, self._options)

    def __str__(self) -> str:
        """Describe the table without its options, which could leak credentials into logs."""
        return f"a {self.source_format} table"

    def exists(self) -> bool:
        try:
            self.read()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.source_format).options(**self._options).load()
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer.format(self.source_format).options(**self._options).save()
