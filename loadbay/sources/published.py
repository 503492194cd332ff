"""A Parquet table exposed to SQL queries through a catalog view."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadbay.sources.folders import escape_glob
from loadbay.sources.schemas import quoted_name
from loadbay.sources.tables import ParquetTable, Version


class PublishedTable(ParquetTable):
    """A ``ParquetTable`` with a catalog view over its current parts.

    The view can be queried without this library. Each commit redefines it in a single catalog
    operation, so readers always see a complete version. If that fails, the commit is rolled back.
    """

    def __init__(self, spark: SparkSession, folder: str, view_name: str):
        super().__init__(spark, folder)
        self.view = ".".join(map(quoted_name, view_name.split(".")))

    def _publish(self, version: Version) -> None:
        previous = self._current()
        super()._publish(version)
        try:
            # CREATE OR REPLACE would drop the view first.
            command = "ALTER" if self.spark.catalog.tableExists(self.view) else "CREATE"
            self.spark.sql(f"{command} VIEW {self.view} AS {self._definition(version)}")
        except BaseException:
            schema = previous.schema or version.schema
            super()._publish(Version(version.number + 1, schema, previous.parts))
            raise

    def _definition(self, version: Version) -> str:
        def build_select(part_schema: StructType) -> str:
            columns = (
                f"CAST({quoted_name(f.name) if f.name in part_schema.names else 'NULL'} "
                f"AS {f.dataType.simpleString()}) AS {quoted_name(f.name)}"
                for f in version.schema
            )
            return f"SELECT {', '.join(columns)}"

        def build_globs(folders: list[str]) -> list[str]:
            """Combine managed folders into one glob so the query plan does not grow per folder."""
            root = f"{self.folder}/"
            managed = [
                escape_glob(f.removeprefix(root)) for f in folders if f.startswith(root)
            ]
            external = [f for f in folders if not f.startswith(root)]
            return external + (
                [f"{escape_glob(root)}{{{','.join(managed)}}}"] if managed else []
            )

        scans = [
            f"{build_select(schema)} FROM parquet.{quoted_name(pattern)}"
            for schema, folders in self._folders_by_schema(version.parts.values())
            for pattern in build_globs(folders)
        ]
        return " UNION ALL ".join(scans) or f"{build_select(StructType())} WHERE false"
