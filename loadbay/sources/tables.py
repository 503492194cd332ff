"""Warehouse tables with atomic commits.

Spark's built-in Parquet overwrite deletes the old files before writing the new ones, so a failed
run loses the table and a job cannot overwrite the table it reads from. A ``ParquetTable`` writes
each change to a new subfolder, then commits a small versioned manifest that lists the active
subfolders.
"""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import SetupError
from loadbay.sources.folders import Location
from loadbay.sources.schemas import (
    align_to_schema,
    empty_dataframe,
    require_same_columns,
    widened,
)
from loadbay.workspace import observe_metrics, write_parquet

Audit = Callable[[], None]
"""A check run after new rows are written but before they are visible. Raise to abort the commit."""

RETENTION = timedelta(hours=1)
"""Default retention period for superseded files, so in-flight reads can finish."""


class Table(ABC):
    """The source and target table interface used by load and copy jobs."""

    spark: SparkSession
    address: object
    """An identifier that compares equal for instances referring to the same table."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def replace(
        self, rows: DataFrame, *, audit: Audit | None = None, staging: str | None = None
    ) -> int:
        """Create the table or overwrite its schema and data. Return the written row count."""

    @abstractmethod
    def append(self, rows: DataFrame, *, audit: Audit | None = None) -> int:
        """Append by column name, creating the table if missing. Return the written row count."""

    def schema(self) -> StructType:
        return self.read().schema

    def clean_up(self, retention: timedelta = RETENTION) -> None:
        """Reclaim storage used by superseded data. A no-op for externally managed tables."""

    def clear(self, schema: StructType) -> None:
        """Create or replace the table with the given schema and no rows."""
        self.replace(empty_dataframe(self.spark, schema))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        if not self.exists():
            self.clear(schema)


def write_and_count(
    rows: DataFrame, folder: Location, audit: Audit | None = None
) -> int:
    """Write rows as Parquet to a new folder, run the audit and return the row count."""
    rows, observation = observe_metrics(rows, rows_written=F.count("*"))
    write_parquet(rows, folder.uri)
    if audit:
        audit()
    return observation.get["rows_written"]


@dataclass(frozen=True)
class _Part:
    folder: str
    schema_json: str
    rows: int | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's schema and parts after ``number`` commits."""

    number: int = 0
    schema: StructType | None = None
    parts: dict[str, _Part] = field(default_factory=dict)


class ParquetTable(Table):
    """A versioned table made of named parts, each a plain Parquet folder.

    Writing to an existing part name replaces that part, so a job that names parts after its
    batches is idempotent. Committed files are immutable, so a DataFrame keeps reading the same
    snapshot until that snapshot is cleaned up. Only one writer is supported at a time; a
    concurrent writer fails with ``WriteConflictError`` on commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.address = self.folder.uri
        self._data = self.folder / "data"
        self._versions = self.folder / "versions"
        self._written: set[str] = set()
        self._superseded_at: dict[str, float] = {}
        if set(self.folder.child_names()) - {self._data.name, self._versions.name}:
            raise SetupError(
                f"{self} holds other files; adopt them into a table to use them"
            )

    def __str__(self) -> str:
        return self.folder.uri

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        stems = (name.removesuffix(".json") for name in self._versions.child_names())
        return next((int(stem) for stem in stems if stem.isdigit()), 0)

    def exists(self) -> bool:
        return self.version() > 0

    def parts(self) -> dict[str, str]:
        """Return the Parquet folder of each active part, keyed by part name."""
        return {
            name: self._absolute(part.folder)
            for name, part in self._current().parts.items()
        }

    def parts_since(self, version: int) -> list[str]:
        """Return the names of the active parts written after ``version``."""
        return [
            name
            for name, _ in self._current().parts.items()
            - self._at(version).parts.items()
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given parts, aligning older parts to the current schema."""
        current = self._existing()
        selected = [
            part
            for name, part in current.parts.items()
            if parts is None or name in parts
        ]
        dfs = []
        for schema, folders in self._folders_by_schema(selected):
            df = self.spark.read.schema(schema).parquet(*folders)
            dfs.append(
                df if schema == current.schema else align_to_schema(df, current.schema)
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, current.schema)
        )

    def schema(self) -> StructType:
        return self._existing().schema

    def row_count(self, parts: Collection[str] | None = None) -> int:
        """Count rows in the table or the given parts, scanning only parts with no stored count."""
        active_parts = self._existing().parts.items()
        counts = {
            name: part.rows
            for name, part in active_parts
            if parts is None or name in parts
        }
        uncounted = {name for name, count in counts.items() if count is None}
        known_count = sum(filter(None, counts.values()))
        return known_count + self.read(uncounted).count() if uncounted else known_count

    def adopt(self, parquet_path: str, schema: StructType) -> "ParquetTable":
        """Initialize the table from existing Parquet data without copying or modifying it."""
        part = _Part(Location(self.spark, parquet_path).uri, schema.json())
        self._publish(Version(1, schema, {"adopted": part}))
        return self

    def replace(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        staging: str | None = None,
        part: str = "all",
    ) -> int:
        """Overwrite the table. ``staging`` must be on the same file system as the table."""
        next_version = self.version() + 1
        new_part, row_count = self._write(rows, audit, staging)
        self._publish(Version(next_version, rows.schema, {part: new_part}))
        return row_count

    def append(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        part: str | None = None,
        widen: bool = False,
    ) -> int:
        """Append rows as one part. Set ``widen`` to allow new columns and type widening."""
        current = self._current()
        schema = current.schema or rows.schema
        if widen:
            schema = widened(schema, rows.schema)
        else:
            require_same_columns(rows.schema, schema)
        new_part, row_count = self._write(rows, audit)
        parts = current.parts | {part or uuid.uuid4().hex: new_part}
        self._publish(Version(current.number + 1, schema, parts))
        return row_count

    def replace_parts(
        self,
        rows: DataFrame,
        part_col: Column,
        drop: Collection[str] = (),
        rebalance: bool = False,
    ) -> None:
        """Atomically remove the parts in ``drop`` and write one part per value of ``part_col``.

        Each task writes a file to every part it has rows for. To avoid too many small files,
        ``rebalance`` shuffles first: small parts get one file each and large ones are still split.
        """
        current = self._current()
        schema = current.schema or rows.schema
        require_same_columns(rows.schema, schema)
        df = rows.withColumn("table_part", part_col)
        with self._data.draft_folder() as folder:
            output_df = df.hint("rebalance", "table_part") if rebalance else df
            write_parquet(output_df, folder.uri, "table_part")
        parts = {name: part for name, part in current.parts.items() if name not in drop}
        for child in folder.child_names():
            if child.startswith("table_part="):
                name = unquote(child.removeprefix("table_part="))
                parts[name] = self._new_part(f"data/{folder.name}/{child}", rows.schema)
        self._publish(Version(current.number + 1, schema, parts))

    def clear(self, schema: StructType) -> None:
        self._publish(Version(self.version() + 1, schema))

    def clean_up(self, retention: timedelta = RETENTION) -> None:
        """Delete parts written by this instance and superseded at least ``retention`` ago.

        External data registered with ``adopt`` and parts from earlier runs are never deleted. Use
        ``superseded_folders`` to list the unreferenced parts from earlier runs.
        """
        active_folders = {part.folder for part in self._current().parts.values()}
        for folder, ts in list(self._superseded_at.items()):
            if (
                folder not in active_folders
                and time.monotonic() - ts >= retention.total_seconds()
            ):
                (self.folder / folder).remove()
                self._written.remove(folder)
                del self._superseded_at[folder]

    def superseded_folders(self) -> list[str]:
        """List data folders the table no longer references, for a retention policy to expire."""
        active_folders = {part.folder for part in self._current().parts.values()}
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        folders = []
        for path in (f"data/{name}" for name in self._data.child_names()):
            if path in active_parents:
                names = (self.folder / path).child_names()
                folders += [
                    f"{path}/{name}" for name in names if name.startswith("table_part=")
                ]
            else:
                folders.append(path)
        return [
            self._absolute(folder) for folder in folders if folder not in active_folders
        ]

    def _write(
        self, rows: DataFrame, audit: Audit | None, staging: str | None = None
    ) -> tuple[_Part, int]:
        with (
            Location(self.spark, staging) if staging else self._data
        ).draft_folder() as folder:
            row_count = write_and_count(rows, folder, audit)
            if staging:
                folder.move_into(self._data)
        return self._new_part(f"data/{folder.name}", rows.schema, row_count), row_count

    def _new_part(
        self, folder: str, schema: StructType, rows: int | None = None
    ) -> _Part:
        self._written.add(folder)
        return _Part(folder, _serialize_schema(schema), rows)

    def _folders_by_schema(
        self, parts: Iterable[_Part]
    ) -> list[tuple[StructType, list[str]]]:
        by_schema = defaultdict(list)
        for part in parts:
            by_schema[part.schema_json].append(self._absolute(part.folder))
        return [
            (StructType.fromJson(json.loads(text)), paths)
            for text, paths in by_schema.items()
        ]

    def _absolute(self, folder: str) -> str:
        return f"{self.folder}/{folder}" if folder.startswith("data/") else folder

    def _version_file(self, version: int) -> Location:
        return self._versions / f"{version:012d}.json"

    def _existing(self) -> Version:
        current = self._current()
        if current.schema is None:
            raise SetupError(f"there is no table at {self}")
        return current

    def _current(self) -> Version:
        return self._at(self.version())

    def _at(self, version: int) -> Version:
        if version == 0:
            return Version()
        manifest = json.loads(self._version_file(version).read_text())
        base = {"schema_json": manifest["schema_json"]}
        parts = {name: _Part(**base | part) for name, part in manifest["parts"].items()}
        return Version(
            version, StructType.fromJson(json.loads(manifest["schema_json"])), parts
        )

    def _publish(self, version: Version) -> None:
        base = {"schema_json": _serialize_schema(version.schema)}
        parts = {
            name: dict(asdict(p).items() - base.items())
            for name, p in version.parts.items()
        }
        self._version_file(version.number).create_text(
            json.dumps(base | {"parts": parts})
        )
        for folder in self._written - {part.folder for part in version.parts.values()}:
            self._superseded_at.setdefault(folder, time.monotonic())


def _serialize_schema(schema: StructType) -> str:
    return schema.toNullable().json()
