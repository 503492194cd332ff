"""A serving store backed by a relational database.

Spark's JDBC writer cannot upsert, and it commits each task independently. Executors therefore
load a staging table in parallel, and set-based statements then merge it into the target table.
Only those statements modify the target, and they run in a single transaction.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
)

from loadbay.errors import SchemaMismatchError, SetupError
from loadbay.operators.limits import StoreSpec
from loadbay.session import is_local_mode
from loadbay.sources.stores import UpsertResult, Store
from loadbay.workspace import cached

SETTINGS_PREFIX = "spark.loadbay.jdbc."
URL_SETTING = SETTINGS_PREFIX + "url"

DEFAULT_TEXT_LENGTH = 4000
"""Maximum text length when the spec sets none, since VARCHAR columns require a length."""

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", re.ASCII)

# Disable embedded Derby's log file and size its page cache for merging large batches.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "20000",
}


class Dialect:
    """Standard SQL with a case-sensitive collation. Subclasses override vendor-specific syntax."""

    write_options = {"batchsize": "5000"}
    length_function = "CHAR_LENGTH"
    longest_text: int | None = None

    def quote(self, column: str) -> str:
        return '"' + column.replace('"', '""') + '"'

    def listed(self, columns: Sequence[str]) -> str:
        return ", ".join(map(self.quote, columns))

    def text_type(self, code_points: int) -> str:
        return f"VARCHAR({code_points})"

    def staged_value(self, column: StructField) -> str:
        """Return the SQL expression for a column of the staging table, aliased as ``s``."""
        return f"s.{self.quote(column.name)}"

    def numbered_keys(self, table: str, key: str) -> str:
        """Build a query that returns each key ``k`` with its row number ``n`` in key order."""
        return (
            f"SELECT {key} AS k, ROW_NUMBER() OVER (ORDER BY {key}) AS n FROM {table}"
        )

    def differs(self, column: StructField) -> str:
        """Build a predicate that is true when the staged value differs from the target ``t``."""
        old = f"t.{self.quote(column.name)}"
        new = self.staged_value(column)
        conditions = [f"{old} <> {new}"]
        conditions += [
            f"({a} IS NULL AND {b} IS NOT NULL)" for a, b in ((old, new), (new, old))
        ]
        if isinstance(column.dataType, StringType):
            # SQL string comparison ignores trailing spaces, so compare lengths too.
            conditions.append(
                f"{self.length_function}({old}) <> {self.length_function}({new})"
            )
        return " OR ".join(conditions)

    def insert(
        self,
        table: str,
        staging: str,
        columns: Sequence[StructField],
        distinct: bool = False,
    ) -> str:
        column_list = self.listed([column.name for column in columns])
        select = "SELECT DISTINCT" if distinct else "SELECT"
        values = ", ".join(map(self.staged_value, columns))
        return f"INSERT INTO {table} ({column_list}) {select} {values} FROM {staging} s"

    def upsert(
        self,
        table: str,
        staging: str,
        columns: Sequence[StructField],
        key: Sequence[str],
    ) -> list[str]:
        """Build the statements that merge a staging table into the target in one transaction."""

        def build_equalities(in_key: bool) -> list[str]:
            fields = [column for column in columns if (column.name in key) == in_key]
            return [
                f"{self.quote(column.name)} = {self.staged_value(column)}"
                for column in fields
            ]

        join_condition = " AND ".join(
            f"t.{expr}" for expr in build_equalities(in_key=True)
        )
        assignments = ", ".join(build_equalities(in_key=False))
        changed = " OR ".join(
            self.differs(column) for column in columns if column.name not in key
        )
        update_sql = (
            f"MERGE INTO {table} t USING {staging} s ON {join_condition} "
            f"WHEN MATCHED AND ({changed}) THEN UPDATE SET {assignments}"
        )
        # Insert separately: in a MERGE, Derby enforces CHECK constraints only on the last new row.
        insert_sql = (
            f"{self.insert(table, staging, columns)} "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition})"
        )
        return [update_sql, insert_sql] if assignments else [insert_sql]


class DerbyDialect(Dialect):
    """Derby dialect. Lengths are in UTF-16 code units, and Spark stages strings as CLOB."""

    WIDEST_TEXT = 32672
    length_function = "LENGTH"
    longest_text = WIDEST_TEXT // 2

    def numbered_keys(self, table: str, key: str) -> str:
        subquery = f"SELECT {key} AS k FROM {table} ORDER BY {key}"
        return f"SELECT k, ROW_NUMBER() OVER () AS n FROM ({subquery}) ordered"

    def text_type(self, code_points: int) -> str:
        return f"VARCHAR({min(2 * code_points, self.WIDEST_TEXT)})"

    def staged_value(self, column: StructField) -> str:
        value = super().staged_value(column)
        is_string = column.dataType == StringType()
        return f"CAST({value} AS VARCHAR({self.WIDEST_TEXT}))" if is_string else value


class MySqlDialect(Dialect):
    """MySQL and MariaDB dialect. Neither has MERGE, and batches are sent row by row by default."""

    write_options = Dialect.write_options | {"rewriteBatchedStatements": "true"}

    def quote(self, column: str) -> str:
        return "`" + column.replace("`", "``") + "`"

    def upsert(
        self,
        table: str,
        staging: str,
        columns: Sequence[StructField],
        key: Sequence[str],
    ) -> list[str]:
        update_cols = [
            column for column in columns if column.name not in key
        ] or columns
        updates = [
            f"{table}.{self.quote(c.name)} = {self.staged_value(c)}"
            for c in update_cols
        ]
        insert_sql = self.insert(table, staging, columns)
        return [f"{insert_sql} ON DUPLICATE KEY UPDATE {', '.join(updates)}"]


_DIALECTS = {
    "derby": DerbyDialect(),
    "mysql": MySqlDialect(),
    "mariadb": MySqlDialect(),
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, both omitted from the repr to keep them out of logs."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database at ``spark.loadbay.jdbc.url``. Its sibling settings are JDBC options."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise SetupError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(spark, options.pop("url"), options)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for running jobs in local mode without a server."""
        if not is_local_mode(spark):
            raise SetupError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        for name, value in _EMBEDDED_PROPERTIES.items():
            spark._jvm.java.lang.System.setProperty(name, value)
        return cls(spark, f"jdbc:derby:memory:loadbay_{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            return self._jdbc.JdbcUtils.tableExists(
                connection, self._jvm_options(table)
            )

    def execute(self, *statements: str) -> int:
        """Execute statements in one transaction and return the reported affected row count."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
                connection.commit()
                return sum(row_counts)
            except BaseException:
                connection.rollback()
                raise

    def first_integer(self, query: str) -> int | None:
        """Return the first column of the first row, or ``None`` if the result is empty."""
        return next(iter(self.integers(query)), None)

    def integers(self, query: str) -> list[int]:
        """Return the first column of each row. Intended for small result sets."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _jvm_options(self, table: str):
        options = self.spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        return self._jdbc.JdbcOptionsInWrite(self.url, table, options)

    @contextmanager
    def _connection(self) -> Iterator:
        """Connect through Spark's connection factory to use the same jars and options as tasks."""
        spark_dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        )
        connection = spark_dialect.createConnectionFactory(
            self._jvm_options("unused")
        ).apply(-1)
        try:
            connection.setAutoCommit(True)
            yield connection
        finally:
            connection.close()


@dataclass
class JdbcStore(Store):
    """A store backed by a keyed database table, with at most ``connections`` concurrent writers."""

    database: Database
    table: str
    spec: StoreSpec
    connections: int = 16
    rows_per_read: int = 500_000

    def __post_init__(self):
        if not _TABLE_NAME.fullmatch(self.table):
            raise SetupError(f"{self.table!r} is not a plain table name")
        if self.spec.max_text_length is None:
            self.spec = replace(self.spec, max_text_length=DEFAULT_TEXT_LENGTH)
        max_length = self.database.dialect.longest_text
        if max_length and self.spec.max_text_length > max_length:
            raise SetupError(
                f"this database takes texts of at most {max_length} characters"
            )

    def __str__(self) -> str:
        return f"database table {self.table}"

    def create_if_missing(self) -> None:
        if not self.database.has_table(self.table):
            self._create(self.table, list(self.spec.schema), self.spec.key)

    def read(self) -> DataFrame:
        df = self._scan(self._key_ranges())
        canonical_names = {name.lower(): name for name in self.spec.columns}
        return df.toDF(
            *(canonical_names.get(name.lower(), name) for name in df.columns)
        )

    def apply(self, batch_df: DataFrame) -> UpsertResult:
        """Upsert a batch through a staging table, skipping unchanged rows."""
        database = self.database
        dialect = self.database.dialect
        is_new_table = not database.has_table(self.table)
        self.create_if_missing()
        fields = self._stored_columns(batch_df.columns)
        columns = list(fields.values())
        key = [fields[name].name for name in self.spec.key]
        df = batch_df.select(
            *(col(n).cast(c.dataType).alias(c.name) for n, c in fields.items())
        )
        with self._scratch_table() as staging, self._scratch_table() as dedup_table:
            source_table, rows_sent = staging, self._stage(df, key, staging)
            if database.first_integer(f"SELECT COUNT(*) FROM {staging}") != rows_sent:
                # Deduplicate: a task lost just after committing is retried and stages rows twice.
                self._create(dedup_table, columns, key)
                database.execute(
                    dialect.insert(dedup_table, staging, columns, distinct=True)
                )
                source_table = dedup_table
            if is_new_table:
                statements = [dialect.insert(self.table, source_table, columns)]
            else:
                statements = dialect.upsert(self.table, source_table, columns, key)
            return UpsertResult(rows_sent, database.execute(*statements))

    def _stage(self, df: DataFrame, key: Sequence[str], staging: str) -> int:
        """Load the staging table and count its distinct keys in Spark to reduce database load."""
        database = self.database
        options = database.dialect.write_options | {
            "numPartitions": str(self.connections)
        }
        num_partitions = min(
            self.connections, database.spark.sparkContext.defaultParallelism
        )
        # Without this shuffle, the few writer tasks would also have to compute the batch.
        with cached(
            df.repartition(num_partitions, *key).sortWithinPartitions(*key)
        ) as staging_df:
            staging_df.write.jdbc(
                database.url, staging, properties=options | database.options
            )
            return staging_df.select(*key).distinct().count()

    @contextmanager
    def _scratch_table(self) -> Iterator[str]:
        temp_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        try:
            yield temp_table
        finally:
            if self.database.has_table(temp_table):
                self.database.execute(f"DROP TABLE {temp_table}")

    def _create(
        self, table: str, columns: Sequence[StructField], key: Sequence[str]
    ) -> None:
        dialect = self.database.dialect
        sql_types = {
            IntegerType(): "INTEGER",
            LongType(): "BIGINT",
            StringType(): dialect.text_type(self.spec.max_text_length),
        }
        column_defs = [
            f"{dialect.quote(column.name)} "
            + sql_types.get(column.dataType, column.dataType.simpleString().upper())
            + (" NOT NULL" if column.name in key else "")
            for column in columns
        ]
        self.database.execute(
            f"CREATE TABLE {table} ({', '.join(column_defs)}, PRIMARY KEY ({dialect.listed(key)}))"
        )

    def _scan(self, predicates: list[str] | None = None) -> DataFrame:
        database = self.database
        return database.spark.read.jdbc(
            database.url,
            self.table,
            predicates=predicates,
            properties=dict(database.options),
        )

    def _stored_columns(self, names: Sequence[str]) -> dict[str, StructField]:
        """Map each column name to its field in the table's schema, matching case-insensitively."""
        fields = {column.name.lower(): column for column in self._scan().schema}
        if missing := [name for name in names if name.lower() not in fields]:
            raise SchemaMismatchError(f"{self} lacks the columns {missing}")
        return {name: fields[name.lower()] for name in names}

    def _key_ranges(self) -> list[str] | None:
        """Build predicates for partitions of ``rows_per_read`` rows with one key index scan.

        Spark's built-in partitioning uses equal-width ranges, so a single outlier ID would skew
        all rows into one task.
        """
        first_key = self.spec.key[0]
        if not isinstance(self.spec.schema[first_key].dataType, IntegralType):
            return None
        dialect = self.database.dialect
        key = dialect.quote(self._stored_columns([first_key])[first_key].name)
        subquery = dialect.numbered_keys(self.table, key)
        query = f"SELECT k FROM ({subquery}) numbered WHERE MOD(n, {self.rows_per_read}) = 0"
        boundaries = sorted(set(self.database.integers(query)))
        lower_bounds = ["1 = 1", *(f"{key} > {boundary}" for boundary in boundaries)]
        upper_bounds = [*(f"{key} <= {boundary}" for boundary in boundaries), "1 = 1"]
        return [
            f"{low} AND {high}"
            for low, high in zip(lower_bounds, upper_bounds, strict=True)
        ]
