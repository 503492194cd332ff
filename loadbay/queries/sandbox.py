"""Writable tables and stores seeded from a dataset without modifying it."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit

from loadbay import employees
from loadbay.operators.limits import StoreSpec
from loadbay.plans.replication import Target
from loadbay.sources.dataset import Dataset
from loadbay.sources.jdbc import URL_SETTING, Database, JdbcStore
from loadbay.sources.stores import Store, TableStore
from loadbay.sources.tables import ParquetTable
from loadbay.workspace import scratch_path

CUT_OFF = datetime(2024, 2, 15, tzinfo=UTC)
"""Timestamp that splits the data for queries that use two runs or roll back recent loads."""

_session_database = cache(Database.embedded)


def before_cut_off(column: str) -> Column:
    return col(column) < lit(CUT_OFF)


class Sandbox(Dataset):
    """A dataset with scratch tables for job output."""

    def new_table(self, label: str) -> ParquetTable:
        """Return a handle to a scratch table that does not exist yet."""
        return ParquetTable(self.spark, scratch_path(self.spark, label))

    def table(self, name: str, columns: Sequence[str] | None = None) -> ParquetTable:
        """Return a scratch table seeded from a dataset table, optionally limited to ``columns``."""
        return self.new_table(name).adopt(self.path(name), self.schema(name, columns))

    def keyed_store(self) -> TableStore:
        return TableStore(self.table("keyed_store"), employees.KEYED_STORE)

    def relational_store(self) -> TableStore:
        """Return the relational store with its constraints, backed by Parquet, not a database."""
        return TableStore(self.table("relational_store"), employees.RELATIONAL_STORE)

    def target(self, name: str, store: Store) -> Target:
        return Target(name, store, self.new_table(f"refused_by_{name}"))

    def database_store(self) -> JdbcStore:
        """Create a database table seeded from the relational store.

        Uses the database at ``spark.loadbay.jdbc.url`` or, in local mode, the session's embedded
        database. The table is not dropped, since the query's result is read from it.
        """
        jdbc_url = self.spark.conf.get(URL_SETTING, None)
        database = (Database.from_settings if jdbc_url else _session_database)(
            self.spark
        )
        table_name = f"employees_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        # Constraints apply only to incoming rows, so columns must be wide enough for the seed data.
        seed_df = self.read("relational_store")
        spec = employees.RELATIONAL_STORE
        lengths = [length(name) for name, dtype in seed_df.dtypes if dtype == "string"]
        (max_length,) = seed_df.agg(F.max(greatest(*lengths))).first()
        widened_spec = StoreSpec(
            seed_df.schema, spec.key, max(max_length or 0, spec.max_text_length)
        )
        JdbcStore(database, table_name, widened_spec).upsert(seed_df)
        return JdbcStore(database, table_name, spec)
