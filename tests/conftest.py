import itertools
import os
from pathlib import Path

import pytest

from loadbay import employees
from loadbay.session import build_session
from loadbay.sources.jdbc import Database
from loadbay.sources.schemas import serialize_descriptor
from loadbay.sources.tables import ParquetTable
from tests.odd_dataset import edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # A plan too large to compile should fail a test, not just run slowly.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("loadbay-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def staff_dir() -> str:
    """Return the path to a realistic staff dataset with moderately dirty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return the path to a small staff dataset of edge cases: ties, nulls and extreme values."""
    return write_dataset(tmp_path_factory.mktemp("odd"), edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return the path to an empty staff dataset."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["staff_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for temporary tables, which are only created on disk if rows are given."""
    counter = itertools.count()

    def make_table(rows=None) -> ParquetTable:
        table = ParquetTable(spark, str(tmp_path / f"table{next(counter)}"))
        if rows is not None:
            table.replace(rows)
        return table

    return make_table


@pytest.fixture
def database(spark) -> Database:
    """Return an empty embedded database."""
    return Database.embedded(spark)


@pytest.fixture
def schema_file(tmp_path) -> str:
    """Write a schema descriptor for the six employee columns and return its path."""
    (tmp_path / "schema.json").write_text(serialize_descriptor(employees.SCHEMA))
    return str(tmp_path / "schema.json")
