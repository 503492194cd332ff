import pytest

from tests.support import settings


@pytest.fixture(scope="session")
def corpus_dir(staff_dir) -> str:
    """Return the corpus directory, which is shared with the staff tables."""
    return staff_dir


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches so groups and files span several of them, as they do on large inputs."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        yield
