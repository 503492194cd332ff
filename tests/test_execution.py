"""Tests for job execution guarantees: physical plans and scratch storage."""

import re
from unittest import mock

import pytest

from loadbay import employees
from loadbay.errors import SetupError
from loadbay.operators.records import judge_strictly, read_records
from loadbay.operators.upsert import build_upsert_batch
from loadbay.plans.redrive import mended_records
from loadbay.queries import warehouse
from loadbay.sources.dataset import Dataset
from loadbay.sources.jdbc import Database
from loadbay.workspace import materialize, scratch_path
from tests.support import get_query_plan, settings


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("parse", [read_records, judge_strictly, mended_records])
def test_parsing_uses_no_shuffle_or_python_udfs(spark, staff_dir, parse):
    parsed_df = parse(Dataset(spark, staff_dir).read("roster_lines"), employees.LAYOUT)
    assert set(get_plan_operators(parsed_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Generate",
        "Project",
    }


def test_filter_on_parsed_values_splits_line_only_once(spark, staff_dir):
    records_df = read_records(
        Dataset(spark, staff_dir).read("roster_lines"), employees.LAYOUT
    )
    assert (
        get_query_plan(employees.RELATIONAL_STORE.accepted(records_df)).count("split(")
        == 1
    )


def test_upsert_batch_uses_partial_aggregation_and_column_pruning(spark, staff_dir):
    warehouse_df = Dataset(spark, staff_dir).read("warehouse_employees")
    batch_df = build_upsert_batch(
        warehouse_df, employees.KEYED_STORE, employees.LOAD_ORDER
    )
    assert get_plan_operators(batch_df).count("Exchange") == 1
    assert "partial_max" in get_query_plan(
        batch_df
    ) and "exported_at" not in get_query_plan(batch_df)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")
    with pytest.raises(SetupError, match="spark.loadbay.jdbc.url"):
        Database.embedded(cluster_session)
