"""Train models on the dataset to recover data dropped or corrupted during ingestion."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.learning.column_roles import infer_roles
from loadbay.learning.repair import repair_lines
from loadbay.learning.salaries import impute_salaries
from loadbay.learning.triage import triage_dropped
from loadbay.sources.dataset import Dataset


def impute_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every employee in the keyed store, and log the held-out error."""
    return impute_salaries(Dataset(spark, data_dir).read("keyed_store")).predictions


def triage_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dropped line as a lost record or noise, and log the held-out accuracy."""
    dataset = Dataset(spark, data_dir)
    return triage_dropped(
        dataset.read("roster_lines"), dataset.read("line_reviews")
    ).scores


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column order from its values."""
    dataset = Dataset(spark, data_dir)
    return infer_roles(
        dataset.read("roster_lines"), dataset.read("warehouse_employees")
    )


def repair_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repaired records for lines that are truncated, concatenated or missing delimiters."""
    dataset = Dataset(spark, data_dir)
    return repair_lines(
        dataset.read("roster_lines"), dataset.read("warehouse_employees")
    )
