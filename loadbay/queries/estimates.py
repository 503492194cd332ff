"""Compute approximate dataset statistics using sketches."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import employees
from loadbay.audits import estimates
from loadbay.operators.records import read_records
from loadbay.sources.dataset import Dataset


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct employee counts by load day."""
    return estimates.estimate_distinct_ids_by_day(
        Dataset(spark, data_dir).read("warehouse_employees")
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department to detect truncated or inflated values."""
    return estimates.estimate_salary_quantiles(
        Dataset(spark, data_dir).read("warehouse_employees")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder ids and other values with a frequency of at least 1% in a column."""
    warehouse = Dataset(spark, data_dir).read("warehouse_employees")
    return estimates.find_frequent_values(warehouse.select(*employees.COLUMNS))


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ids into 32 ranges of roughly equal size, one per parallel writer."""
    return estimates.compute_key_ranges(
        Dataset(spark, data_dir).read("warehouse_employees")
    )


def estimate_sync_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inserted, matched and untouched employees per store if landed files were synced."""
    dataset = Dataset(spark, data_dir)
    stores = {
        "keyed": dataset.read("keyed_store"),
        "relational": dataset.read("relational_store"),
    }
    return estimates.sync_impact(
        read_records(dataset.read("roster_lines"), employees.LAYOUT), stores
    )
