"""Reconcile the dataset's serving stores with each other, the warehouse and the source files."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import employees
from loadbay.audits import stores
from loadbay.operators.upsert import build_upsert_batch
from loadbay.queries import sql_parts as sql
from loadbay.sources.dataset import Dataset


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees that differ between the two stores, with the mismatched columns."""
    dataset = Dataset(spark, data_dir)
    return stores.find_store_mismatches(
        dataset.read("keyed_store"), dataset.read("relational_store")
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(k.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)"
    for name in sql.VALUES.split(", ")
)

STORE_DISAGREEMENTS_SQL = f"""
SELECT id,
       CASE WHEN r.id IS NULL THEN 'only_keyed' WHEN k.id IS NULL THEN 'only_relational'
            ELSE 'different' END AS status,
       if(status = 'different', concat_ws(',', {_DIFFERING_COLUMNS_SQL}), NULL) AS differing_columns
FROM keyed_store k FULL JOIN relational_store r USING (id)
WHERE NOT {sql.same("k", "r", sql.COLUMNS)}"""


def checksum_store_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum both stores in ranges of 1,000 ids to find the ranges that need repair."""
    dataset = Dataset(spark, data_dir)
    return stores.compute_range_checksums(
        dataset.read("keyed_store"), dataset.read("relational_store")
    )


def measure_store_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each keyed store row is stale and when it last matched the warehouse."""
    dataset = Dataset(spark, data_dir)
    return stores.classify_store_lag(
        dataset.read("keyed_store"), dataset.read("warehouse_employees")
    )


STORE_LAG_SQL = f"""
WITH matched AS (
    SELECT s.*, max(w.loaded_at) AS last_match_at
    FROM keyed_store s LEFT JOIN {sql.WAREHOUSE} w ON {sql.same("s", "w", sql.COLUMNS)}
    GROUP BY ALL
)
SELECT m.id,
       any_value(CASE WHEN w.id IS NULL THEN 'unknown' WHEN {sql.same("m", "w")} THEN 'current'
                      WHEN last_match_at IS NULL THEN 'diverged' ELSE 'behind' END) AS status,
       last_match_at, if(last_match_at IS NULL, NULL, count(DISTINCT l.load_id)) AS missed_loads
FROM matched m
LEFT JOIN {sql.upsert_batch(sql.KEYED_ROW_IS_VALID)} w ON w.id = m.id
LEFT JOIN {sql.WAREHOUSE} l ON l.id = m.id AND l.loaded_at > last_match_at
GROUP BY m.id, last_match_at"""


def trace_store_rows_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each row of the relational store to the latest source line with identical values."""
    dataset = Dataset(spark, data_dir)
    return stores.supporting_lines(
        dataset.read("relational_store"),
        dataset.read("roster_lines"),
        dataset.read("roster_files"),
    )


SUPPORTING_LINES_SQL = f"""
SELECT s.id, count(line_no) OVER (PARTITION BY s.id) AS supporting_lines,
       file_id, line_no, file_path
FROM relational_store s
LEFT JOIN {sql.RECORDS} r ON {sql.same("s", "r", sql.COLUMNS)}
LEFT JOIN roster_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY file_id DESC, line_no DESC) = 1"""


def control_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcount and payroll of the warehouse and both stores to validate a replication."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.read("warehouse_employees")
    return stores.compute_control_totals(
        {
            "warehouse": build_upsert_batch(
                warehouse, employees.KEYED_STORE, employees.LOAD_ORDER
            ),
            "keyed": dataset.read("keyed_store"),
            "relational": dataset.read("relational_store"),
        }
    )


CONTROL_TOTALS_SQL = f"""
SELECT origin,
       CASE grouping(department, city) WHEN 0 THEN 'city' WHEN 1 THEN 'department' ELSE 'total'
       END AS grain,
       department, city, count(*) AS headcount, count(salary) AS salary_count,
       coalesce(sum(salary), 0)::DECIMAL(38, 0) AS salary_sum
FROM (
    SELECT 'warehouse' AS origin, {sql.COLUMNS} FROM {sql.upsert_batch(sql.KEYED_ROW_IS_VALID)}
    UNION ALL SELECT 'keyed', {sql.COLUMNS} FROM keyed_store
    UNION ALL SELECT 'relational', {sql.COLUMNS} FROM relational_store
)
GROUP BY origin, ROLLUP (department, city)"""
