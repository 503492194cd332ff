"""Profile and audit the dataset's warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from loadbay import employees
from loadbay.audits import warehouse
from loadbay.queries import sql_parts as sql
from loadbay.sources.dataset import Dataset


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("warehouse_employees")


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of 20 employees, independent of the table's storage layout."""
    return warehouse.preview(_rows(spark, data_dir).select(*employees.COLUMNS))


PREVIEW_SQL = (
    f"SELECT {sql.COLUMNS} FROM warehouse_employees ORDER BY ALL NULLS LAST LIMIT 20"
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each employee column: nulls, blanks, distinct values, ranges and lengths."""
    return warehouse.column_profiles(_rows(spark, data_dir).select(*employees.COLUMNS))


def _profile_sql(name: str) -> str:
    range_expr = name if name in ("id", "age", "salary") else f"length({name})"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count, min({range_expr}) AS lowest, max({range_expr}) AS highest
    FROM warehouse_employees"""


COLUMN_PROFILES_SQL = " UNION ALL ".join(map(_profile_sql, sql.COLUMNS.split(", ")))


def flag_unusual_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag row count anomalies and null salary rate spikes against the previous seven load days."""
    return warehouse.flag_anomalous_load_days(_rows(spark, data_dir))


UNUSUAL_DAYS_SQL = f"""
SELECT load_day, row_count, null_salaries, usual_rows,
       coalesce(row_count > 2 * usual_rows OR 2 * row_count < usual_rows, false) AS odd_volume,
       usual_rows IS NOT NULL AND null_salaries * all_rows > 3 * all_nulls * row_count AS odd_nulls
FROM (
    SELECT *, sum(row_count) OVER week AS all_rows, sum(null_salaries) OVER week AS all_nulls,
           if(count(*) OVER week = 7, quantile_disc(row_count, 0.5) OVER week, NULL) AS usual_rows
    FROM (
        SELECT loaded_at::DATE AS load_day, count(*) AS row_count,
               count(*) - count(salary) AS null_salaries
        FROM {sql.WAREHOUSE} GROUP BY ALL
    )
    WINDOW week AS (ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)"""


def check_serving_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the relational store's key, range and length constraints per load."""
    return warehouse.count_constraint_violations(_rows(spark, data_dir))


LIMIT_VIOLATIONS_SQL = """
WITH checked AS (
    SELECT load_id, count(*) OVER (PARTITION BY load_id) AS load_rows,
           id IS NULL AS id_null, count(id) OVER (PARTITION BY load_id, id) > 1 AS id_repeated,
           id NOT BETWEEN -2147483648 AND 2147483647 AS id_range,
           age NOT BETWEEN -2147483648 AND 2147483647 AS age_range,
           salary NOT BETWEEN -2147483648 AND 2147483647 AS salary_range,
           length(name) > 100 AS name_length, length(city) > 100 AS city_length,
           length(department) > 100 AS department_length
    FROM warehouse_employees
)
SELECT load_id, rule_name, count(*) AS bad_rows, load_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (load_id, load_rows)) INTO NAME rule_name VALUE broken)
WHERE broken GROUP BY ALL"""


def find_conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting values within a load, where an upsert would keep only one row."""
    return warehouse.find_conflicting_keys(_rows(spark, data_dir))


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sql.VALUES.split(", ")
)

CONFLICTING_IDS_SQL = f"""
SELECT load_id, id, count(*) AS row_count, count(DISTINCT ({sql.VALUES})) AS variant_count,
       concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns
FROM warehouse_employees WHERE id IS NOT NULL GROUP BY load_id, id HAVING variant_count > 1"""


def find_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees for whom a sync would serve stale data from a late-arriving export."""
    return warehouse.stale_overwrites(_rows(spark, data_dir))


_SERVED_SQL = sql.greatest_per(
    "id",
    f"loaded_at, load_id, {sql.VALUES}, exported_at",
    sql.WAREHOUSE,
    "exported_at IS NOT NULL",
)

STALE_OVERWRITES_SQL = f"""
SELECT id, s.load_id, s.exported_at AS served_exported_at,
       max(w.exported_at) AS freshest_exported_at, count(*) AS fresher_rows
FROM {_SERVED_SQL} s JOIN {sql.WAREHOUSE} w USING (id)
WHERE w.exported_at > s.exported_at AND NOT {sql.same("s", "w")} GROUP BY ALL"""


def link_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee ids that refer to the same person (entity resolution)."""
    return warehouse.find_duplicate_people(_rows(spark, data_dir))


LINKED_EMPLOYEES_SQL = """
WITH RECURSIVE traits AS (
    SELECT id, lower(trim(name, ' ')) AS person, age, lower(trim(city, ' ')) AS place
    FROM warehouse_employees
    WHERE id IS NOT NULL AND age IS NOT NULL AND person <> '' AND place <> ''
), spokes AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY person, age, place) AS hub FROM traits
), links AS (
    SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes
), reached(id, origin) AS (
    SELECT id, id FROM warehouse_employees WHERE id IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id"""


def clip_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's plausible salary range by iteratively removing outliers."""
    return warehouse.compute_clipped_salary_ranges(_rows(spark, data_dir))
