"""Copy, rewrite, publish and verify the dataset's warehouse tables."""

import uuid
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadbay import employees
from loadbay.audits.warehouse import diff_tables
from loadbay.errors import BadRecordsError
from loadbay.plans import copies
from loadbay.plans.erasure import erase_ids
from loadbay.plans.exports import export_csv
from loadbay.plans.history import merge_history
from loadbay.plans.staffing import snapshot_by_day
from loadbay.queries import sql_parts as sql
from loadbay.queries.sandbox import CUT_OFF, Sandbox, before_cut_off
from loadbay.sources.dataset import Dataset
from loadbay.sources.published import PublishedTable
from loadbay.workspace import materialize, scratch_path


def copy_table_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table that has fewer columns with a full warehouse copy, and count its rows."""
    sandbox = Sandbox(spark, data_dir)
    destination = sandbox.table("warehouse_copy", employees.COLUMNS)
    return copies.copy_table(sandbox.table("warehouse_employees"), destination)


COPY_SUMMARY_SQL = f"""
SELECT count(*) AS cnt, replace('{sql.WAREHOUSE_COLUMNS}', ' ', '') AS column_names
FROM warehouse_employees"""


def clone_and_refill_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the copy as an empty clone of the warehouse, then insert all warehouse rows."""
    sandbox = Sandbox(spark, data_dir)
    return copies.clone_and_refill(
        sandbox.table("warehouse_employees"), sandbox.table("warehouse_copy")
    )


REFILLED_COPY_SQL = f"SELECT * FROM {sql.WAREHOUSE}"


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert warehouse employees by position into a populated table with different column names."""
    sandbox = Sandbox(spark, data_dir)
    existing_df = sandbox.read("warehouse_copy").select(*employees.COLUMNS)
    incoming_df = sandbox.read("warehouse_employees").select(*employees.COLUMNS)
    target = sandbox.new_table("staff")
    target.replace(
        existing_df.toDF("staff_no", "full_name", "age_years", "site", "team", "pay")
    )
    return copies.insert_by_position(incoming_df, target)


BOTH_TABLES_SQL = f"""
SELECT * FROM (
    SELECT {sql.COLUMNS} FROM warehouse_copy UNION ALL SELECT {sql.COLUMNS} FROM warehouse_employees
) staff(staff_no, full_name, age_years, site, team, pay)"""


def backfill_copy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stale copy by rewriting only the load days that differ."""
    sandbox = Sandbox(spark, data_dir)
    return copies.backfill_by_day(
        sandbox.read("warehouse_employees"), sandbox.table("warehouse_copy")
    )


COPY_DIFFERENCES_SQL = f"""
SELECT {sql.WAREHOUSE_COLUMNS},
       count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS copy_count
FROM (SELECT *, true AS in_source FROM {sql.WAREHOUSE} UNION ALL SELECT *, false FROM {sql.COPY})
GROUP BY ALL HAVING source_count <> copy_count"""

BACKFILLED_DAYS_SQL = f"""
SELECT load_day,
       CASE WHEN held IS NULL THEN 'added' WHEN wanted IS NULL THEN 'kept'
            WHEN load_day IN (SELECT loaded_at::DATE FROM ({COPY_DIFFERENCES_SQL})) THEN 'replaced'
            ELSE 'equal' END AS outcome,
       coalesce(held, 0) AS rows_before, coalesce(wanted, held) AS rows_after
FROM (SELECT loaded_at::DATE AS load_day, count(*) AS wanted FROM {sql.WAREHOUSE} GROUP BY ALL)
FULL JOIN (SELECT loaded_at::DATE AS load_day, count(*) AS held FROM {sql.COPY} GROUP BY ALL)
USING (load_day)"""


def verify_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicated and modified rows in the copy, which row counts alone can miss."""
    dataset = Dataset(spark, data_dir)
    return diff_tables(
        dataset.read("warehouse_employees"), dataset.read("warehouse_copy")
    )


def compact_appended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse table in place."""
    return copies.compact(
        Sandbox(spark, data_dir).table("warehouse_employees"), employees.COLUMNS
    )


COMPACTED_SQL = f"""
SELECT {sql.COLUMNS}, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS row_count, count(DISTINCT load_id) AS load_count
FROM {sql.WAREHOUSE} GROUP BY ALL"""


def expire_old_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete warehouse rows loaded before the cut-off, unless they would sync to either store."""
    warehouse = Sandbox(spark, data_dir).table("warehouse_employees")
    stores = [employees.KEYED_STORE, employees.RELATIONAL_STORE]
    return copies.expire_loads(warehouse, CUT_OFF, stores)


_ROW_ORDER = f"loaded_at, load_id, {sql.VALUES}, exported_at"

UNEXPIRED_ROWS_SQL = f"""
SELECT * FROM {sql.WAREHOUSE} WHERE loaded_at >= {sql.CUT_OFF}
UNION ALL
SELECT * FROM (
    FROM {sql.greatest_per("id", _ROW_ORDER, sql.WAREHOUSE, sql.KEYED_ROW_IS_VALID)}
    UNION FROM {sql.greatest_per("id", _ROW_ORDER, sql.WAREHOUSE, sql.RELATIONAL_ROW_IS_VALID)}
) WHERE loaded_at < {sql.CUT_OFF}"""


def merge_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads before the cut-off, then the rest, into an SCD Type 2 history table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse_df = sandbox.read("warehouse_employees")
    history = sandbox.new_table("history")
    observations = sandbox.new_table("sightings")
    merge_history(
        warehouse_df.filter(before_cut_off("loaded_at")), history, observations
    )
    return merge_history(
        warehouse_df.filter(~before_cut_off("loaded_at")), history, observations
    )


_OBSERVATIONS_SQL = sql.greatest_per(
    "id, exported_at",
    f"loaded_at, load_id, {sql.VALUES}",
    sql.WAREHOUSE,
    "id IS NOT NULL AND exported_at IS NOT NULL",
)

EMPLOYEE_VERSIONS_SQL = f"""
SELECT {sql.COLUMNS}, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to
FROM (
    SELECT *, json_array({sql.VALUES})::VARCHAR AS state FROM {_OBSERVATIONS_SQL}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY exported_at)
)"""


def publish_table_for_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a published table after each stage: create, append, failed overwrite and overwrite."""
    dataset = Dataset(spark, data_dir)
    view_name = f"staff_{uuid.uuid4().hex}"
    table = PublishedTable(spark, scratch_path(spark, "staff"), view_name)
    warehouse_df = dataset.read("warehouse_employees")
    stage_metrics = []

    def record_metrics() -> None:
        metrics_sql = f"""
            SELECT :stage AS stage_no, department, count(*) AS row_count,
                   coalesce(sum(CAST(salary AS DECIMAL(28, 0))), 0) AS salary_sum,
                   :names AS column_names
            FROM {view_name} GROUP BY department"""
        column_names = ",".join(spark.sql(f"SELECT * FROM {view_name}").columns)
        params = {"stage": len(stage_metrics) + 1, "names": column_names}
        stage_metrics.append(materialize(spark.sql(metrics_sql, params)))

    def fail_audit() -> None:
        raise BadRecordsError(1, "one that stands for a failed audit")

    table.replace(dataset.read("warehouse_copy").select(*employees.COLUMNS))
    try:
        record_metrics()
        table.append(warehouse_df.select(*employees.COLUMNS))
        record_metrics()
        with suppress(BadRecordsError):
            table.replace(warehouse_df, audit=fail_audit)
        record_metrics()
        table.replace(warehouse_df)
        record_metrics()
    finally:
        spark.sql(f"DROP VIEW {view_name}")
    return reduce(DataFrame.union, stage_metrics)


METRICS_BY_STAGE_SQL = f"""
SELECT stage_no, department, count(*) AS row_count,
       coalesce(sum(salary), 0)::DECIMAL(38, 0) AS salary_sum,
       replace(if(stage_no = 4, '{sql.WAREHOUSE_COLUMNS}', '{sql.COLUMNS}'), ' ', '')
           AS column_names
FROM (
    SELECT unnest([1, 2, 3]) AS stage_no, department, salary FROM warehouse_copy
    UNION ALL SELECT unnest([2, 3, 4]), department, salary FROM warehouse_employees
)
GROUP BY stage_no, department"""


def export_table_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export warehouse employees to CSV files by load day, and read the records back."""
    source = Sandbox(spark, data_dir).table("warehouse_employees")
    return export_csv(source, employees.COLUMNS, scratch_path(spark, "export"))


def _csv_text_sql(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({column}, '^$|[,"\r\n]'), {quoted}, {column})"""


EXPORTED_RECORDS_SQL = f"""
SELECT loaded_at::DATE AS load_day, concat(
    id, ',', {_csv_text_sql("name")}, ',', age, ',', {_csv_text_sql("city")}, ',',
    {_csv_text_sql("department")}, ',', salary) AS record_text
FROM {sql.WAREHOUSE}"""


def snapshot_staffing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's headcount, payroll, joiners and transfers as of every load day."""
    sandbox = Sandbox(spark, data_dir)
    return snapshot_by_day(
        sandbox.read("warehouse_employees"), sandbox.new_table("staffing")
    )


_STATES_SQL = sql.greatest_per(
    "id, load_day",
    f"loaded_at, load_id, {sql.VALUES}",
    f"""{sql.WAREHOUSE}
    JOIN (SELECT DISTINCT loaded_at::DATE AS load_day FROM {sql.WAREHOUSE} WHERE id IS NOT NULL)
    ON loaded_at::DATE <= load_day""",
    "id IS NOT NULL",
)

STAFFING_SQL = f"""
WITH states AS (
    SELECT load_day, department, salary, lag(department) OVER days AS before,
           lag(id) OVER days IS NULL AS is_new,
           NOT is_new AND before IS DISTINCT FROM department AS has_moved
    FROM {_STATES_SQL} WINDOW days AS (PARTITION BY id ORDER BY load_day)
)
SELECT load_day, department, count(is_new) AS headcount,
       coalesce(sum(salary), 0)::DECIMAL(38, 0) AS salary_sum, count(*) FILTER (is_new) AS joined,
       count(*) FILTER (has_moved) AS moved_in, count(*) - count(is_new) AS moved_out
FROM (
    FROM states UNION ALL BY NAME SELECT load_day, before AS department FROM states WHERE has_moved
)
GROUP BY load_day, department"""


def erase_listed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase employees without a badge from roster lines, both warehouse tables and both stores."""
    sandbox = Sandbox(spark, data_dir)
    tables = {
        "lines": sandbox.table("roster_lines"),
        "warehouse": sandbox.table("warehouse_employees"),
        "copy": sandbox.table("warehouse_copy"),
        "keyed": sandbox.table("keyed_store"),
        "relational": sandbox.table("relational_store"),
    }
    return erase_ids(sandbox.read("keyed_store").filter("badge IS NULL"), tables)


ERASURE_TOTALS_SQL = f"""
WITH held AS (
    SELECT 'lines' AS place, {sql.lenient_integer("f[1]")} AS id
    FROM (SELECT {sql.trim_fields("[split_part(line_text, ',', 1)]")} AS f FROM roster_lines)
    UNION ALL SELECT 'warehouse', id FROM warehouse_employees
    UNION ALL SELECT 'copy', id FROM warehouse_copy
    UNION ALL SELECT 'keyed', id FROM keyed_store
    UNION ALL SELECT 'relational', id FROM relational_store
)
SELECT table_name, count(listed) AS erased_rows, count(DISTINCT listed) AS erased_ids,
       count(place) - erased_rows AS kept_rows, count(DISTINCT id) - erased_ids AS kept_ids
FROM unnest(['lines', 'warehouse', 'copy', 'keyed', 'relational']) tables(table_name)
LEFT JOIN held ON place = table_name
LEFT JOIN (SELECT id AS listed FROM keyed_store WHERE badge IS NULL) ON id = listed
GROUP BY table_name"""
