"""Load and audit new, duplicate and re-uploaded files in the dataset's landing folder."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.audits import uploads as upload_audits
from loadbay.plans import uploads
from loadbay.queries import sql_parts as sql
from loadbay.queries.sandbox import Sandbox, before_cut_off
from loadbay.sources.dataset import Dataset


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally at the cut-off and twice afterwards, appending each upload only once."""
    sandbox = Sandbox(spark, data_dir)
    files_df = sandbox.read("roster_files")
    lines_df = sandbox.read("roster_lines")
    target = sandbox.new_table("employees")
    ledger = sandbox.new_table("ledger")
    files_by_run = (files_df.filter(before_cut_off("uploaded_at")), files_df, files_df)
    for run_no, run_files_df in enumerate(files_by_run, start=1):
        uploads.load_new_uploads(run_files_df, lines_df, target, ledger, run_no)
    return target.read()


RECORDS_BY_RUN_SQL = f"""
SELECT r.*, if(uploaded_at < {sql.CUT_OFF}, 1, 2) AS run_no
FROM {sql.RECORDS} r JOIN {sql.LISTING} USING (file_id)"""


def replace_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads before the cut-off, then the rest, keeping the latest upload per path."""
    sandbox = Sandbox(spark, data_dir)
    files_df = sandbox.read("roster_files")
    lines_df = sandbox.read("roster_lines")
    target = sandbox.new_table("employees")
    ledger = sandbox.new_table("ledger")
    for run_filter in (before_cut_off("uploaded_at"), ~before_cut_off("uploaded_at")):
        uploads.load_latest_uploads(
            files_df.filter(run_filter), lines_df, target, ledger
        )
    return target.read().drop("upload_week")


LATEST_UPLOAD_RECORDS_SQL = f"""
SELECT file_path, r.* FROM {sql.RECORDS} r JOIN {sql.LATEST_UPLOADS} USING (file_id)"""


def find_duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that repeat an earlier upload's content and would duplicate rows on append."""
    return upload_audits.duplicate_uploads(
        Dataset(spark, data_dir).read("roster_lines")
    )


DUPLICATE_UPLOADS_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, line_count
FROM (
    SELECT file_id, list(line_text ORDER BY line_no) AS content, count(*) AS line_count
    FROM roster_lines GROUP BY file_id
)
QUALIFY file_id > original_file_id"""


def find_rerun_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that were rerun under a new load id, duplicating their rows."""
    return upload_audits.find_duplicate_loads(
        Dataset(spark, data_dir).read("warehouse_employees")
    )


RERUN_LOADS_SQL = f"""
SELECT load_id, min(load_id) OVER (PARTITION BY content) AS original_load_id, row_count
FROM (
    SELECT load_id, list_sort(list(json_array({sql.COLUMNS}, exported_at)::VARCHAR)) AS content,
           count(*) AS row_count
    FROM {sql.WAREHOUSE} GROUP BY load_id
)
QUALIFY load_id > original_load_id"""


def diff_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees added, removed or changed between successive uploads of a path."""
    dataset = Dataset(spark, data_dir)
    return upload_audits.diff_upload_versions(
        dataset.read("roster_files"), dataset.read("roster_lines")
    )


VERSION_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT file_id AS later,
           lag(file_id) OVER (PARTITION BY file_path ORDER BY uploaded_at, file_id) AS earlier
    FROM roster_files QUALIFY earlier IS NOT NULL
), staff AS {sql.greatest_per("file_id, id", "line_no", sql.RECORDS, "id IS NOT NULL")}
SELECT later AS file_id, id, earlier AS previous_file_id,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed'
            WHEN NOT {sql.same("n", "o")} THEN 'changed' END AS change_kind
FROM (SELECT * FROM pairs JOIN staff ON file_id = later) n
FULL JOIN (SELECT * FROM pairs JOIN staff ON file_id = earlier) o USING (later, earlier, id)
WHERE change_kind IS NOT NULL"""
