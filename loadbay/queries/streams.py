"""Run streaming queries over the dataset's tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay import employees
from loadbay.operators.records import LINE_KEY
from loadbay.plans.replication import read_serving_stores
from loadbay.queries import sql_parts as sql
from loadbay.queries.sandbox import Sandbox
from loadbay.streaming import loads, monitors, syncs
from loadbay.streaming.batches import Schedule, await_all
from loadbay.workspace import scratch_path


def _run_once_schedule(spark: SparkSession) -> Schedule:
    return Schedule(scratch_path(spark, "checkpoint"))


def stream_land_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line of incoming text files once, with its file, line number and load time."""
    sandbox = Sandbox(spark, data_dir)
    landing_table = sandbox.new_table("notes")
    await_all(
        loads.land_text(
            sandbox.stream("note_files"), landing_table, _run_once_schedule(spark)
        )
    )
    return landing_table.read()


def stream_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming lines into the warehouse or quarantine, and return the union of both."""
    sandbox = Sandbox(spark, data_dir)
    lines = sandbox.stream("roster_lines")
    warehouse = sandbox.new_table("employees")
    quarantine = sandbox.new_table("quarantine")
    await_all(
        loads.load_with_quarantine(
            lines, warehouse, quarantine, _run_once_schedule(spark)
        )
    )
    loaded = warehouse.read().withColumn("destination", lit("warehouse"))
    quarantined = quarantine.read().withColumn("destination", lit("quarantine"))
    combined = loaded.unionByName(quarantined, allowMissingColumns=True)
    return combined.select(*LINE_KEY, "destination", *employees.COLUMNS, "line_text")


ROUTED_LINES_SQL = f"""
SELECT file_id, line_no, if({sql.IS_RECORD}, 'warehouse', 'quarantine') AS destination,
       {sql.COLUMNS}, if({sql.IS_RECORD}, NULL, line_text) AS line_text
FROM roster_lines LEFT JOIN {sql.RECORDS} USING (file_id, line_no) WHERE NOT {sql.IS_HEADER}"""


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of warehouse rows into the keyed store, keeping the latest export per id."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.target("keyed", sandbox.keyed_store())
    await_all(
        syncs.upsert_latest(
            sandbox.stream("warehouse_employees"), [target], _run_once_schedule(spark)
        )
    )
    return target.store.read()


FRESHEST_KEYED_STORE_SQL = sql.with_badge(
    sql.apply_upsert(
        "keyed_store",
        sql.upsert_batch(
            sql.KEYED_ROW_IS_VALID, order="exported_at, loaded_at, load_id"
        ),
    )
)


def stream_replicate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming lines, append them to a warehouse table and upsert them into both stores."""
    sandbox = Sandbox(spark, data_dir)
    lines = sandbox.stream("roster_lines")
    warehouse = sandbox.new_table("employees")
    targets = [
        sandbox.target("keyed", sandbox.keyed_store()),
        sandbox.target("relational", sandbox.relational_store()),
    ]
    await_all(syncs.replicate(lines, warehouse, targets, _run_once_schedule(spark)))
    return read_serving_stores(targets)


STORES_FROM_LINES_SQL = sql.upsert_both_stores(sql.RECORDS, "file_id, line_no")


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported records that are redelivered by retries and reruns."""
    sandbox = Sandbox(spark, data_dir)
    rows = sandbox.stream("warehouse_employees")
    deliveries = sandbox.new_table("deliveries")
    dedup_keys = [*employees.COLUMNS, "exported_at"]
    await_all(
        loads.deduplicate_stream(
            rows, dedup_keys, deliveries, _run_once_schedule(spark)
        )
    )
    return deliveries.read()


DELIVERIES_SQL = f"SELECT DISTINCT {sql.COLUMNS}, exported_at FROM {sql.WAREHOUSE}"


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of accepted, dropped and malformed lines per feed and hour."""
    sandbox = Sandbox(spark, data_dir)
    lines = sandbox.stream("roster_lines")
    counts = sandbox.new_table("health")
    await_all(
        monitors.ingest_health(
            lines, sandbox.read("roster_files"), counts, _run_once_schedule(spark)
        )
    )
    return counts.read()


INGEST_HEALTH_SQL = f"""
SELECT feed, date_trunc('hour', uploaded_at) AS hour_start, count(*) AS line_count,
       count(*) FILTER ({sql.IS_HEADER}) AS header_lines,
       count(*) FILTER ({sql.IS_RECORD}) AS record_lines,
       line_count - header_lines - record_lines AS dropped_lines,
       record_lines - count(id) AS null_id_lines
FROM roster_lines
LEFT JOIN {sql.RECORDS} USING (file_id, line_no)
LEFT JOIN {sql.LISTING} USING (file_id)
GROUP BY feed, hour_start"""


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's incoming uploads into bursts, so that one load runs per delivery."""
    sandbox = Sandbox(spark, data_dir)
    bursts = sandbox.new_table("bursts")
    await_all(
        monitors.upload_bursts(
            sandbox.stream("roster_files"), bursts, _run_once_schedule(spark)
        )
    )
    return bursts.read()


UPLOAD_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, uploaded_at > lag(uploaded_at) OVER in_feed + INTERVAL 30 MINUTE AS starts
    FROM {sql.LISTING} WINDOW in_feed AS (PARTITION BY feed ORDER BY uploaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY feed ORDER BY uploaded_at) AS burst
    FROM marked
)
SELECT feed, min(uploaded_at) AS first_upload_at, max(uploaded_at) AS last_upload_at,
       count(*) AS upload_count, max(file_id) AS highest_file_id
FROM numbered GROUP BY feed, burst"""
