"""Load the dataset's staged JSON records using their schema descriptors."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.audits.drift import detect_schema_drift
from loadbay.operators.json_records import parse_valid_descriptors
from loadbay.plans import json_loads
from loadbay.queries.sandbox import Sandbox
from loadbay.sources.dataset import Dataset

_VALIDATED_RECORDS_SQL = """
WITH documents AS (
    SELECT schema_id, TRY_CAST(schema_json AS JSON) AS document FROM schema_files
), entries AS (
    SELECT schema_id, unnest(json_extract(document, '$.*[*]')) AS entry
    FROM documents WHERE len(json_keys(document)) = 1
), declared AS (
    SELECT schema_id, entry->>'name' AS field_name, entry->>'type' AS declared_type,
           entry->>'mode' AS field_mode
    FROM entries
    WINDOW descriptor AS (PARTITION BY schema_id)
    QUALIFY count(*) OVER descriptor = count(DISTINCT field_name) FILTER (
        declared_type IN ('INTEGER', 'STRING') AND field_mode IN ('NULLABLE', 'REQUIRED')
    ) OVER descriptor
), objects AS (
    SELECT record_id, schema_id, TRY_CAST(payload AS JSON) AS object
    FROM json_records WHERE json_type(object) = 'OBJECT'
), members AS (
    SELECT record_id, schema_id, field_name, member->>'$' AS text,
           CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                THEN if(TRY_CAST(text AS BIGINT) IS NULL, 'number', 'integer')
                WHEN json_type(member) = 'DOUBLE' THEN 'number'
                WHEN json_type(member) = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(json_type(member)), 'null') END AS found_type
    FROM (
        SELECT *, unnest(json_keys(object)) AS field_name,
               unnest(json_extract(object, '$.*')) AS member,
               generate_subscripts(json_keys(object), 1) AS place
        FROM objects
    )
    QUALIFY place = max(place) OVER (PARTITION BY record_id, field_name)
), accepted_cells AS (
    SELECT record_id, schema_id, field_name, declared_type, text
    FROM objects
    JOIN declared USING (schema_id)
    LEFT JOIN members USING (record_id, schema_id, field_name)
    QUALIFY bool_and(if(
        coalesce(found_type, 'null') = 'null',
        field_mode = 'NULLABLE',
        found_type = lower(declared_type)
    )) OVER (PARTITION BY record_id)
)"""


def load_json_by_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records into one typed table per descriptor and return their field values."""
    sandbox = Sandbox(spark, data_dir)
    return json_loads.load_by_descriptor(
        sandbox.read("json_records"),
        parse_valid_descriptors(sandbox.read("schema_files")),
        lambda schema_id: sandbox.new_table(f"records_{schema_id}"),
        sandbox.new_table("quarantine"),
    )


TYPED_CELLS_SQL = f"""{_VALIDATED_RECORDS_SQL}
SELECT record_id, field_name, if(declared_type = 'INTEGER', text, NULL)::BIGINT AS int_value,
       if(declared_type = 'STRING', text, NULL) AS text_value
FROM accepted_cells"""


def append_with_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records of all schema versions to one table and return its column statistics."""
    sandbox = Sandbox(spark, data_dir)
    return json_loads.append_with_schema_evolution(
        sandbox.read("json_records"),
        parse_valid_descriptors(sandbox.read("schema_files")),
        sandbox.new_table("records"),
        sandbox.new_table("quarantine"),
    )


WIDENED_COLUMNS_SQL = f"""{_VALIDATED_RECORDS_SQL}
SELECT field_name AS column_name, max(declared_type) AS column_type,
       min(schema_id) AS first_schema_id, count(text) AS filled_rows,
       (SELECT count(DISTINCT record_id) FROM accepted_cells) - count(text) AS null_rows
FROM accepted_cells GROUP BY field_name"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing staged keys and value types with their descriptors."""
    dataset = Dataset(spark, data_dir)
    return detect_schema_drift(
        dataset.read("json_records"),
        parse_valid_descriptors(dataset.read("schema_files")),
    )


SCHEMA_DRIFT_SQL = f"""{_VALIDATED_RECORDS_SQL}
SELECT schema_id, field_name, found_type, declared_type, count(*) AS record_count
FROM members LEFT JOIN declared USING (schema_id, field_name) GROUP BY ALL"""
