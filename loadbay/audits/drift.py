"""Detect schema drift between staged JSON payloads and their schema descriptors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    get,
    inline,
    posexplode,
    size,
)

from loadbay.functions.json_text import parse_object, token_text, token_type
from loadbay.functions.rows import pushdown_barrier
from loadbay.operators.json_records import Descriptors, declared_fields


def detect_schema_drift(records: DataFrame, descriptors: Descriptors) -> DataFrame:
    """Count records by schema id, top-level key and JSON type, and include the declared type.

    Payloads that are not JSON objects are skipped. For duplicate keys, the last value is used.
    """
    keys = col("parsed.keys")
    is_last_occurrence = col("all_distinct") | (
        array_position(keys, col("key")) == col("at") + 1
    )
    observed_df = (
        records.select("schema_id", parse_object(col("payload")).alias("parsed"))
        .withColumn("parsed", pushdown_barrier(col("parsed")))
        .withColumn("all_distinct", size(array_distinct(keys)) == size(keys))
        .select("*", posexplode(keys).alias("at", "key"))
        .filter(is_last_occurrence)
        .groupBy(
            "schema_id",
            token_text(col("key")).alias("field_name"),
            token_type(get("parsed.tokens", "at")).alias("found_type"),
        )
        .agg(count("*").alias("record_count"))
    )
    declared_df = (
        declared_fields(records.sparkSession, descriptors)
        .select("schema_id", inline("fields"))
        .withColumnsRenamed({"name": "field_name", "type": "declared_type"})
    )
    return observed_df.join(declared_df, ["schema_id", "field_name"], "left").select(
        "schema_id", "field_name", "found_type", "declared_type", "record_count"
    )
