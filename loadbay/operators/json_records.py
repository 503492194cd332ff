"""Validate staged JSON records against the schema descriptors they reference."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    format_string,
    get,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from loadbay.errors import SetupError, InvalidDescriptorError
from loadbay.functions.json_text import get_member, parse_object, token_text, token_type
from loadbay.sources.schemas import TYPE_NAMES, parse_descriptor
from loadbay.workspace import local_dataframe

log = logging.getLogger(__name__)

MAX_DESCRIPTORS = 10_000

Descriptors = Mapping[int, StructType]


def parse_valid_descriptors(
    schemas_df: DataFrame, max_descriptors: int = MAX_DESCRIPTORS
) -> dict[int, StructType]:
    """Parse a table of ``(schema_id, schema_json)``, skipping invalid descriptors.

    Descriptors define tables, so they are collected to the driver like other table metadata.
    Exceeding ``max_descriptors`` raises ``SetupError``, in case a data table was passed by mistake.
    """
    rows = schemas_df.select("schema_id", "schema_json").head(max_descriptors + 1)
    if len(rows) > max_descriptors:
        raise SetupError(
            f"there are over {max_descriptors} descriptors; raise max_descriptors"
        )
    descriptors = {}
    for schema_id, schema_json in sorted(rows):
        try:
            descriptors[schema_id] = parse_descriptor(schema_json)
        except InvalidDescriptorError as error:
            log.warning("descriptor %s is unusable: %s", schema_id, error)
    return descriptors


def declared_fields(spark: SparkSession, descriptors: Descriptors) -> DataFrame:
    """Return one row per descriptor: ``schema_id`` and each field's name, type and nullability."""
    rows = [
        {
            "schema_id": schema_id,
            "fields": [(f.name, TYPE_NAMES[f.dataType], f.nullable) for f in schema],
        }
        for schema_id, schema in descriptors.items()
    ]
    fields_type = "array<struct<name: string, type: string, nullable: boolean>>"
    return local_dataframe(spark, rows, f"schema_id bigint, fields {fields_type}")


def validate_records(records_df: DataFrame, descriptors: Descriptors) -> DataFrame:
    """Return a rejection ``reason`` for each invalid record and ``cells`` for each valid one.

    ``cells`` holds the declared fields' values as strings, in descriptor order. Types are not
    coerced: a quoted number is not an INTEGER and a number is not a STRING. Each payload is parsed
    once, regardless of the number of descriptors, and is retained only for rejected records.
    """
    tokens = transform("fields", lambda field: get_member(col("parsed"), field["name"]))
    reason = (
        when(col("fields").isNull(), "no usable descriptor")
        .when(col("parsed").isNull(), "not a JSON object")
        .otherwise(get(array_compact(zip_with("fields", "tokens", _field_error)), 0))
    )
    is_valid = col("reason").isNull()
    return (
        records_df.join(
            declared_fields(records_df.sparkSession, descriptors), "schema_id", "left"
        )
        .withColumn("parsed", parse_object(col("payload")))
        .withColumn("tokens", tokens)
        .withColumn("reason", reason)
        .select(
            "record_id",
            "schema_id",
            "reason",
            when(~is_valid, col("payload")).alias("payload"),
            when(is_valid, transform("tokens", token_text)).alias("cells"),
        )
    )


def _field_error(field: Column, token: Column) -> Column:
    expected_type = when(field["type"] == "INTEGER", "integer").otherwise("string")
    actual_type = token_type(token)
    is_valid = (actual_type == expected_type) | (token.isNull() & field["nullable"])
    message = format_string(
        "%s: expected %s, got %s", field["name"], expected_type, actual_type
    )
    return when(~is_valid, message)
