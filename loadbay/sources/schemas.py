"""Schema descriptor files and helpers for schema validation, evolution and alignment.

A descriptor is a JSON object with a single key, of any name, whose value is the list of fields::

    {"fields": [{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}]}
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.errors import SchemaMismatchError, InvalidDescriptorError
from loadbay.sources.folders import Location

# Field types and modes supported in a descriptor.
SPARK_TYPES = {"INTEGER": LongType(), "STRING": StringType()}
IS_NULLABLE = {"NULLABLE": True, "REQUIRED": False}

TYPE_NAMES = {data_type: name for name, data_type in SPARK_TYPES.items()}
MODE_NAMES = {nullable: name for name, nullable in IS_NULLABLE.items()}


def parse_descriptor(descriptor: str | dict) -> StructType:
    """Parse a descriptor, given as a JSON string or a dict, into a Spark schema."""
    try:
        document = json.loads(descriptor) if isinstance(descriptor, str) else descriptor
        (entries,) = document.values()
        fields = [
            (e["name"], SPARK_TYPES[e["type"]], IS_NULLABLE[e["mode"]]) for e in entries
        ]
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise InvalidDescriptorError(
            f"expected one list of name, type and mode: {error!r}"
        ) from error
    unique_names = {name for name, _, _ in fields if isinstance(name, str)}
    if not fields or len(unique_names) != len(fields):
        raise InvalidDescriptorError(
            "expected at least one field, each with a name of its own"
        )
    return StructType([StructField(*field) for field in fields])


def read_descriptor(spark: SparkSession, schema_file: str) -> StructType:
    """Read a descriptor file from any file system."""
    return parse_descriptor(Location(spark, schema_file).read_text())


def serialize_descriptor(schema: StructType) -> str:
    """Serialize a schema as a JSON descriptor."""
    fields = [
        {
            "name": field.name,
            "type": TYPE_NAMES[field.dataType],
            "mode": MODE_NAMES[field.nullable],
        }
        for field in schema
    ]
    return json.dumps({"fields": fields}, indent=2)


def quoted_name(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks."""
    return col(quoted_name(name))


def require_same_columns(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless column names and types match, ignoring order."""
    if {f.name: f.dataType for f in actual} != {f.name: f.dataType for f in expected}:
        raise SchemaMismatchError(
            f"got {actual.simpleString()}, expected {expected.simpleString()}"
        )


def widened(current: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, appending new columns and widening conflicting types."""
    types = {field.name: field.dataType for field in current}
    for field in incoming:
        types[field.name] = _widen_type(
            field.name, types.get(field.name), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _widen_type(name: str, current: DataType | None, incoming: DataType) -> DataType:
    if current in (None, incoming):
        return incoming
    if isinstance(current, IntegralType) and isinstance(incoming, IntegralType):
        return LongType()
    if all(
        isinstance(data_type, (IntegralType, StringType))
        for data_type in (current, incoming)
    ):
        return StringType()
    raise SchemaMismatchError(f"no type for {name} holds both {current} and {incoming}")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(field: StructField) -> Column:
        column = quoted_column(field.name) if field.name in source_types else lit(None)
        if source_types.get(field.name) == field.dataType:
            return column
        return column.cast(field.dataType).alias(field.name)

    return df.select(*map(align_column, schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty at planning time."""
    return align_to_schema(spark.range(0).select(), schema).limit(0)
