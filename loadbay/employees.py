"""The employee schema used by the built-in jobs, and the specs of its two serving stores."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.operators.limits import StoreSpec
from loadbay.operators.records import Layout

COLUMNS = ("id", "name", "age", "city", "department", "salary")
VALUES = COLUMNS[1:]
INTEGER_COLUMNS = ("id", "age", "salary")

LOAD_ORDER = ("loaded_at", "load_id")
"""Orders warehouse rows by the load that appended them."""

EXPORT_ORDER = ("exported_at", *LOAD_ORDER)
"""Orders warehouse rows by source export time, then by load."""


def _build_schema(int_type: DataType) -> StructType:
    types = {
        name: int_type if name in INTEGER_COLUMNS else StringType() for name in COLUMNS
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMA = _build_schema(LongType())
SCHEMA_32_BIT = _build_schema(IntegerType())

LAYOUT = Layout(SCHEMA)

KEYED_STORE = StoreSpec(SCHEMA, key=("id",))
RELATIONAL_STORE = StoreSpec(SCHEMA_32_BIT, key=("id",), max_text_length=100)
