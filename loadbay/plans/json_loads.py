"""Load staged JSON records, ``(record_id, schema_id, payload)``, using their schema descriptors."""

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadbay.operators.json_records import Descriptors, validate_records
from loadbay.sources.schemas import TYPE_NAMES, quoted_column, widened
from loadbay.sources.tables import ParquetTable, Table
from loadbay.workspace import (
    local_dataframe,
    materialize,
    observe_metrics,
    run_concurrently,
)

log = logging.getLogger(__name__)

_CELLS_SCHEMA = (
    "record_id bigint, field_name string, int_value bigint, text_value string"
)
_COLUMN_REPORT_SCHEMA = (
    "column_name string, column_type string, first_schema_id bigint, "
    "filled_rows bigint, null_rows bigint"
)


def load_by_descriptor(
    records: DataFrame,
    descriptors: Descriptors,
    get_table: Callable[[int], Table],
    quarantine: Table,
) -> DataFrame:
    """Overwrite one typed table per descriptor in use, and quarantine the rejected records.

    ``get_table`` maps a schema id to its table. Returns the loaded tables, unpivoted to one row
    per record and declared field.
    """
    spark = records.sparkSession
    validated_df, schema_ids = _validate_and_partition(records, descriptors)
    tables = {schema_id: get_table(schema_id) for schema_id in schema_ids}

    def load_table(schema_id: int) -> DataFrame:
        schema = descriptors[schema_id]
        column_map = _resolve_column_names(schema.fieldNames())
        values = [
            _extract_cell(lit(i), field, column_map) for i, field in enumerate(schema)
        ]
        accepted_df = validated_df.filter(col("accepted_by") == schema_id)
        loaded_count = tables[schema_id].replace(
            accepted_df.select("record_id", *values)
        )
        log.info("loaded %d records into %s", loaded_count, tables[schema_id])
        return _unpivot_to_cells(tables[schema_id].read(), schema, column_map)

    load_tasks = [partial(load_table, schema_id) for schema_id in schema_ids]
    _, *cell_dfs = run_concurrently(
        spark, [lambda: quarantine.replace(_select_rejected(validated_df)), *load_tasks]
    )
    return reduce(DataFrame.union, cell_dfs, local_dataframe(spark, [], _CELLS_SCHEMA))


def append_with_schema_evolution(
    records: DataFrame,
    descriptors: Descriptors,
    target: ParquetTable,
    quarantine: Table,
) -> DataFrame:
    """Append the accepted records of all descriptors to one table, adding columns as needed.

    A column that any descriptor declares as STRING is widened to string, with integers in decimal.
    Existing rows are not rewritten; they are widened on read. Returns the type and the table-wide
    non-null and null counts of each column that the appended records declare.
    """
    validated_df, schema_ids = _validate_and_partition(records, descriptors)
    schema = reduce(
        widened, (descriptors[schema_id] for schema_id in schema_ids), StructType()
    )
    column_map = _resolve_column_names(
        schema.fieldNames(), target.read().columns if target.exists() else ()
    )
    positions = {name: {} for name in schema.fieldNames()}
    for schema_id in schema_ids:
        for i, name in enumerate(descriptors[schema_id].fieldNames()):
            positions[name][schema_id] = i

    def get_field_position(name: str) -> Column:
        ids = lit(list(positions[name]))
        indices = lit(list(positions[name].values()))
        return map_from_arrays(ids.cast("array<long>"), indices)[col("schema_id")]

    values = [
        _extract_cell(get_field_position(field.name), field, column_map)
        for field in schema
    ]
    accepted_df = validated_df.filter(col("accepted_by").isNotNull()).select(
        "record_id", *values
    )
    rejected_count = quarantine.append(_select_rejected(validated_df))
    appended_count = target.append(accepted_df, widen=True)
    log.info("appended %d records and rejected %d", appended_count, rejected_count)

    if not schema_ids:
        return local_dataframe(target.spark, [], _COLUMN_REPORT_SCHEMA)
    target_df = target.read()
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(TYPE_NAMES[target_df.schema[column].dataType]).alias("column_type"),
            lit(min(positions[name])).cast("long").alias("first_schema_id"),
            count(quoted_column(column)).alias("filled_rows"),
            count_if(quoted_column(column).isNull()).alias("null_rows"),
        )
        for name, column in column_map.items()
    ]
    return target_df.agg(array(*column_stats).alias("report")).select(inline("report"))


def _validate_and_partition(
    records: DataFrame, descriptors: Descriptors
) -> tuple[DataFrame, list[int]]:
    """Validate all records once and materialize them by descriptor to enable partition pruning."""
    accepted_by = when(col("reason").isNull(), col("schema_id"))
    validated_df = validate_records(records, descriptors).withColumn(
        "accepted_by", accepted_by
    )
    validated_df, metrics = observe_metrics(
        validated_df, in_use=collect_set("accepted_by")
    )
    return materialize(validated_df, partition_by="accepted_by"), sorted(
        metrics.get["in_use"]
    )


def _select_rejected(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(col("accepted_by").isNull())
    return rejected_df.select("record_id", "schema_id", "reason", "payload")


def _resolve_column_names(
    field_names: Iterable[str], existing_cols: Iterable[str] = ()
) -> dict[str, str]:
    """Map each field name to a column name, appending underscores to resolve collisions.

    Field names are case-sensitive, but a table's column names must be unique ignoring case.
    """
    existing_by_lower = {name.lower(): name for name in existing_cols}
    used_names, column_map = {"", "record_id"}, {}
    for name in field_names:
        column = name
        while (
            column.lower() in used_names
            or existing_by_lower.get(column.lower(), column) != column
        ):
            column += "_"
        used_names.add(column.lower())
        column_map[name] = column
    return column_map


def _extract_cell(
    position: Column, field: StructField, column_map: dict[str, str]
) -> Column:
    return get("cells", position).cast(field.dataType).alias(column_map[field.name])


def _unpivot_to_cells(
    df: DataFrame, schema: StructType, column_map: dict[str, str]
) -> DataFrame:
    def build_cell(field: StructField) -> Column:
        values_by_type = {
            LongType(): lit(None).cast("long"),
            StringType(): lit(None).cast("string"),
        }
        values_by_type[field.dataType] = quoted_column(column_map[field.name])
        return struct(
            lit(field.name).alias("field_name"),
            values_by_type[LongType()].alias("int_value"),
            values_by_type[StringType()].alias("text_value"),
        )

    return df.select("record_id", inline(array(*map(build_cell, schema))))
