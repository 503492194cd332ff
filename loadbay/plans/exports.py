"""Export a warehouse table to CSV files that another system can load losslessly.

Each export is a new folder with ``schema.json``, a ``manifest`` of its files and their record
counts, and one partition per load day. Once the files pass read-back validation, the export is
committed by a numbered pointer file in ``exports``. The highest number is the current export.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.errors import SetupError, RowCountMismatchError
from loadbay.functions.rows import content_digest
from loadbay.plans.copies import load_day
from loadbay.sources.folders import Location
from loadbay.sources.schemas import quoted_column, serialize_descriptor
from loadbay.sources.tables import Table

log = logging.getLogger(__name__)

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def export_csv(source: Table, columns: Sequence[str], target: str) -> DataFrame:
    """Publish a new export and return ``read_export``. On failure, the old one stays current.

    Nulls are written as empty fields. Strings are quoted if they are empty or contain a comma,
    quote or line break. A large day is split into files of about Spark's advisory partition size.
    """
    spark = source.spark
    root = Location(source.spark, target)
    df = source.read().select(*columns, load_day().alias("load_day"))
    schema = StructType(df.schema.fields[:-1])
    with (root / "data").draft_folder() as folder:
        (folder / "schema.json").create_text(serialize_descriptor(schema))
        _write_daily_partitions(df, schema, f"{folder}/files")
        records = _read_records(folder)
        manifest_df = records.groupBy("file").agg(count("*").alias("records"))
        manifest_df.write.csv(f"{folder}/manifest", header=True)
        if _digest(_parse_records(records, schema)) != _digest(df):
            raise RowCountMismatchError(
                f"the exported files do not read back as the rows of {source}"
            )
        (root / f"exports/{_latest_export_number(root) + 1:012d}").create_text(
            f"data/{folder.name}"
        )
    log.info("exported %s to %s", source, folder)
    return read_export(spark, target)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read ``load_day`` and ``record_text`` from the current export, excluding headers."""
    return _read_records(current_export(spark, target)).drop("file")


def current_export(spark: SparkSession, target: str) -> Location:
    root = Location(spark, target)
    if not (export_number := _latest_export_number(root)):
        raise SetupError(f"there is no export in {root}")
    return root / (root / f"exports/{export_number:012d}").read_text()


def _latest_export_number(root: Location) -> int:
    return next(
        (int(name) for name in (root / "exports").child_names() if name.isdigit()), 0
    )


def _encode_csv_field(field: StructField) -> Column:
    text = quoted_column(field.name).cast("string")
    if field.dataType == StringType():
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(text)
    return coalesce(text, lit(""))


def _write_daily_partitions(rows: DataFrame, schema: StructType, folder: str) -> None:
    """Write records partitioned by load day, as text to bypass Spark's CSV quoting rules."""
    header = ",".join(schema.names) + "\n"

    def prepend_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_day = np.datetime64("NaT")
        for batch in filter(len, batches):
            days = batch["load_day"].to_numpy(zero_copy_only=False)
            prefixes = pc.if_else(days != np.append(last_day, days[:-1]), header, "")
            last_day = days[-1]
            yield batch.set_column(
                0, "value", pc.binary_join_element_wise(prefixes, batch[0], "")
            )

    lines = rows.select(
        concat_ws(",", *map(_encode_csv_field, schema)).alias("value"), "load_day"
    )
    rebalanced_df = lines.hint("rebalance", "load_day").sortWithinPartitions("load_day")
    with_headers_df = rebalanced_df.mapInArrow(prepend_headers, lines.schema)
    # Sort explicitly, since the writer's own sort by day could move a header.
    sorted_df = with_headers_df.sortWithinPartitions(
        "load_day", ~col("value").startswith(header)
    )
    sorted_df.write.partitionBy("load_day").option("maxRecordsPerFile", 0).text(folder)


def _read_records(export_folder: Location) -> DataFrame:
    """Read an export's raw records. Files are read whole because a record may span lines."""
    file_path = substring_index("_metadata.file_path", "/", -3)
    return (
        export_folder.spark.read.text(
            f"{export_folder}/files", wholetext=True, recursiveFileLookup=True
        )
        .select(
            file_path.alias("file"),
            regexp_extract(file_path, "load_day=([^/]*)", 1)
            .try_cast("date")
            .alias("load_day"),
            "value",
        )
        .select(
            "file",
            "load_day",
            posexplode(regexp_extract_all("value", lit(_RECORD_PATTERN))).alias(
                "at", "record_text"
            ),
        )
        .filter("at > 0")
        .drop("at")
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    def parse_field(index: int, field: StructField) -> Column:
        raw = nullif(get("fields", index), lit(""))
        unquoted = replace(regexp_replace(raw, r'\A"|"\z', ""), lit('""'), lit('"'))
        return unquoted.try_cast(field.dataType).alias(field.name)

    fields = regexp_extract_all(concat("record_text", lit(",")), lit(_FIELD_PATTERN))
    values = (parse_field(i, field) for i, field in enumerate(schema))
    return records.withColumn("fields", fields).select(*values, "load_day")


def _digest(rows: DataFrame) -> str:
    return rows.agg(content_digest(rows.columns)).first()[0]
