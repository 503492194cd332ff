"""Read landed files as one row per line, so reports can reference a file and line number."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from loadbay.operators.lookup import Lookup
from loadbay.sources.text import Paths, file_path, packing_small_files, read_lines
from loadbay.workspace import materialize


def read_line_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``(file_id, line_no, line_text)``, with the path as the ID and 1-based line numbers.

    Spark reads a large file as multiple splits whose starting line numbers are unknown. Lines
    are numbered within each split, then offset by the line counts of the preceding splits. This
    avoids sorting a file or reading it in a single task.
    """
    split_key = ("file_id", "split_start")
    raw_df = read_lines(spark, paths).select(
        file_path().alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    with packing_small_files(spark):
        df = materialize(
            raw_df.withColumn("line_no", _row_number_in_run(xxhash64(*split_key)))
        )

    file_window = Window.partitionBy("file_id").orderBy("split_start")
    line_offset = F.sum("count").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*split_key).count().select(*split_key, line_offset.alias("before"))
    )
    line_no = col("line_no") + coalesce("before", lit(0))
    joined_df = Lookup(offsets_df.dropna(), *split_key).attach(df)
    return joined_df.select("file_id", line_no.alias("line_no"), "line_text")


def _row_number_in_run(group_key: Column) -> Column:
    """Number a partition's rows in read order, restarting at 1 whenever ``group_key`` changes."""

    def number_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_row_num = None, 0
        for batch in batches:
            keys = batch.to_numpy()
            idx = np.arange(len(batch))
            is_run_start = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            row_nums = (
                idx
                + 1
                - np.maximum.accumulate(np.where(is_run_start, idx, -last_row_num))
            )
            last_key, last_row_num = keys[-1], row_nums[-1]
            yield pa.array(row_nums)

    return arrow_udf(number_rows, "bigint").asNondeterministic()(group_key)
