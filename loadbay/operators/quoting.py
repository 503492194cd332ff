"""Recover records that strict and lenient parsing reject because of quoted fields."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    when,
)

from loadbay.functions.rows import pushdown_barrier
from loadbay.functions.text import count_occurrences
from loadbay.operators.records import LENIENT, LINE_KEY, Layout
from loadbay.operators.running import with_running_aggregate_per_file


def split_quoted_fields(line: Column, layout: Layout) -> Column:
    """Split a line on unquoted delimiters, or return null if it does not match the layout.

    Each field must either contain no quotes or be fully quoted, with inner quotes doubled.
    """
    delimiter = re.escape(layout.delimiter)
    field_pattern = rf'("(?:[^"]++|"")*+"|(?:(?!{delimiter})[^"])*+)'
    line_pattern = rf"\A{delimiter.join([field_pattern] * layout.width)}\z"
    terminated_line = concat(line, lit(layout.delimiter))
    fields = regexp_extract_all(terminated_line, lit(field_pattern + delimiter), 1)
    return when(line.rlike(line_pattern), fields)


def unquote_fields(fields: Column, layout: Layout) -> Column:
    """Unquote the fields returned by ``split_quoted_fields``.

    In integer fields, the delimiter is treated as a thousands separator and removed.
    """

    def unquote_field(index: int) -> Column:
        unquoted = regexp_replace(get(fields, index), r'\A"|"\z', "")
        text = replace(unquoted, lit('""'), lit('"'))
        is_integer = index in layout.integer_positions.values()
        return replace(text, lit(layout.delimiter)) if is_integer else text

    return array(*map(unquote_field, range(layout.width)))


def recover_quoted_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Leniently read the lines that have too many fields only because quotes hold the delimiter."""
    line, fields = col("line_text"), col("fields")
    return (
        lines_df.filter(
            (layout.field_count(line) > layout.width) & ~layout.is_header(line)
        )
        .select(
            *LINE_KEY,
            pushdown_barrier(split_quoted_fields(line, layout)).alias("fields"),
        )
        .filter(fields.isNotNull())
        .withColumn("fields", pushdown_barrier(unquote_fields(fields, layout)))
        .select(*LINE_KEY, *layout.values(fields, LENIENT))
    )


def reassemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records with a quoted field that spans multiple lines.

    ``closed`` is false if the quote is still open at end of file. Each record becomes one value, so
    use ``multiline_record_fragments`` if a very large file may contain an unterminated quote.
    """
    return _concat_fragments(
        multiline_record_fragments(lines_df), "file_id", "record_no"
    ).drop("record_no")


def multiline_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Return multiline records, numbered within each file, as one fragment per block of lines.

    A line with an odd quote count opens a record and the next such line in the file closes it, so a
    running count of these lines assigns each line to its record. Joining a record's fragments with
    newlines in line order reconstructs it. ``closed`` marks the fragment with the closing quote.
    """
    marked_df = lines_df.withColumn("odd", count_occurrences(col("line_text"), '"') % 2)
    counted_df = with_running_aggregate_per_file(
        marked_df, "odd_so_far", col("odd").cast("long"), F.sum
    )
    in_quotes = col("odd_so_far") % 2 == 1
    multiline_df = counted_df.filter(in_quotes | (col("odd") == 1)).select(
        "file_id",
        "block",
        shiftright(col("odd_so_far") + 1, 1).alias("record_no"),
        col("line_no").alias("first_line_no"),
        col("line_no").alias("last_line_no"),
        col("line_text").alias("record_text"),
        (~in_quotes).alias("closed"),
    )
    # Concatenate within each block, where the lines are already co-located.
    return _concat_fragments(multiline_df, "file_id", "block", "record_no").drop(
        "block"
    )


def _concat_fragments(fragments_df: DataFrame, *group_cols: str) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("first_line_no", "record_text")))
    return fragments_df.groupBy(*group_cols).agg(
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        array_join(sorted_fragments["record_text"], "\n").alias("record_text"),
        bool_or("closed").alias("closed"),
    )
