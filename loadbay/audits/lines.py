"""Pre-load audits that report how a table of raw lines would be parsed."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadbay import employees
from loadbay.functions.integers import lenient_integer, parse_plain_integer
from loadbay.functions.text import count_occurrences, has_field
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import (
    DIALECTS,
    LENIENT,
    LINE_KEY,
    STRICT,
    Layout,
    is_blank_for_csv,
    parse_permissive_record,
)


def compare_parse_modes(
    lines: DataFrame,
    layout: Layout = employees.LAYOUT,
    csv_schema: StructType = employees.SCHEMA_32_BIT,
) -> DataFrame:
    """For each file, count the rows each parse mode produces and the lines where modes disagree.

    Permissive mode drops each file's first line. Numbering the lines would require a full shuffle,
    so the counts include that line and then subtract its contribution.
    """
    line, fields = col("line_text"), col("fields")
    strict_values = layout.values(fields, STRICT)
    lenient_values = dict(
        zip(layout.names, layout.values(fields, LENIENT), strict=True)
    )
    has_error = _any(
        strict_values[index].isNull() for index in layout.integer_positions.values()
    )
    has_mismatch = _any(
        ~col("csv")[name].eqNullSafe(value) for name, value in lenient_values.items()
    )
    is_record = col("is_record")
    flags_df = (
        lines.withColumns(
            {"is_record": layout.is_record(line), "fields": layout.split(line)}
        )
        .withColumn("csv", when(is_record, parse_permissive_record(line, csv_schema)))
        .select(
            "file_id",
            when(~is_blank_for_csv(line), col("line_no")).alias("csv_line_no"),
            is_record,
            (is_record & has_error).alias("has_error"),
            (is_record & has_mismatch).alias("differs"),
        )
    )

    def count_first_line_if(flag: Column) -> Column:
        return coalesce(min_by(flag.cast("long"), "csv_line_no"), lit(0))

    permissive_rows = count("csv_line_no") - count_first_line_if(lit(True))
    lenient_rows = count_if(is_record)
    only_lenient = count_first_line_if(is_record)
    return flags_df.groupBy("file_id").agg(
        permissive_rows.alias("permissive_rows"),
        (lenient_rows - count_if("has_error")).alias("strict_rows"),
        count_if("has_error").alias("strict_errors"),
        lenient_rows.alias("lenient_rows"),
        (permissive_rows - lenient_rows + only_lenient).alias("only_permissive"),
        only_lenient.alias("only_lenient"),
        (count_if("differs") - count_first_line_if(col("differs"))).alias(
            "values_differ"
        ),
    )


def find_lenient_coercions(
    lines: DataFrame, layout: Layout = employees.LAYOUT
) -> DataFrame:
    """List the integer fields that lenient parsing truncates, coerces or sets to null."""
    line = col("line_text")
    raw_text = col("raw_text")
    integer_fields = [
        struct(lit(name), LENIENT.trim(get("fields", index)))
        for name, index in layout.integer_positions.items()
    ]
    return (
        lines.filter(layout.is_record(line))
        .withColumn("fields", layout.split(line))
        .select(
            *LINE_KEY, inline(array(*integer_fields)).alias("field_name", "raw_text")
        )
        .filter(parse_plain_integer(raw_text).isNull())
        .withColumn("loaded_value", lenient_integer(raw_text))
    )


def detect_file_dialects(lines: DataFrame, header_name: str = "id") -> DataFrame:
    """Detect each file's most common delimiter and field count, and whether it has a header.

    Ties are broken by ``DIALECTS`` order, then by the larger field count. The first line with the
    selected delimiter and field count is a header if one of its fields is ``header_name``.
    """
    line = col("line_text")

    def build_candidate(rank: int, delimiter: str) -> Column:
        is_header = line.contains(delimiter) & has_field(
            line, header_name, delimiter, " "
        )
        return struct(
            lit(rank).alias("rank"),
            (count_occurrences(line, delimiter) + 1).alias("field_count"),
            is_header.alias("is_header"),
        )

    candidates = array(
        *(
            build_candidate(rank, delimiter)
            for rank, delimiter in enumerate(DIALECTS.values())
        )
    )
    # Keep the first delimiter's candidate for every line so those rows give the total line count.
    has_delimiter = col("field_count") > 1
    is_first_dialect = col("rank") == 0
    candidate_counts = (
        lines.select(*LINE_KEY, inline(candidates))
        .filter(has_delimiter | is_first_dialect)
        .groupBy("file_id", "rank", "field_count")
        .agg(
            count("*").alias("lines"),
            min_by("is_header", "line_no").alias("has_header"),
        )
    )
    sort_key = struct("lines", -col("rank"), "field_count", "rank", "has_header")
    best_candidate = F.max(when(has_delimiter, sort_key))
    return candidate_counts.groupBy("file_id").agg(
        get(lit(list(DIALECTS)), best_candidate["rank"]).alias("dialect"),
        best_candidate["field_count"].alias("field_count"),
        coalesce(best_candidate["lines"], lit(0)).alias("matching_lines"),
        coalesce(best_candidate["has_header"], lit(False)).alias("has_header"),
        F.sum(when(is_first_dialect, col("lines"))).alias("line_count"),
    )


def sample_lines_for_review(
    lines: DataFrame,
    listing: DataFrame,
    sample_size: int = 20,
    layout: Layout = employees.LAYOUT,
) -> DataFrame:
    """Take a stratified sample of ``sample_size`` lines per feed and outcome.

    Sampling is deterministic: it selects the line keys with the lowest SHA-256 hashes. Each task
    keeps only its local top-k lines, which avoids shuffling a large feed.
    """
    feed_lookup = Lookup(listing.select("file_id", "feed"), "file_id")
    sample_rank = row_number().over(
        Window.partitionBy("feed", "outcome").orderBy("lot")
    )
    return (
        feed_lookup.attach(lines)
        .withColumn("outcome", layout.outcome(col("line_text")))
        .withColumn("lot", sha2(concat_ws(":", *LINE_KEY), 256))
        .withColumn("place", sample_rank)
        .filter(col("place") <= sample_size)
        .select("feed", "outcome", *LINE_KEY, "line_text")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
