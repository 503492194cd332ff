"""Map fields to columns by the names in a file's header lines instead of by position."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    nvl,
    size,
    struct,
    when,
)

from loadbay.functions.text import ascii_lower, has_field, split_and_trim
from loadbay.operators.records import LENIENT, LINE_KEY, Layout
from loadbay.operators.running import with_running_aggregate_per_file


def is_header_line(line: Column, layout: Layout, markers: Sequence[str]) -> Column:
    """Check whether a line contains every marker name as a field, in any order."""
    conditions = [
        has_field(line, name, layout.delimiter, LENIENT.white_space) for name in markers
    ]
    return reduce(operator.and_, conditions)


def parse_by_header(
    lines_df: DataFrame, layout: Layout, markers: Sequence[str]
) -> DataFrame:
    """Parse each line using the nearest preceding header in its file, or by position if none.

    Name matching ignores ASCII case. Unknown names are ignored, missing columns are null and a
    duplicate name uses its first position. Returns one row per non-header line with its leniently
    parsed values. If the field count does not match, ``misfit_text`` holds the raw line.
    """
    line = col("line_text")
    names = split_and_trim(ascii_lower(line), layout.delimiter, LENIENT.white_space)
    marked_df = lines_df.withColumn(
        "names", when(is_header_line(line, layout, markers), names)
    )
    positions = [
        array_position("names", name.lower()).cast("int") - 1 for name in layout.names
    ]
    header = struct(
        "line_no", size("names").alias("width"), array(*positions).alias("at")
    )
    is_header = col("names").isNotNull()
    filled_df = with_running_aggregate_per_file(
        marked_df, "header", when(is_header, header), F.max
    )

    field_indices = [nvl(col("header.at")[i], lit(i)) for i in range(layout.width)]
    reordered = [get("fields", index) for index in field_indices]
    width_matches = size("fields") == nvl("header.width", lit(layout.width))
    return (
        filled_df.filter(~is_header)
        .withColumn("fields", layout.split(line))
        .withColumns(
            {"fields": array(*reordered), "misfit_text": when(~width_matches, line)}
        )
        .select(*LINE_KEY, *layout.values(col("fields"), LENIENT), "misfit_text")
    )
