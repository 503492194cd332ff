"""Parse delimited lines into typed records using one of three parse modes.

* *Strict*: trim each field; an invalid integer field is an error.
* *Lenient*: trim each field; an integer field is parsed from its leading digits or becomes null.
* *Permissive*: Spark's CSV rules. Quotes are honored, nothing is trimmed and each line yields a row.

The strict and lenient modes parse only *record lines*: lines that have exactly the layout's
number of fields and do not start with its header prefix.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from loadbay.functions.integers import lenient_integer, strict_integer
from loadbay.functions.rows import pushdown_barrier, first_true_condition
from loadbay.functions.text import (
    count_occurrences,
    split_on,
    trim_characters,
    null_if_dangling_quote,
)

LINE_KEY = ("file_id", "line_no")
"""Key columns of a *line table*, whose third column is ``line_text``."""

DIALECTS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}
"""Source file delimiters by dialect name, most common first."""

# Whitespace characters trimmed by both the strict and lenient modes.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class ParseMode:
    """Rules for converting a field's raw text to a typed value."""

    white_space: str
    integer: Callable[[Column, str], Column]

    def trim(self, text: Column) -> Column:
        return trim_characters(text, self.white_space)

    def value(self, text: Column, field: StructField) -> Column:
        """Parse ``text`` into a column named after ``field``. Invalid integers become null."""
        if isinstance(field.dataType, IntegralType):
            return self.integer(text, self.white_space).alias(field.name)
        return self.trim(text).alias(field.name)


STRICT = ParseMode(_WHITE_SPACE + "\x1c\x1d\x1e\x1f\x85", strict_integer)
LENIENT = ParseMode(_WHITE_SPACE + "\ufeff", lenient_integer)


@dataclass(frozen=True)
class Layout:
    """The integer and string columns of a delimited file, in field order."""

    schema: StructType
    delimiter: str = ","

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def width(self) -> int:
        return len(self.schema)

    @property
    def integer_positions(self) -> dict[str, int]:
        """The position of each integer column, by name."""
        fields = enumerate(self.schema)
        return {
            field.name: i
            for i, field in fields
            if isinstance(field.dataType, IntegralType)
        }

    def split(self, line: Column) -> Column:
        return split_on(line, self.delimiter)

    def field_count(self, line: Column) -> Column:
        return count_occurrences(line, self.delimiter) + 1

    def is_header(self, line: Column) -> Column:
        """Check whether a line, anywhere in a file, starts with exactly the first column's name."""
        return line.startswith(self.names[0] + self.delimiter)

    def is_record(self, line: Column) -> Column:
        return ~self.is_header(line) & (self.field_count(line) == self.width)

    def outcome(self, line: Column) -> Column:
        """Classify a line by its load outcome: ``header``, ``record`` or ``dropped``."""
        return (
            when(self.is_header(line), "header")
            .when(self.field_count(line) == self.width, "record")
            .otherwise("dropped")
        )

    def values(self, fields: Column, reading: ParseMode) -> list[Column]:
        """Parse an array of raw fields into typed columns by position."""
        return [
            reading.value(get(fields, i), field) for i, field in enumerate(self.schema)
        ]


def read_records(
    lines: DataFrame,
    layout: Layout,
    reading: ParseMode = LENIENT,
    *,
    text: str = "line_text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse record lines without a shuffle, returning the ``keep`` columns, then the layout's."""
    line = col(text)
    split_df = lines.filter(layout.is_record(line)).select(
        *keep, pushdown_barrier(layout.split(line)).alias("fields")
    )
    return split_df.select(*keep, *layout.values(col("fields"), reading))


def judge_strictly(
    lines: DataFrame, layout: Layout, *, text: str = "line_text"
) -> DataFrame:
    """Add each line's strictly parsed values and a rejection ``reason`` (null if valid).

    The reasons are ``header``, ``blank``, ``too_few_fields``, ``too_many_fields`` and
    ``bad_<column>`` for the first invalid integer; ``bad_value`` holds its raw text.
    """
    line, fields = col(text), col("fields")
    int_positions = layout.integer_positions
    reason = first_true_condition(
        {
            "header": layout.is_header(line),
            "blank": (size(fields) < layout.width) & (STRICT.trim(line) == ""),
            "too_few_fields": size(fields) < layout.width,
            "too_many_fields": size(fields) > layout.width,
            **{f"bad_{name}": col(name).isNull() for name in int_positions},
        }
    )
    bad_values = [
        when(col("reason") == f"bad_{name}", get(fields, i))
        for name, i in int_positions.items()
    ]
    return (
        lines.select("*", layout.split(line).alias("fields"))
        .select("*", *layout.values(fields, STRICT))
        .select("*", pushdown_barrier(reason).alias("reason"))
        .withColumn("bad_value", coalesce(*bad_values, lit(None).cast("string")))
        .drop("fields")
    )


def is_blank_for_csv(line: Column) -> Column:
    """Check whether permissive mode skips a line because it has no character above U+0020."""
    return ~line.rlike(r"[^\x00-\x20]")


def parse_permissive_record(line: Column, schema: StructType) -> Column:
    """Parse one line into a struct using the same rules as the CSV load."""
    # The parser strips a leading byte-order mark, so prepend a dummy field to preserve it.
    padded_schema = StructType(
        [StructField("spare_field", StringType()), *schema.toNullable()]
    )
    parsed = from_csv(concat(lit(","), line), padded_schema.toDDL())

    def clean_record(record: Column) -> Column:
        return struct(
            *(null_if_dangling_quote(record[field.name], field) for field in schema)
        )

    # Passing the record through a lambda prevents Spark from reparsing the line for each field.
    return transform(array(parsed), clean_record)[0]
