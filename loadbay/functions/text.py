"""String expressions for raw lines and whole files."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField

BYTE_ORDER_MARK = "\ufeff"


def char_run_pattern(characters: str) -> str:
    """Build a possessive regex that matches zero or more of the given characters."""
    return f"[{re.escape(characters)}]*+" if characters else ""


def count_occurrences(text: Column, substring: str) -> Column:
    """Count a substring's occurrences from byte lengths, which is cheaper than splitting."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    substring_bytes = len(substring.encode())
    return (
        removed_bytes
        if substring_bytes == 1
        else (removed_bytes / substring_bytes).cast("int")
    )


def split_on(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields. Quotes get no special handling."""
    return split(text, re.escape(delimiter), -1)


def trim_characters(text: Column, characters: str) -> Column:
    """Trim the given whitespace characters from both ends.

    Searching the character set dominates the cost of parsing a field, so it is skipped for
    strings that start and end with a visible ASCII character.
    """
    last_char = F.substring(text, -1, 1)
    is_trimmed = (least(text, last_char) >= "!") & (greatest(text, last_char) < "\x7f")
    return when(is_trimmed, text).otherwise(btrim(text, lit(characters)))


def split_and_trim(line: Column, delimiter: str, padding: str) -> Column:
    """Split a line on a literal delimiter, and trim the ``padding`` characters from each field."""
    padding = padding.replace(delimiter, "")
    pad_regex = char_run_pattern(padding)
    return split(
        btrim(line, lit(padding)), pad_regex + re.escape(delimiter) + pad_regex, -1
    )


def has_field(line: Column, name: str, delimiter: str, padding: str) -> Column:
    """Check whether any field equals ``name``, ignoring ASCII case and surrounding ``padding``."""
    delimiter_regex = re.escape(delimiter)
    pad_regex = char_run_pattern(padding.replace(delimiter, ""))
    wrapped_line = concat(lit(delimiter), line, lit(delimiter))
    return wrapped_line.rlike(
        f"{delimiter_regex}{pad_regex}(?i:{re.escape(name)}){pad_regex}{delimiter_regex}"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that non-ASCII text cannot case-fold to an ASCII column name."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_dangling_quote(value: Column, field: StructField) -> Column:
    """Alias a CSV value to its field name; null if the line ended right after its opening quote.

    Spark's CSV parser strips the opening quote from other unterminated fields, but not empty ones.
    """
    is_string = field.dataType == StringType()
    return (when(value != '"', value) if is_string else value).alias(field.name)


def split_lines(file_text: Column) -> Column:
    """Split a whole file into an array of lines, as Spark's text reader would.

    A leading byte-order mark is dropped. LF, CRLF and a lone CR are line terminators, and a
    trailing terminator does not add an empty line. An empty file returns null.
    """
    body = regexp_replace(file_text, rf"\A{BYTE_ORDER_MARK}|(?:\r\n|\r|\n)\z", "")
    return when(~file_text.isin("", BYTE_ORDER_MARK), split(body, r"\r\n|\r|\n", -1))
