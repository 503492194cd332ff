"""Plain, strict and lenient integer parsers for string columns.

Each returns null on invalid input, regardless of the session's ANSI mode. Regexes guard the casts
because a failed cast is far slower than a failed match. Nearly all integers are plain, so that
pattern, which is also the cheapest, is always tried first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from loadbay.functions.text import char_run_pattern

_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_GROUPED_DIGITS_PATTERN = r"([+-]?[0-9]++(?:_[0-9]++)*+)"
_DECIMAL_PREFIX_PATTERN = r"([+-]?(?!0[xX])[0-9]++)"
_HEX_PREFIX_PATTERN = r"([+-]?)0[xX]0*([0-9a-fA-F]{1,16})(?![0-9a-fA-F])"


def parse_plain_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid or out of range."""
    return _plain_integer_or_null(text).try_cast("long")


def strict_integer(text: Column, padding: str = "") -> Column:
    """Parse an integer, allowing single underscores between digits and surrounding ``padding``."""
    grouped_digits = _extract_or_null(
        text,
        rf"\A{char_run_pattern(padding)}{_GROUPED_DIGITS_PATTERN}{char_run_pattern(padding)}\z",
    )
    return coalesce(
        _plain_integer_or_null(text), replace(grouped_digits, lit("_"))
    ).try_cast("long")


def lenient_integer(text: Column, padding: str = "") -> Column:
    """Parse a string's leading integer: ``7.9`` is 7, ``12 kg`` is 12, ``0x1F`` is 31.

    Return null if no digits follow the ``padding``, or if the value overflows 64 bits.
    """
    leading_padding = rf"\A{char_run_pattern(padding)}"
    decimal = _extract_or_null(text, leading_padding + _DECIMAL_PREFIX_PATTERN)
    sign, hex_digits = (
        regexp_extract(text, leading_padding + _HEX_PREFIX_PATTERN, group)
        for group in (1, 2)
    )
    hexadecimal = concat(sign, conv(hex_digits, 16, 10))
    return coalesce(_plain_integer_or_null(text), decimal, hexadecimal).try_cast("long")


def _plain_integer_or_null(text: Column) -> Column:
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), text)


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or null (not an empty string) if there is no match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)
