"""Tests for the three delimited-line parse modes. All malformed lines are synthetic."""

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.employees import COLUMNS, LAYOUT, SCHEMA, SCHEMA_32_BIT
from loadbay.operators.records import (
    LENIENT,
    STRICT,
    Layout,
    judge_strictly,
    parse_permissive_record,
    read_records,
)
from tests.support import HEADER, assert_rows, make_df, line_table, collect_rows


def record(name="Ann", salary=7):
    return 1, name, 30, "Oslo", "Sales", salary


def line(name="Ann", salary="7"):
    return f"1,{name},30,Oslo,Sales,{salary}"


# Expected (permissive, strict, lenient) results per line: a record, a rejection reason or None.
EXPECTED_PARSE_RESULTS = {
    line(): (record(), record(), record()),
    HEADER: ((None, "name", None, "city", "department", None), "header", None),
    "just a note": ((None,) * 6, "too_few_fields", None),
    "1,Ann,30,Oslo,Sales": (record(salary=None), "too_few_fields", None),
    line(salary="7,extra"): (record(), "too_many_fields", None),
    line(name='"Lee, Ann"'): (record("Lee, Ann"), "too_many_fields", None),
    line(name='"Ann"'): (record(), record('"Ann"'), record('"Ann"')),
    line(name="\xa0Ann\t"): (record("\xa0Ann\t"), record(), record()),
    line(name="\ufeffA\x85"): (
        record("\ufeffA\x85"),
        record("\ufeffA"),
        record("A\x85"),
    ),
    line(name=""): (record(None), record(""), record("")),
    line(salary=" 7 "): (record(salary=None), record(), record()),
    line(salary="+7"): (record(), record(), record()),
    line(salary=""): (record(salary=None), "bad_salary", record(salary=None)),
    line(salary="710xyz"): (record(salary=None), "bad_salary", record(salary=710)),
    line(salary="7.9"): (record(salary=None), "bad_salary", record()),
    line(salary="1e3"): (record(salary=None), "bad_salary", record(salary=1)),
    line(salary="0x1F"): (record(salary=None), "bad_salary", record(salary=31)),
    line(salary="1_000"): (record(salary=None), record(salary=1000), record(salary=1)),
    line(salary=str(2**32)): (
        record(salary=None),
        record(salary=2**32),
        record(salary=2**32),
    ),
}


def parse_in_all_modes(spark, texts) -> dict[str, tuple]:
    lines_df = line_table(spark, {1: texts})
    parsed_col = parse_permissive_record(col("line_text"), SCHEMA_32_BIT)
    permissive = collect_rows(
        lines_df.select(
            "line_text", *(parsed_col[name].alias(name) for name in COLUMNS)
        )
    )
    validated_rows = collect_rows(
        judge_strictly(lines_df, LAYOUT).select("line_text", "reason", *COLUMNS)
    )
    strict = {text: reason or tuple(values) for text, reason, *values in validated_rows}
    lenient = {
        row[0]: row[1:]
        for row in collect_rows(read_records(lines_df, LAYOUT, keep=["line_text"]))
    }
    return {
        text: (tuple(values), strict[text], lenient.get(text))
        for text, *values in permissive
    }


@pytest.fixture(scope="module")
def outcomes(spark):
    return parse_in_all_modes(spark, list(EXPECTED_PARSE_RESULTS))


@pytest.mark.parametrize("text", EXPECTED_PARSE_RESULTS)
def test_parse_modes_handle_edge_cases(outcomes, text):
    assert outcomes[text] == EXPECTED_PARSE_RESULTS[text]


words = st.text(st.characters(categories=["L"]), min_size=1, max_size=8)
int32_values = st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(int32_values, words, int32_values, words, words, int32_values),
        min_size=10,
    )
)
def test_parse_modes_agree_on_well_formed_lines(spark, records):
    expected = {",".join(map(str, values)): (values,) * 3 for values in records}
    assert parse_in_all_modes(spark, list(expected)) == expected


def int64_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def reference_parse_int_strict(text):
    try:
        return int64_or_none(int(text))
    except ValueError:
        return None


def reference_parse_int_lenient(text):
    sign, hex_prefix, rest = re.fullmatch(
        r"([+-]?)(0x|)(.*)", text.strip().lower()
    ).groups()
    valid_digits = "0123456789abcdef" if hex_prefix else "0123456789"
    digits = "".join(itertools.takewhile(valid_digits.__contains__, rest))
    return int64_or_none(int(sign + digits, len(valid_digits))) if digits else None


def test_integer_parsing_matches_reference_for_short_strings_and_int64_bounds(spark):
    texts = [
        "".join(p)
        for size in range(5)
        for p in itertools.product("01x_+-. F", repeat=size)
    ]
    texts += [
        formatter(n)
        for n in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
        for formatter in (str, hex)
    ]
    text, field = col("text"), SCHEMA["id"]
    parsed_df = make_df(spark, zip(texts), "text string").select(
        text,
        STRICT.value(text, field).alias("strict"),
        LENIENT.value(text, field).alias("lenient"),
    )
    assert_rows(
        parsed_df,
        [
            (t, reference_parse_int_strict(t), reference_parse_int_lenient(t))
            for t in texts
        ],
    )


def reference_parse_csv_fields(text):
    """Return the first three fields, or ``None`` if text follows a closing quote (undefined)."""
    fields = re.findall(r',(?:"([^"]*)"?([^,]*)|([^,]*))', "," + text)
    if any(after_quote for _, after_quote, _ in fields):
        return None
    return [
        *(quoted or unquoted or None for quoted, _, unquoted in fields),
        None,
        None,
    ][:3]


def test_layout_defines_columns_delimiter_and_header(spark):
    layout = Layout(StructType.fromDDL("item string, stock bigint"), delimiter="|")
    lines_df = line_table(
        spark, {1: ["item|stock", " a,b |3 left", "too|many|fields", "|"]}
    )
    assert_rows(read_records(lines_df, layout), [("a,b", 3), ("", None)])
