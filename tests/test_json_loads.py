"""Tests for schema descriptors and typed JSON loads. The malformed JSON is synthetic."""

import pytest
from pyspark.sql.types import StructType

from loadbay.errors import InvalidDescriptorError
from loadbay.plans import json_loads
from loadbay.sources.dataset import TABLE_SCHEMAS
from loadbay.sources.schemas import serialize_descriptor, parse_descriptor
from tests.support import assert_rows, make_df

ID_FIELD = {"name": "id", "type": "INTEGER", "mode": "REQUIRED"}

REJECTION_REASONS = {
    '{"id": "1"}': "id: expected integer, got string",
    '{"id": 1.0}': "id: expected integer, got number",
    '{"id": 1e2}': "id: expected integer, got number",
    '{"id": 9223372036854775808}': "id: expected integer, got number",
    '{"ID": 1}': "id: expected integer, got null",
    '{"id": 1, "id": null}': "id: expected integer, got null",
    '{"id": 1, "name": 7}': "name: expected string, got integer",
    '{"id": 1, "name": {"a": []}}': "name: expected string, got object",
    '{"id": 1} and more': "not a JSON object",
    '{"id": 1}, {"id": 2}': "not a JSON object",
    '{"id": 1}, {"end": 0}]': "not a JSON object",
    '{"id": 01}': "not a JSON object",
    '{"id": 1, "x": NaN}': "not a JSON object",
    "{'id': 1}": "not a JSON object",
    '[{"id": 1}]': "not a JSON object",
    None: "not a JSON object",
}


def create_staged_records(spark, schema_id, payloads):
    rows = [
        (record_id, schema_id, payload) for record_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["json_records"])


def test_descriptor_round_trip_preserves_schema(spark):
    schema = StructType.fromDDL("id bigint not null, name string")
    assert parse_descriptor(serialize_descriptor(schema)) == schema


@pytest.mark.parametrize(
    "descriptor",
    [
        '{"fields": [',
        "[]",
        {"fields": []},
        {"fields": [ID_FIELD, ID_FIELD]},
        {"one": [ID_FIELD], "two": [ID_FIELD]},
        {"fields": [ID_FIELD | {"type": "FLOAT"}]},
        {"fields": [ID_FIELD | {"mode": "REPEATED"}]},
        {"fields": [ID_FIELD | {"name": None}]},
    ],
)
def test_invalid_descriptors_are_rejected(descriptor):
    with pytest.raises(InvalidDescriptorError):
        parse_descriptor(descriptor)


def test_loads_valid_records_and_quarantines_invalid_with_reason(spark, new_table):
    valid_payloads = [
        '{"id": "x", "id": -0, "extra": [1]}',
        '{"name": " \\u00e9\\"", "i\\u0064": 2}',
    ]
    descriptors = {1: StructType.fromDDL("id bigint not null, name string")}
    target, quarantine = new_table(), new_table()
    records_df = create_staged_records(
        spark, 1, [*valid_payloads, *REJECTION_REASONS]
    ).union(create_staged_records(spark, None, ["{}"]))
    json_loads.load_by_descriptor(records_df, descriptors, lambda _: target, quarantine)
    assert_rows(target.read(), [(0, 0, None), (1, 2, ' é"')])
    reasons_df = quarantine.read().select("payload", "reason")
    assert_rows(
        reasons_df, [*REJECTION_REASONS.items(), ("{}", "no usable descriptor")]
    )


def test_append_evolves_schema_of_existing_rows(spark, new_table):
    descriptors = {
        1: StructType.fromDDL("id bigint"),
        2: StructType.fromDDL("Id bigint, id string"),
    }
    target, quarantine = new_table(), new_table()
    for schema_id, payload in ((1, '{"id": 7}'), (2, '{"id": "x", "Id": 3}')):
        records_df = create_staged_records(spark, schema_id, [payload])
        json_loads.append_with_schema_evolution(
            records_df, descriptors, target, quarantine
        )
    assert target.read().columns == ["record_id", "id", "Id_"]
    assert_rows(target.read(), [(0, "7", None), (0, "x", 3)])
