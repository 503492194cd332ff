"""Encode records as JSON, and parse JSON objects without type coercion.

``from_json`` is permissive: it coerces numbers to strings, accepts trailing text and nulls a
whole record if one field has the wrong type. A load that must distinguish ``"7"`` from ``7``
needs each value's original type, so ``parse_object`` keeps values as *tokens*: a string is its
unescaped text prefixed with a one-letter tag, a null is null, and any other value is its JSON text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    when,
)

from loadbay.functions.integers import parse_plain_integer

_STRING_TAG = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Control characters that have no short escape and whose four-digit hex code contains a letter.
_CONTROL_CODES_WITH_HEX_LETTERS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def encode_record(record: Column) -> Column:
    """Encode a struct as compact JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def lowercase_control_escapes(json_text: Column) -> Column:
    """Lowercase Spark's uppercase control-character escapes to match most other JSON encoders."""
    # A raw NUL cannot occur in JSON, so it is a safe placeholder for escaped backslashes.
    escaped_backslash = lit("\\\\")
    placeholder = lit("\0")
    text = replace(json_text, escaped_backslash, placeholder)
    for code in _CONTROL_CODES_WITH_HEX_LETTERS:
        text = replace(text, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    lowercased = replace(text, placeholder, escaped_backslash)
    return when(json_text.contains("\\u00"), lowercased).otherwise(json_text)


def parse_object(payload: Column) -> Column:
    """Parse a single JSON object into ``struct<keys, tokens>``; null for any other input.

    Keys are string tokens. Both arrays are in reverse member order, so a lookup returns
    the last value of a duplicate key.
    """
    tagged = regexp_replace(payload, _STRING_LITERAL, f'"{_STRING_TAG}$1"')
    # The parser reaches this untagged sentinel only if the payload has no trailing content.
    with_sentinel = concat(lit("["), tagged, lit(',{"end":0}]'))
    elements = from_json(with_sentinel, "array<map<string,string>>", _STANDARD_JSON)
    members = get(elements, 0)
    sentinel = get(elements, 1)
    is_object = (
        (size(elements) == 2) & members.isNotNull() & map_contains_key(sentinel, "end")
    )
    keys = reverse(map_keys(members))
    tokens = reverse(map_values(members))
    return when(is_object, struct(keys.alias("keys"), tokens.alias("tokens")))


def get_member(parsed: Column, key: Column) -> Column:
    """Return the token for a key in a parsed object; null if it is missing or its value is null."""
    position = array_position(parsed["keys"], concat(lit(_STRING_TAG), key))
    return get(parsed["tokens"], position.cast("int") - 1)


def token_text(token: Column) -> Column:
    """Return a token's text, stripping the tag from strings and leaving other values unchanged."""
    return when(token.startswith(_STRING_TAG), substr(token, lit(2))).otherwise(token)


def token_type(token: Column) -> Column:
    """Return a token's JSON type. An ``integer`` has no fraction or exponent and fits 64 bits."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_TAG), "string")
        .when(parse_plain_integer(token).isNotNull(), "integer")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("number")
    )
