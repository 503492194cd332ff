"""Shared DuckDB SQL fragments for the reference queries.

These deliberately reimplement the rules without using the library's own constants.
"""

VALUES = "name, age, city, department, salary"
COLUMNS = f"id, {VALUES}"
NARROW_COLUMNS = (
    "id, name, age::INTEGER AS age, city, department, salary::INTEGER AS salary"
)
WAREHOUSE_COLUMNS = f"{COLUMNS}, load_id, loaded_at, exported_at"
CUT_OFF = "TIMESTAMP '2024-02-15 00:00:00'"

IS_HEADER = "starts_with(line_text, 'id,')"
FIELD_COUNT = "len(string_split(line_text, ','))"
IS_RECORD = f"(NOT {IS_HEADER} AND {FIELD_COUNT} = 6)"

_SPACE = (
    r"\x09-\x0d \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
STRICT_SPACE = rf"[{_SPACE}\x1c-\x1f\x{{85}}]"
LENIENT_SPACE = rf"[{_SPACE}\x{{feff}}]"

KEYED_ROW_IS_VALID = "(id IS NOT NULL)"
RELATIONAL_ROW_IS_VALID = """(
    id IS NOT NULL AND least(id, age, salary) >= -2147483648
    AND greatest(id, age, salary) <= 2147483647
    AND greatest(0, length(name), length(city), length(department)) <= 100
)"""


def _in_utc(table: str, *columns: str) -> str:
    naive_timestamps = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({naive_timestamps}) FROM {table})"


WAREHOUSE = _in_utc("warehouse_employees", "loaded_at", "exported_at")
COPY = _in_utc("warehouse_copy", "loaded_at", "exported_at")
LISTING = _in_utc("roster_files", "uploaded_at")


def trim_fields(fields: str, whitespace: str = LENIENT_SPACE) -> str:
    """Build SQL that trims every string in a list."""
    return f"[regexp_replace(x, '^{whitespace}+|{whitespace}+$', '', 'g') FOR x IN {fields}]"


def lenient_integer(text: str) -> str:
    hexadecimal = (
        f"TRY_CAST(regexp_extract({text}, '^[+-]?(0[xX][0-9a-fA-F]+)', 1) AS UBIGINT)"
    )
    return f"""CASE WHEN regexp_matches({text}, '^[+-]?0[xX]')
        THEN TRY_CAST(if(starts_with({text}, '-'), -1, 1) * {hexadecimal}::HUGEINT AS BIGINT)
        ELSE TRY_CAST(regexp_extract({text}, '^[+-]?[0-9]+') AS BIGINT) END"""


def strict_integer(text: str) -> str:
    digits = f"regexp_extract({text}, '^[+-]?[0-9]+(_[0-9]+)*$')"
    return f"TRY_CAST(replace({digits}, '_', '') AS BIGINT)"


def employee_columns(fields: str, parse_int=lenient_integer) -> str:
    """Build SQL that projects the six employee columns from a list of six trimmed fields."""
    return f"""
        {parse_int(f"{fields}[1]")} AS id, {fields}[2] AS name, {parse_int(f"{fields}[3]")} AS age,
        {fields}[4] AS city, {fields}[5] AS department, {parse_int(f"{fields}[6]")} AS salary"""


def _records(table: str, whitespace: str, parse_int) -> str:
    return f"""(
        SELECT file_id, line_no, {employee_columns("f", parse_int)}
        FROM (SELECT *, {trim_fields("string_split(line_text, ',')", whitespace)} AS f FROM {table})
        WHERE {IS_RECORD}
    )"""


RECORDS = _records("roster_lines", LENIENT_SPACE, lenient_integer)


def strict_records(table: str = "roster_lines") -> str:
    """Build SQL that strictly parses a table's record lines; ``failed`` flags parse errors."""
    records = _records(table, STRICT_SPACE, strict_integer)
    return f"(SELECT *, id IS NULL OR age IS NULL OR salary IS NULL AS failed FROM {records})"


def greatest_per(key: str, order: str, source: str, condition: str = "true") -> str:
    """Build SQL that selects the top row per key, sorted by ``order`` descending, nulls last."""
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order.split(", "))
    return f"""(
        SELECT * FROM {source} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1
    )"""


def upsert_batch(
    condition: str, source: str = WAREHOUSE, order: str = "loaded_at, load_id"
) -> str:
    return greatest_per("id", f"{order}, {VALUES}", source, condition)


def apply_upsert(store: str, batch: str) -> str:
    """Build SQL that selects a store's six employee columns after an upsert."""
    return f"""(
        SELECT {COLUMNS} FROM {batch}
        UNION ALL SELECT {COLUMNS} FROM {store} ANTI JOIN {batch} USING (id)
    )"""


def with_badge(source: str) -> str:
    return f"SELECT r.*, k.badge FROM {source} r LEFT JOIN keyed_store k USING (id)"


def upsert_both_stores(source: str, order: str) -> str:
    """Build SQL for both stores' rows after upserting the latest valid row per id into each."""
    return f"""
        SELECT 'keyed' AS store, *
        FROM {apply_upsert("keyed_store", upsert_batch(KEYED_ROW_IS_VALID, source, order))}
        UNION ALL SELECT 'relational', *
        FROM {apply_upsert("relational_store", upsert_batch(RELATIONAL_ROW_IS_VALID, source, order))}"""


def same(left: str, right: str, columns: str = VALUES) -> str:
    """Build a null-safe equality predicate over ``columns`` for two table aliases."""
    checks = [
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    ]
    return f"({' AND '.join(checks)})"


LATEST_UPLOADS = greatest_per("file_path", "uploaded_at, file_id", "roster_files")

NOTE_LINES = r"""(
    SELECT note_id, generate_subscripts(ended, 1) AS line_no,
           rtrim(unnest(ended), chr(13) || chr(10)) AS value
    FROM (
        SELECT note_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{feff}', ''), '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+'
        ) AS ended
        FROM note_files
    )
)"""


def _csv_integer(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '^[+-]?[0-9]+$') AS INTEGER)"


PERMISSIVE_ROWS = rf"""(
    SELECT file_id, line_no, {employee_columns("f", _csv_integer)}
    FROM (
        SELECT *, [
            nullif(regexp_replace(x, '^"([^"]*)"?$', '\1'), '')
            FOR x IN regexp_extract_all(',' || line_text, ',("[^"]*("[^,]*)?|[^,]*)', 1)
        ] AS f
        FROM roster_lines WHERE regexp_matches(line_text, '[^\x00-\x20]')
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
    )
)"""
