"""Propose repaired employee records for malformed lines.

Four types of damage are repaired, most of them using warehouse data as a reference:

``glued``
    The line terminator is missing, so the next record or a note follows the salary. If that starts
    with digits, the split point is inferred from the id's salary history, falling back to the
    department's median salary.
``undelimited``
    The commas were replaced by spaces or dropped. Digits identify the id, age and salary; the
    boundary between city and department is inferred from their known values.
``cut``
    The line is truncated. Complete fields are kept, and the rest are imputed from the latest
    warehouse row with that id and name.
``grouped``
    An unquoted thousands separator splits the salary into several fields.

Every lookup is an equi-join against one row per join key. To limit fan-out on a placeholder id
shared by thousands of employees, the warehouse is first deduplicated to one row per id and name,
and each name is matched only against truncated names with the same prefix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lag,
    least,
    left,
    lit,
    log,
    log1p,
    nvl,
    percentile_approx,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from loadbay import employees
from loadbay.employees import LAYOUT
from loadbay.functions.integers import lenient_integer
from loadbay.functions.rows import all_true_conditions, pushdown_barrier
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import LENIENT, LINE_KEY
from loadbay.operators.upsert import greatest_row, latest_per_key
from loadbay.workspace import materialize, run_concurrently

_NUMBER = r"\h*+[+-]?\d++\h*+"
_NUMBER_IF_ANY = r"\h*+[+-]?\d*+\h*+"
_FIVE_FIELDS_PATTERN = rf"\A{_NUMBER},[^,]*+,{_NUMBER_IF_ANY},[^,]*+,[^,]*+,\h*+"
# Six fields where the salary is followed by five more fields or by free text.
_CONCATENATED_PATTERN = (
    _FIVE_FIELDS_PATTERN + r"[1-9]\d*+(?:(?:,[^,]*+){5}|[^,]*?\pL{2})"
)
# Id, name, age, combined city and department, and salary, with no delimiters between them.
_UNDELIMITED_PATTERN = (
    r"\A(\d++) ?(\pL[^\d,;|\t]*+)(\d{1,3}+) ?(\pL[^\d,;|\t]*+)(\d++)\z"
)
# The first two to five fields of a record.
_TRUNCATED_PATTERN = rf'\A{_NUMBER},[^,"]*+(?:,{_NUMBER_IF_ANY}(?:,[^,"]*+){{0,2}})?\z'
# Five fields, then a number with thousands separators.
_THOUSANDS_SEPARATOR_PATTERN = _FIVE_FIELDS_PATTERN + r"([1-9]\d{0,2}+(?:,\d{3})++)\z"
_WORD_START_PATTERN = r"(?<= )|(?<=[^ \p{Lu}])(?=\p{Lu})"

_MAX_INT64_DIGITS = 19
_NAME_PREFIX_LENGTH = 4


def repair_lines(lines_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return one row per proposed record.

    Each row has ``file_id``, ``line_no``, ``record_no``, ``damage`` and the record's values.
    ``borrowed_columns`` lists the columns imputed from the warehouse, and includes the salary if
    digits were dropped based on warehouse data. Values that cannot be recovered from the line or
    the warehouse are null. Nothing is written back.
    """
    line, damage = col("line_text"), col("damage")
    lines_df = lines_df.withColumn("line_text", pushdown_barrier(LENIENT.trim(line)))
    damage_type = (
        when(line.rlike(_CONCATENATED_PATTERN), "glued")
        .when(line.rlike(_UNDELIMITED_PATTERN), "undelimited")
        .when(line.rlike(_TRUNCATED_PATTERN), "cut")
        .when(line.rlike(_THOUSANDS_SEPARATOR_PATTERN), "grouped")
    )
    positive_salary = when(col("salary") > 0, col("salary"))
    median_salary = percentile_approx(positive_salary, 0.5, 200).alias("typical_salary")
    department_stats_df = warehouse_df.groupBy("department").agg(
        median_salary, _rows("department_rows")
    )
    malformed_df, department_lookup, city_lookup, global_median_salary = (
        run_concurrently(
            lines_df.sparkSession,
            [
                lambda: materialize(
                    lines_df.withColumn("damage", damage_type).filter(
                        damage.isNotNull()
                    )
                ),
                lambda: Lookup(department_stats_df, "department"),
                lambda: Lookup(
                    warehouse_df.groupBy("city").agg(_rows("city_rows")), "city"
                ),
                lambda: warehouse_df.agg(median_salary).first()[0],
            ],
        )
    )
    return (
        _split_concatenated_records(
            malformed_df.filter(damage == "glued"),
            warehouse_df,
            department_lookup,
            global_median_salary,
        )
        .union(
            _restore_delimiters(
                malformed_df.filter(damage == "undelimited"),
                department_lookup,
                city_lookup,
            )
        )
        .union(
            _complete_truncated_records(
                malformed_df.filter(damage == "cut"), warehouse_df
            )
        )
        .union(_remove_thousands_separators(malformed_df.filter(damage == "grouped")))
    )


def _rows(alias: str) -> Column:
    return F.count("*").alias(alias)


def _build_repair_proposals(
    df: DataFrame,
    values: dict[str, Column],
    record_no: Column | int = 1,
    borrowed: Column | str = "",
) -> DataFrame:
    return df.select(
        *LINE_KEY,
        lit(record_no).alias("record_no"),
        "damage",
        *(values[name].alias(name) for name in employees.COLUMNS),
        lit(borrowed).alias("borrowed_columns"),
    )


def _parse_lenient_values(fields: Column) -> dict[str, Column]:
    return dict(zip(LAYOUT.names, LAYOUT.values(fields, LENIENT), strict=True))


def _split_concatenated_records(
    lines_df: DataFrame,
    warehouse_df: DataFrame,
    department_lookup: Lookup,
    global_median_salary: int | None,
) -> DataFrame:
    """Split concatenated records, where one record's salary and the next one's id share a field."""
    stride = LAYOUT.width - 1
    fields = col("fields")
    offset = col("at")
    record_offsets = sequence(lit(0), size(fields) - LAYOUT.width, lit(stride))
    records_df = materialize(
        lines_df.withColumn(
            "fields", transform(LAYOUT.split(col("line_text")), LENIENT.trim)
        )
        .select("*", posexplode(record_offsets).alias("record_index", "at"))
        .filter(_is_record_start(offset))
        .withColumn("is_last", ~_is_record_start(offset + stride))
        .withColumn("fields", F.slice(fields, offset + 1, LAYOUT.width))
        .select(*LINE_KEY, "damage", "record_index", "is_last", "fields")
    )
    digits = regexp_extract(fields[5], r"\A\d*", 0)
    salary_lengths = sequence(lit(0), least(F.length(digits), lit(_MAX_INT64_DIGITS)))
    # Only the first record's id is known here; later ids depend on where the previous salary ends.
    first_id = when(col("record_index") == 0, lenient_integer(fields[0]))
    salary = lenient_integer(left(digits, "length"))
    candidates_df = records_df.withColumn(
        "length", explode(salary_lengths)
    ).withColumns({"id": first_id, "department": fields[4], "salary": salary})
    candidate_lookup = Lookup(
        candidates_df.select("id", "salary").dropna().distinct(), "id", "salary"
    )
    salary_history_df = candidate_lookup.keep_matching(
        warehouse_df.select("id", "salary")
    ).distinct()
    history_lookup = Lookup(
        salary_history_df.withColumn("was_earned", lit(True)), "id", "salary"
    )

    median_salary = coalesce("typical_salary", lit(global_median_salary))
    similarity = -F.abs(log((col("salary") + 1.0) / median_salary))
    rank_key = struct(
        "was_earned", col("salary").isNotNull(), similarity, "length", "salary"
    )
    line_window = Window.partitionBy(*LINE_KEY).orderBy("record_index")
    best_splits_df = (
        history_lookup.attach(department_lookup.attach(candidates_df))
        .groupBy(*records_df.columns)
        .agg(F.max(rank_key).alias("best"))
        .withColumn("skipped", lag("best.length", 1, 0).over(line_window))
    )
    values = _parse_lenient_values(fields) | {
        "id": lenient_integer(substr(fields[0], col("skipped") + 1)),
        "salary": col("best.salary"),
    }
    drops_digits = col("is_last") & (col("best.length") < F.length(digits))
    imputed_columns = all_true_conditions({"salary": drops_digits})
    return _build_repair_proposals(
        best_splits_df, values, col("record_index") + 1, imputed_columns
    )


def _is_record_start(offset: Column) -> Column:
    has_all_fields = offset + LAYOUT.width <= size("fields")
    return has_all_fields & get("fields", offset).rlike(rf"\A{_NUMBER}\z")


def _restore_delimiters(
    lines_df: DataFrame, department_lookup: Lookup, city_lookup: Lookup
) -> DataFrame:
    """Parse undelimited lines, choosing the city/department split by warehouse value frequency."""

    def extract_group(group_index: int) -> Column:
        return regexp_extract("line_text", _UNDELIMITED_PATTERN, group_index)

    def join_words(start: Column, count: Column) -> Column:
        return trim(array_join(F.slice("words", start, count), ""))

    word_count = size("words")
    city_word_count = col("city_words")
    candidates_df = (
        lines_df.withColumn("words", split(trim(extract_group(4)), _WORD_START_PATTERN))
        .withColumn("city_words", explode(sequence(lit(1), word_count)))
        .withColumn("city", join_words(lit(1), city_word_count))
        .withColumn("department", join_words(city_word_count + 1, word_count))
        .drop("words")
    )
    scored_df = city_lookup.attach(department_lookup.attach(candidates_df)).fillna(
        0, ["city_rows", "department_rows"]
    )
    frequency_score = log1p("city_rows") + log1p("department_rows")
    best_split = F.max(
        struct(frequency_score, -city_word_count, "city", "department")
    ).alias("best")
    fields = array(
        extract_group(1),
        extract_group(2),
        extract_group(3),
        "best.city",
        "best.department",
        extract_group(5),
    )
    best_splits_df = (
        scored_df.groupBy(*LINE_KEY, "damage", "line_text")
        .agg(best_split)
        .withColumn("fields", fields)
    )
    return _build_repair_proposals(best_splits_df, _parse_lenient_values(col("fields")))


def _complete_truncated_records(
    lines_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    """Impute truncated fields from the latest warehouse row matching the id and name prefix."""
    fields = col("fields")
    parsed_values = _parse_lenient_values(fields)
    join_key = pushdown_barrier(
        struct(parsed_values["id"], parsed_values["name"].alias("name_start"))
    )
    truncated_df = (
        lines_df.withColumn("fields", LAYOUT.split(col("line_text")))
        .withColumn("person", join_key)
        .select(*LINE_KEY, "damage", "fields", "person.*")
    )
    key_lookup = Lookup(
        truncated_df.select("id", "name_start").dropna().distinct(), "id", "name_start"
    )
    latest_row = greatest_row([*employees.LOAD_ORDER, *employees.VALUES]).alias("known")
    candidates_df = build_name_prefix_index(warehouse_df, key_lookup.rows)
    matches_df = (
        key_lookup.keep_matching(candidates_df)
        .groupBy("id", "name_start")
        .agg(latest_row)
    )

    values, is_imputed = {"id": col("id")}, {}
    for index, name in enumerate(employees.VALUES, start=1):
        warehouse_value = col("known")[name]
        partial_value = trim(get(fields, index))
        is_complete = size(fields) > index + 1
        is_imputed[name] = ~is_complete & warehouse_value.cast("string").startswith(
            nvl(partial_value, lit(""))
        )
        values[name] = when(is_complete, parsed_values[name]).when(
            is_imputed[name], warehouse_value
        )
    enriched_df = Lookup(matches_df, "id", "name_start").attach(truncated_df)
    return _build_repair_proposals(
        enriched_df, values, borrowed=all_true_conditions(is_imputed)
    )


def build_name_prefix_index(warehouse_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the latest row per id and name, once for each candidate ``name_start`` prefix."""
    id_lookup = Lookup(keys_df.select("id").distinct(), "id")
    matches_df = id_lookup.keep_matching(
        warehouse_df.select(*employees.COLUMNS, *employees.LOAD_ORDER)
    )
    trimmed_df = matches_df.withColumn("name", LENIENT.trim(col("name")))
    latest_df = latest_per_key(
        trimmed_df, ["id", "name"], employees.LOAD_ORDER, employees.VALUES[1:]
    )

    # A truncated name shorter than _NAME_PREFIX_LENGTH is its own blocking key, so each warehouse
    # name is joined on every prefix up to that length.
    blocking_key = left("name_start", lit(_NAME_PREFIX_LENGTH)).alias("opening")
    prefix_lengths = collect_set(F.length("name_start")).alias("sizes")
    prefix_lengths_df = keys_df.groupBy("id", blocking_key).agg(prefix_lengths)
    name_prefixes = array(
        *(left("name", lit(length)) for length in range(_NAME_PREFIX_LENGTH + 1))
    )
    return (
        Lookup(prefix_lengths_df, "id", "opening")
        .attach(
            latest_df.withColumn("opening", explode(array_distinct(name_prefixes))),
            "inner",
        )
        .withColumn(
            "name_start", explode(transform("sizes", lambda n: left("name", n)))
        )
        .drop("opening", "sizes")
    )


def _remove_thousands_separators(lines_df: DataFrame) -> DataFrame:
    salary = lenient_integer(
        replace(regexp_extract("line_text", _THOUSANDS_SEPARATOR_PATTERN, 1), lit(","))
    )
    split_df = lines_df.withColumn("fields", LAYOUT.split(col("line_text")))
    return _build_repair_proposals(
        split_df, _parse_lenient_values(col("fields")) | {"salary": salary}
    )
