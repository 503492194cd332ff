"""Evaluate the models on held-out data."""

import itertools
import math
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, sign, when

from loadbay import employees
from loadbay.learning.column_roles import infer_roles
from loadbay.learning.repair import build_name_prefix_index, repair_lines
from loadbay.learning.salaries import impute_salaries
from loadbay.learning.triage import triage_dropped
from loadbay.queries import learning
from loadbay.queries import sql_parts as sql
from loadbay.sources.dataset import Dataset
from tests.support import (
    HEADER,
    KEYED_STORE_SCHEMA,
    LINE_REVIEWS_SCHEMA,
    WAREHOUSE_SCHEMA,
    assert_rows,
    make_df,
    line_table,
    loaded,
    collect_rows,
    fetch_sql_rows,
)

IS_DROPPED = f"NOT ({sql.IS_RECORD} OR {sql.IS_HEADER})"


@pytest.fixture(scope="module")
def staff(spark, staff_dir):
    return Dataset(spark, staff_dir)


@pytest.fixture(scope="module")
def people(staff_dir):
    """Return the latest warehouse row per employee, excluding outliers and malformed values."""
    query = f"""
        SELECT {sql.COLUMNS} FROM {sql.upsert_batch(sql.KEYED_ROW_IS_VALID)}
        WHERE age BETWEEN 16 AND 80 AND salary BETWEEN 10000 AND 500000 AND regexp_full_match(
            name || ' ' || city || ' ' || department, '\\p{{Lu}}\\p{{Ll}}+( \\p{{Lu}}\\p{{Ll}}+)+'
        ) ORDER BY id"""
    return fetch_sql_rows(staff_dir, query)


def joined(values, delimiter=","):
    return delimiter.join(map(str, values))


def test_salary_imputation_outperforms_median_baseline(staff):
    imputation = impute_salaries(staff.read("keyed_store"))
    salaries = dict(fetch_sql_rows(staff.folder, "SELECT id, salary FROM keyed_store"))
    predictions = collect_rows(imputation.predictions)
    baseline = median(salaries[id] for id, split, _ in predictions if split == "train")
    test_pairs = [
        (salaries[id], predicted)
        for id, split, predicted in predictions
        if split == "test"
    ]
    model_error = median(abs(salary - predicted) for salary, predicted in test_pairs)
    baseline_error = median(abs(salary - baseline) for salary, _ in test_pairs)
    assert len(test_pairs) >= 200 and model_error <= 0.5 * baseline_error
    reported_errors = imputation.test_error, imputation.median_guess_error
    assert reported_errors == pytest.approx((model_error, baseline_error), rel=0.02)


def test_imputation_recovers_known_salary_formula_despite_outliers(spark):
    base_salaries = {"a": 40_000, "b": 90_000, None: 60_000}
    city_multipliers = {"x": 1, "y": 1.5}
    features = list(itertools.product(base_salaries, city_multipliers)) * 50
    expected = [
        round(base_salaries[department] * city_multipliers[city])
        for department, city in features
    ]
    anomalous_salaries = {1: None, 2: 0, 3: -5, 4: 2**63 - 1, 6: 1, 7: 40_000_123}
    rows = [
        (id, None, 30, city, department, anomalous_salaries.get(id, expected[id]), None)
        for id, (department, city) in enumerate(features)
    ]
    store_df = make_df(
        spark,
        [*rows, (-1, None, 2**62, "unseen", "unseen", None, None)],
        KEYED_STORE_SCHEMA,
    )
    unseen_row, *known_rows = sorted(
        collect_rows(impute_salaries(store_df).predictions)
    )
    assert [row[1] for row in known_rows[:6]] == [
        "test",
        "impute",
        "impute",
        "impute",
        "train",
        "test",
    ]
    assert [row[2] for row in known_rows] == pytest.approx(expected, rel=0.05)
    assert min(expected) < unseen_row[2] < max(expected)
    assert_rows(
        impute_salaries(store_df.filter("id = 0")).predictions, [(0, "test", None)]
    )


def test_held_out_salaries_do_not_leak_into_predictions(staff):
    store_df = staff.read("keyed_store")
    salary = col("salary")
    is_held_out = col("id") % 5 == 0
    perturbed_df = store_df.withColumn(
        "salary", when(is_held_out, sign(salary)).otherwise(salary)
    )
    expected = collect_rows(impute_salaries(store_df).predictions)
    assert_rows(impute_salaries(perturbed_df.to(store_df.schema)).predictions, expected)


def test_identical_features_get_same_positive_prediction(spark, any_dir):
    store_df = Dataset(spark, any_dir).read("keyed_store")
    predictions_df = learning.impute_missing_salary(spark, any_dir).join(
        store_df, "id", "full"
    )
    predictions_by_features = defaultdict(set)
    for row in predictions_df.collect():
        assert 0 < row.predicted_salary < math.inf
        predictions_by_features[row.age, row.city, row.department].add(
            row.predicted_salary
        )
    assert all(len(values) == 1 for values in predictions_by_features.values())


def test_triage_classifies_held_out_lines_without_label_leakage(staff):
    lines_df = staff.read("roster_lines")
    reviews_df = staff.read("line_reviews")
    triage = triage_dropped(lines_df, reviews_df)
    scores = {row[:2]: row[2] for row in collect_rows(triage.scores)}
    held_out_sql = f"""
        SELECT file_id, line_no, min(is_record) FROM line_reviews
        JOIN roster_lines USING (file_id, line_no)
        WHERE line_no % 5 = 0 AND {IS_DROPPED}
        GROUP BY ALL HAVING min(is_record) = max(is_record)"""
    correct_by_label = defaultdict(list)
    for file_id, line_no, label in fetch_sql_rows(staff.folder, held_out_sql):
        correct_by_label[label].append((scores[file_id, line_no] >= 0.5) == label)
    recalls = mean(correct_by_label[True]), mean(correct_by_label[False])
    assert mean(recalls) >= 0.85
    assert (triage.records_right, triage.noise_right) == pytest.approx(recalls)

    flipped_df = reviews_df.withColumn(
        "is_record", col("is_record") != (col("line_no") % 5 == 0)
    )
    new_scores = {
        row[:2]: row[2]
        for row in collect_rows(triage_dropped(lines_df, flipped_df).scores)
    }
    assert new_scores == pytest.approx(scores)


def test_triage_excludes_conflicting_labels_from_training(spark):
    # Synthetic dropped lines: malformed records in file 1, noise in file 2.
    files = {
        1: [
            f"{n};Ann Lee;{n};Oslo;Sales;{n}00" if n % 2 else f"{n},Émile"
            for n in range(20)
        ],
        2: ["", " ", "x" * 6000, *(f"Send {n} lists, then sign." for n in range(17))],
    }
    reviews = [(0, file_id, n, file_id == 1) for file_id in files for n in range(1, 11)]
    reviews += [
        (0, 1, n, label) for n in range(11, 21) for label in (False, True, None)
    ]
    triage = triage_dropped(
        line_table(spark, files), make_df(spark, reviews, LINE_REVIEWS_SCHEMA)
    )
    predictions_df = triage.scores.select("file_id", "looks_like_record")
    assert_rows(predictions_df, [(1, True), (2, False)] * 20)
    assert (triage.records_right, triage.noise_right) == (1, 1)


def test_every_dropped_line_gets_a_score(spark, any_dir):
    dropped_sql = f"SELECT file_id, line_no FROM roster_lines WHERE {IS_DROPPED}"
    scores_df = learning.triage_dropped_lines(spark, any_dir)
    valid_df = scores_df.filter(
        "score BETWEEN 0 AND 1 AND looks_like_record = (score >= 0.5)"
    )
    assert_rows(
        valid_df.select("file_id", "line_no"), fetch_sql_rows(any_dir, dropped_sql)
    )


def get_column_orders(roles_df):
    orders = defaultdict(tuple)
    for file_id, _, name in sorted(collect_rows(roles_df)):
        orders[file_id] += (name,)
    return orders


def test_infers_column_permutations_for_unseen_employees(spark, staff, people):
    unseen_employees = [
        dict(zip(employees.COLUMNS, p, strict=True)) for p in people if p[0] % 2
    ]
    orders = dict(enumerate(itertools.permutations(employees.COLUMNS)))
    # The synthetic files share one header, which matches the column order of only one of them.
    files = {
        n: [
            HEADER,
            *(
                joined(map(employee.get, order))
                for employee in unseen_employees[n : n + 20]
            ),
        ]
        for n, order in orders.items()
    }
    warehouse_df = staff.read("warehouse_employees").filter("id % 2 = 0")
    inferred_orders = get_column_orders(
        infer_roles(line_table(spark, files), warehouse_df)
    )
    assert mean(inferred_orders[n] == order for n, order in orders.items()) >= 0.95


def get_long_file_headers(data_dir):
    query = f"""
        SELECT file_id, list(DISTINCT f) FILTER ('id' IN f)
        FROM (SELECT *, {sql.trim_fields("string_split(lower(line_text), ',')")} AS f FROM roster_lines)
        WHERE len(f) = 6 GROUP BY file_id HAVING count(*) FILTER ('id' NOT IN f) >= 20"""
    return {
        file_id: headers or [] for file_id, headers in fetch_sql_rows(data_dir, query)
    }


def test_assigns_each_column_role_once_per_long_file(spark, any_dir):
    orders = get_column_orders(learning.infer_column_roles(spark, any_dir))
    assert set(orders) == set(get_long_file_headers(any_dir))
    assert all(sorted(order) == sorted(employees.COLUMNS) for order in orders.values())


def test_inferred_roles_match_staff_file_headers(spark, staff_dir):
    orders = get_column_orders(learning.infer_column_roles(spark, staff_dir))
    for file_id, headers in get_long_file_headers(staff_dir).items():
        if [sorted(names) for names in headers] == [sorted(employees.COLUMNS)]:
            assert headers == [list(orders[file_id])]


def test_repair_recovers_corrupted_records(spark, staff, people):
    # The malformed lines are generated from known records, which serve as ground truth.
    cases = {
        "glued records": [
            (joined(a) + joined(b), [a, b]) for a, b in itertools.pairwise(people)
        ],
        "glued note": [(joined(p) + "Check the rota, then sign.", [p]) for p in people],
        "spaces": [(joined(p, " "), [p]) for p in people],
        "no delimiters": [(joined(p, ""), [p]) for p in people],
        "cut": [(joined(p[:5])[: 12 + n % 30], [p]) for n, p in enumerate(people)],
        "grouped": [(f"{joined(p[:5])},{p[5]:,}", [p]) for p in people],
        "sound": [
            (text, []) for text in (joined(people[0]), "1,Ann,30,Oslo,Sales,0X1A28EF")
        ],
        "noise": [(text, []) for text in (HEADER, "", "Dear all, hi")],
    }
    lines_df = line_table(
        spark, {n: [text for text, _ in c] for n, c in enumerate(cases.values())}
    )
    repairs = defaultdict(list)
    for row in sorted(
        collect_rows(repair_lines(lines_df, staff.read("warehouse_employees")))
    ):
        repairs[row[:2]].append(row[4:-1])
    accuracy_by_case = {
        case: mean(
            repairs[n, line_no] == expected
            for line_no, (_, expected) in enumerate(cases[case], 1)
        )
        for n, case in enumerate(cases)
    }
    assert min(accuracy_by_case.values()) >= 0.95, accuracy_by_case


def test_truncated_line_is_filled_only_when_id_and_name_match(spark):
    # The truncated lines are synthetic. Two employees share id 9.
    lines_df = line_table(spark, {1: ["9,Ann,31,Os", "9,B", "9,Cy,50,"]})
    warehouse_df = make_df(
        spark,
        [loaded(9, "Ann", city="Oslo"), loaded(9, "Bo", age=None)],
        WAREHOUSE_SCHEMA,
    )
    assert_rows(
        repair_lines(lines_df, warehouse_df).select(
            *employees.VALUES, "borrowed_columns"
        ),
        [
            ("Ann", 31, "Oslo", "d", 100, "city,department,salary"),
            ("Bo", None, "c", "d", 100, "name,city,department,salary"),
            ("Cy", 50, None, None, None, ""),
        ],
    )


def test_repair_handles_padded_ids_empty_ages_and_known_salaries(spark):
    # The malformed lines are synthetic.
    cases = {
        " +9 ,An": [(9, 1_250_000, "name,age,city,department,salary")],
        "1,a,,c,d,1002,b,,c,d,100": [(1, 100, ""), (2, 100, "")],
        "9,Ann,30,c,d,1250000 plus bonus": [(9, 1_250_000, "")],
        f"8,Bo,30,c,d,{10**15}25 lines follow": [(8, 10**15, "salary")],
    }
    warehouse_rows = [
        loaded(9, "Ann", salary=1_250_000),
        loaded(8, salary=10**15),
        *map(loaded, range(5)),
    ]
    lines_df = line_table(spark, {n: [text] for n, text in enumerate(cases)})
    repaired_df = repair_lines(
        lines_df, make_df(spark, warehouse_rows, WAREHOUSE_SCHEMA)
    )
    expected = [
        (n, *record) for n, records in enumerate(cases.values()) for record in records
    ]
    assert_rows(
        repaired_df.select("file_id", "id", "salary", "borrowed_columns"), expected
    )


def test_placeholder_id_does_not_cause_join_fanout(spark):
    names = [f"{n:04d} of the agency staff" for n in range(100)]
    warehouse_rows = [
        loaded(0, name, load=load_id) for name in names for load_id in range(10)
    ]
    lookup_keys_df = make_df(
        spark, [(0, names[n][: 4 + n]) for n in range(20)], "id long, name_start string"
    )
    assert (
        build_name_prefix_index(
            make_df(spark, warehouse_rows, WAREHOUSE_SCHEMA), lookup_keys_df
        ).count()
        == 20
    )


def test_repair_keys_are_unique_and_reference_source_lines(spark, any_dir):
    keys = [
        row[:3] for row in collect_rows(learning.repair_damaged_lines(spark, any_dir))
    ]
    line_keys = set(
        fetch_sql_rows(any_dir, "SELECT file_id, line_no FROM roster_lines")
    )
    assert len(set(keys)) == len(keys) and {key[:2] for key in keys} <= line_keys
