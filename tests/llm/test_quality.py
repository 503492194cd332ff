import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from loadbay.llm import queries
from loadbay.llm.quality import (
    fit_bradley_terry,
    fit_to_labels,
    fit_to_preferences,
    calibrate_threshold,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def noisy_text(seed, num_noisy_words):
    """Generate random text with noise characters appended to the first ``num_noisy_words`` words."""
    return random_text(seed, 100).replace(" ", "#$% ", num_noisy_words)


def test_meets_minimum_recall_on_held_out_documents(spark, corpus_dir):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    labels = dict(collect_rows(labels_df.select("doc_id", "quality")))
    scores = collect_rows(queries.quality_scores(spark, corpus_dir))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in (1, 0.97), (0, 0.85):
        predictions = [
            pred
            for doc_id, held_out, _, pred in scores
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_model(spark, corpus_dir):
    docs, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "quality", F.abs(col("quality") - held_out.cast("int"))
    )
    model = queries.fit_quality_model(docs, labels)
    assert queries.fit_quality_model(docs.repartition(3), flipped_labels) == model


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_preference_model_with_quantile_threshold_keeps_top_documents(spark):
    rows = [(doc_id, noisy_text("same", doc_id)) for doc_id in range(0, 100, 5)]
    pairs = [
        *((doc_id, doc_id + 20) for doc_id in range(0, 80, 5)),
        (0, 777),
        (None, 5),
    ]
    docs = documents(spark, rows)
    model = fit_to_preferences(docs, make_df(spark, pairs, "winner long, loser long"))
    assert_columns_preserved(
        calibrate_threshold(model, docs, 0.25).keep_passing(docs), rows[:15]
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(doc_id, noisy_text(doc_id, 90 * (doc_id % 2))) for doc_id in range(40)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)]
    labels += [(0, 1), (30, 0), (30, 1), (31, None), (None, 1), (555, 0)]
    docs = documents(spark, rows + edge_case_rows()).withColumn(
        "score", lit("replaced")
    )
    scored = fit_to_labels(docs, make_df(spark, labels, LABELS_SCHEMA)).score(docs)
    scored = collect_rows(scored.select("doc_id", "score", "predicted"))
    results_by_id = {doc_id: result for doc_id, *result in scored}
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert [results_by_id[doc_id][1] for doc_id in range(40)] == [1, 0] * 20
    assert results_by_id[9001] == results_by_id[9002]


def test_single_class_labels_keep_all_documents(spark):
    rows = [(1, "a"), (2, None)]
    docs = documents(spark, rows)
    assert_columns_preserved(
        fit_to_labels(docs, make_df(spark, [(1, 0)], LABELS_SCHEMA)).keep_passing(docs),
        rows,
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert_rows(fit_to_labels(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs), [])
