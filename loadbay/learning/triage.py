"""Classify silently dropped lines as lost employee records or noise, using a hand-labelled sample.

A line's *shape* is far more predictive than the names and numbers in it. The shape replaces
each run of digits with ``9`` and each run of words with ``a``, so ``7;Ann Lee;31`` becomes
``9;a;9``. A logistic regression is trained on the shape and its character n-grams.
"""

import json
import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    try_divide,
    unwrap_udt,
    when,
)

from loadbay import employees
from loadbay.operators.records import LINE_KEY, Layout
from loadbay.workspace import materialize, observe_metrics

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
NGRAM_LENGTHS = (2, 4)
NUM_FEATURES = 2**14


@dataclass(frozen=True)
class TriageResult:
    """Scores for all dropped lines, with per-class recall on the holdout set."""

    scores: DataFrame
    records_right: float | None
    noise_right: float | None


def triage_dropped(
    lines: DataFrame, annotations: DataFrame, layout: Layout = employees.LAYOUT
) -> TriageResult:
    """Score each dropped line from 0 (noise) to 1 (lost record).

    A line is labelled only if all its annotations agree. Labelled lines on every fifth line number
    are held out for evaluation and excluded from training.
    """
    dropped = lines.filter(layout.outcome(col("line_text")) == "dropped")
    shape = _line_shape(col("line_text")).alias("shape")
    unanimous_labels = (
        annotations.groupBy(*LINE_KEY)
        .agg(F.min("is_record").alias("label"), F.max("is_record").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    held_out = col("held_out")
    label = col("label")
    examples, observation = observe_metrics(
        dropped.join(unanimous_labels, list(LINE_KEY))
        .groupBy(
            shape, label, (col("line_no") % HOLDOUT_MODULUS == 0).alias("held_out")
        )
        .count(),
        records=_count_lines_where(~held_out & label),
        noise=_count_lines_where(~held_out & ~label),
    )
    examples = materialize(examples)
    log_odds = _fit_log_odds(examples.filter(~held_out), **observation.get)

    is_correct = col("looks_like_record") == label
    recalls = [
        try_divide(
            _count_lines_where(is_correct & in_class), _count_lines_where(in_class)
        )
        for in_class in (label, ~label)
    ]
    record_recall, noise_recall = (
        _score_shapes(examples.filter(held_out), log_odds).agg(*recalls).first()
    )
    log.info(
        "held-out shares judged right: records %s, noise %s",
        record_recall,
        noise_recall,
    )
    scores = _score_shapes(dropped.select(*LINE_KEY, shape), log_odds).drop("shape")
    return TriageResult(scores, record_recall, noise_recall)


def _fit_log_odds(examples: DataFrame, records: int, noise: int) -> Column:
    """Fit a class-balanced logistic regression on shape counts and return its log-odds expression.

    If either class has no examples, no model can be trained and all lines get the smoothed prior.
    """
    if not (records and noise):
        return lit(math.log((records + 1) / (noise + 1)))
    weight = col("count") / when(col("label"), records).otherwise(noise)
    weighted = examples.withColumns(
        {"weight": weight, "label": col("label").cast("double")}
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=15)
    model = estimator.fit(_with_features(weighted))
    coefficients = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    feature_indices = unwrap_udt("features")["indices"]
    return aggregate(
        feature_indices, lit(model.intercept), lambda acc, i: acc + coefficients[i]
    )


def _score_shapes(shapes: DataFrame, log_odds: Column) -> DataFrame:
    scored = _with_features(shapes).withColumn("score", 1 / (1 + exp(-log_odds)))
    is_record = (col("score") >= 0.5).alias("looks_like_record")
    return scored.select(*shapes.columns, "score", is_record)


def _with_features(shapes: DataFrame) -> DataFrame:
    ngram_patterns = [lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_LENGTHS]
    ngrams = [regexp_extract_all("shape", pattern) for pattern in ngram_patterns]
    hasher = HashingTF(
        inputCol="pieces", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(
        shapes.withColumn("pieces", concat(array("shape"), *ngrams))
    )


def _line_shape(line: Column) -> Column:
    words_masked = regexp_replace(line, r"\pL[\pL\pM '&/-]*+", "a")
    return concat(lit("^"), regexp_replace(words_masked, r"\d++", "9"), lit("$"))


def _count_lines_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))
