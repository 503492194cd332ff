"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's strength is a weighted sum of its text features. The probability that it is preferred
to another is the sigmoid of their strength difference, so weights are fitted to preference pairs
by logistic loss on feature differences. Only training uses a sample. The quantile is computed over
all documents, from a histogram of bounded size. No text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from loadbay.errors import SetupError
from loadbay.llm.batches import flat_map_rows
from loadbay.llm.documents import pack_row, unpack_row, text_bytes
from loadbay.llm.text_features import FEATURE_NAMES, extract_text_features

MAX_LABELLED = 20_000
"""Maximum number of documents per label to sample pairs from."""
MAX_PAIRS = 40_000
"""Maximum number of pairs held in memory during training."""
PASS_SCORE = 0.3

_L2_PENALTY = 1e-5
_NEWTON_STEPS = 50
_BINS_PER_UNIT, _MAX_STRENGTH = 256, 128


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``FEATURE_NAMES`` and the minimum passing strength (``cut``)."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self, text: Column | str) -> Column:
        weights = np.array(self.weights)

        @arrow_udf("double")
        def compute_strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    [extract_text_features(text.as_py()) @ weights for text in texts],
                    "double",
                )

        # Mark the UDF nondeterministic so that filtering on strength does not evaluate it twice.
        return compute_strength.asNondeterministic()(text_bytes(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if ``score >= PASS_SCORE`` and 0 otherwise.

        The score is the probability of being preferred to a fixed baseline, chosen so that ``cut``
        scores ``PASS_SCORE``. It depends only on the text: identical texts tie, and null is treated
        as empty. Texts are never truncated. Empty input returns no rows, and existing columns with
        these two names are overwritten.
        """
        baseline = self.cut - math.log(PASS_SCORE / (1 - PASS_SCORE))
        strengths = docs.select(pack_row(), self.strength("text").alias("strength"))
        score = 1 / (1 + exp(baseline - col("strength")))
        return unpack_row(
            strengths, score=score, predicted=(score >= PASS_SCORE).cast("int")
        )

    def keep_passing(self, docs: DataFrame) -> DataFrame:
        """Return the rows where ``predicted`` is 1, with the input schema."""
        return unpack_row(
            self.score(docs.select(pack_row(), "text")).filter("predicted = 1")
        )


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality``), preferring label 1 to label 0.

    Null labels and documents with conflicting labels are ignored. The threshold is the
    ``reject_fraction`` quantile of all documents; by default, the quantile that best fits the
    labels. If either class is missing, nothing is learned and all documents pass.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    model = fit_to_preferences(docs, sample_preference_pairs(valid_labels))
    return calibrate_threshold(model, docs, reject_fraction, valid_labels)


def sample_preference_pairs(
    labels: DataFrame, max_labelled: int = MAX_LABELLED, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Deterministically sample pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0."""

    def sample_ids(label: int) -> np.ndarray:
        ids = labels.filter(col("quality") == label).select(col("doc_id").cast("long"))
        sampled = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
        return sampled.toArrow()[0].to_numpy()

    positives = sample_ids(1)
    negatives = sample_ids(0)
    num_pairs = min(max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    pairs = {
        "winner": np.resize(positives, num_pairs),
        "loser": rng.permutation(np.resize(negatives, num_pairs)),
    }
    return labels.sparkSession.createDataFrame(
        pa.table(pairs), "winner bigint, loser bigint"
    )


def fit_to_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a model to ``(winner, loser)`` id pairs, sampling at most ``max_pairs`` by hash.

    Pairs with an unknown id are ignored. If texts share an id, one is chosen deterministically.
    """
    sort_keys = xxhash64("winner", "loser"), "winner", "loser"
    sample = (
        pairs.select("winner", "loser")
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.array([column.to_numpy() for column in sample], np.int64)
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)}), "doc_id long"
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    features_df = flat_map_rows(
        texts.join(broadcast(sampled_ids), "doc_id", "left_semi"),
        ["doc_id"],
        lambda text: ([extract_text_features(text).astype(np.float32).tobytes()],),
        "features binary",
    )
    feature_table = (
        features_df.groupBy("doc_id").agg(F.max("features")).toArrow().sort_by("doc_id")
    )
    doc_ids = feature_table[0].to_numpy()
    features = np.frombuffer(b"".join(feature_table[1].to_pylist()), np.float32)
    features = features.reshape(-1, len(FEATURE_NAMES)).astype(float)
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    return QualityModel(
        tuple(fit_bradley_terry(features[winners] - features[losers]).tolist())
    )


def fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method to minimize mean log loss on winner-minus-loser features."""
    num_pairs = max(len(feature_diffs), 1)
    num_features = feature_diffs.shape[1]
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ feature_diffs / num_pairs
        hessian = (
            (feature_diffs.T * (error_prob * (1 - error_prob)))
            @ feature_diffs
            / num_pairs
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(num_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def calibrate_threshold(
    model: QualityModel,
    docs: DataFrame,
    reject_fraction: float | None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Set the threshold to reject as many documents as ``reject_fraction`` allows.

    Tied documents pass together. If ``reject_fraction`` is None, it is tuned on ``labels`` (one
    ``quality`` per ``doc_id``).
    """
    auto_tune = reject_fraction is None
    if (auto_tune and labels is None) or not 0 <= (reject_fraction or 0) <= 1:
        raise SetupError(
            "give a share between 0 and 1 to reject, or verdicts to choose it by"
        )
    clamped_strength = greatest(
        least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH)
    )
    strengths = docs.select("doc_id", model.strength("text").alias("strength"))
    strengths = (
        strengths.join(labels, "doc_id", "left")
        if auto_tune
        else strengths.withColumn("quality", lit(-1))
    )
    histogram = strengths.groupBy(
        floor(clamped_strength * _BINS_PER_UNIT).alias("bin")
    ).agg(F.count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
    bins, *counts = (column.to_numpy() for column in histogram.toArrow().sort_by("bin"))
    if not len(bins):
        return model
    bin_centers = (bins + 0.5) / _BINS_PER_UNIT
    thresholds = np.r_[
        bin_centers[0] - 1,
        (bin_centers[:-1] + bin_centers[1:]) / 2,
        bin_centers[-1] + 1,
    ]
    cum_total, cum_positives, cum_negatives = (
        np.r_[0, np.cumsum(count)] for count in counts
    )
    cdf = cum_total / cum_total[-1]
    if auto_tune:
        # Weight errors assuming a document at the threshold is positive with probability PASS_SCORE.
        cost = (1 - PASS_SCORE) * cum_positives - PASS_SCORE * cum_negatives
        best_thresholds = thresholds[cost == cost.min()]
        midpoint = (
            (best_thresholds[0] + best_thresholds[-1]) / 2
            if cum_positives[-1] and cum_negatives[-1]
            else -math.inf
        )
        reject_fraction = cdf[np.searchsorted(bin_centers, midpoint)]
    quantile = thresholds[np.searchsorted(cdf, reject_fraction, "right") - 1]
    return QualityModel(model.weights, float(quantile))
