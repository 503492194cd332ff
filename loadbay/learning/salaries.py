"""Impute salaries for employees whose salary was set to null during a load.

Salary is modelled as a baseline times one factor each for department, age band and city. Each
factor is a trimmed mean of the residuals from the previous factors, so it is robust to outliers
such as salaries with extra digits. The model works on *levels*, which are finely binned log
salaries. The number of levels is bounded, so all statistics come from small histograms and are
reproducible across runs.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    floor,
    lit,
    percentile,
    rint,
    trim,
    when,
)

from loadbay.operators.lookup import Lookup
from loadbay.workspace import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
AGE_BAND_YEARS = 4
WORKING_AGES = (14, 90)

LEVEL_STEP = 0.005
"""Bin width on the log scale: each level is about 0.5% higher than the previous one."""

_MEDIAN_QUANTILES = [0.5]
_TRIMMED_MEAN_QUANTILES = [0.25, 0.35, 0.45, 0.55, 0.65, 0.75]


@dataclass(frozen=True)
class ImputationResult:
    """Predictions for every id, with the model and baseline median absolute test errors."""

    predictions: DataFrame
    test_error: float | None
    median_guess_error: float | None


def impute_salaries(employees_df: DataFrame) -> ImputationResult:
    """Predict each stored employee's salary from age, city and department.

    ``row_use`` is ``impute`` if the salary is null or not positive, ``test`` for every fifth id and
    ``train`` otherwise. The model is fitted on training rows only; without any, predictions are null.
    """
    salary = col("salary")
    row_use = (
        when(salary.isNull() | (salary <= 0), "impute")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    age_band = when(
        col("age").between(*WORKING_AGES), floor(col("age") / AGE_BAND_YEARS)
    )
    features = {
        "department": trim("department"),
        "age_band": age_band,
        "city": trim("city"),
    }
    df = employees_df.withColumns({"row_use": row_use, **features})

    baseline, effects = _fit(df.filter(col("row_use") == "train"), list(features))
    df = df.select("id", "row_use", "salary", *features, baseline.alias("expected"))
    for effect in effects:
        df = _apply_effect(df, effect)

    predicted = _level_to_amount(col("expected")).alias("predicted_salary")
    abs_errors = df.filter(col("row_use") == "test").select(
        _amount_to_level(F.abs(salary - predicted)).alias("model"),
        _amount_to_level(F.abs(salary - _level_to_amount(baseline))).alias("guess"),
    )
    counts = abs_errors.unpivot([], abs_errors.columns, "of", "level").withColumn(
        "count", lit(1)
    )
    medians = _average_quantiles(counts, _MEDIAN_QUANTILES, "of")
    errors = dict(medians.select("of", _level_to_amount(col("level"))).collect())
    model_error = errors.get("model")
    baseline_error = errors.get("guess")
    log.info(
        "median test error: %s, against %s for the median guess",
        model_error,
        baseline_error,
    )
    return ImputationResult(
        df.select("id", "row_use", predicted), model_error, baseline_error
    )


def _fit(train_df: DataFrame, features: list[str]) -> tuple[Column, list[Lookup]]:
    """Return the median level and, for each feature, a lookup of additive effects by value."""
    counts = materialize(
        train_df.groupBy(
            *features, _amount_to_level(col("salary")).alias("level")
        ).count()
    )
    baseline = lit(_average_quantiles(counts, _MEDIAN_QUANTILES).first().level).cast(
        "double"
    )

    counts = counts.withColumn("expected", baseline)
    effects = []
    for feature in features:
        residuals = counts.withColumn("level", rint(col("level") - col("expected")))
        # Shrink effects estimated from few rows towards zero.
        effect = (col("level") * col("count") / (col("count") + 1)).alias("effect")
        trimmed_means = _average_quantiles(residuals, _TRIMMED_MEAN_QUANTILES, feature)
        effects.append(Lookup(trimmed_means.select(feature, effect), feature))
        counts = _apply_effect(counts, effects[-1])
    return baseline, effects


def _apply_effect(df: DataFrame, effect: Lookup) -> DataFrame:
    expected = col("expected") + coalesce("effect", lit(0.0))
    return effect.attach(df).withColumn("expected", expected).drop("effect")


def _average_quantiles(
    counts: DataFrame, probabilities: list[float], *group_cols: str
) -> DataFrame:
    """Return each group's total ``count`` and the mean of the given quantiles as ``level``."""
    total = F.sum("count").alias("count")
    histogram = counts.groupBy(*group_cols, "level").agg(total)
    quantiles = percentile("level", probabilities, col("count"))
    mean = aggregate(quantiles, lit(0.0), lambda acc, level: acc + level) / len(
        probabilities
    )
    return histogram.groupBy(*group_cols).agg(mean.alias("level"), total)


def _amount_to_level(amount: Column) -> Column:
    return rint(F.log(when(amount < 1, 1).otherwise(amount)) / LEVEL_STEP)


def _level_to_amount(level: Column) -> Column:
    return exp(level * LEVEL_STEP)
