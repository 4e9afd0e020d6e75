"""Risk adjustment: estimate readmission risk from patient characteristics, and each facility's effect on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.rates import case_counts, rate
from aftercare.plans.models.features import RISK_FACTORS, with_chapter_term
from aftercare.plans.models.regression import (
    GroupedRegression,
    Regression,
    build_coefficient_table,
    logistic,
    with_score,
)
from aftercare.sources.workspace import materialize

# Eight times the penalty on the other terms. Shrinks low-volume facilities towards the average.
FACILITY_PENALTY = 8.0


def _readmission_rate(examples: DataFrame) -> float:
    return examples.agg(F.avg("label")).first()[0] or 0.0


def fit_risk_model(examples: DataFrame) -> DataFrame:
    """Fit the risk model and return one ``coefficient`` per ``term``. Empty unless both label classes are present."""
    examples = materialize(
        with_chapter_term(examples).select(*RISK_FACTORS, "term", "label")
    )
    if not 0 < _readmission_rate(examples) < 1:
        return build_coefficient_table(examples.sparkSession, [], [])
    model = Regression(examples, RISK_FACTORS, "term").fit()
    return build_coefficient_table(
        examples.sparkSession, model.terms, model.coefficients
    )


def with_fitted_risk(examples: DataFrame) -> DataFrame:
    """Fit the risk model and add each case's predicted ``risk``. Empty unless both label classes are present."""
    examples = materialize(with_chapter_term(examples))
    model = fit_risk_model(examples)
    scored = with_score(
        examples.limit(0) if model.isEmpty() else examples, model, RISK_FACTORS, "term"
    )
    return scored.withColumn("risk", logistic(F.col("score")))


def compute_calibration_bins(examples: DataFrame, num_bins: int = 20) -> DataFrame:
    """Fit the risk model and compare observed with expected readmissions in equal-width risk bins."""
    return (
        with_fitted_risk(examples)
        .groupBy(
            F.expr(
                f"least(floor(risk * {num_bins}), {num_bins - 1}) / {num_bins} AS risk_from"
            )
        )
        .agg(*case_counts(), F.sum("risk").alias("expected"))
        .withColumn("observed_to_expected", rate("numerator", "expected"))
    )


def standardize_rates(examples: DataFrame) -> DataFrame:
    """Compute each facility's risk-standardized rate from its ``predicted`` and ``expected`` readmissions.

    Only ``predicted`` includes the facility effect. The result is empty unless both label classes are present.
    """
    examples = materialize(
        with_chapter_term(examples.filter("facility_id IS NOT NULL"))
    )
    overall_rate = _readmission_rate(examples)
    scored = examples.limit(0).selectExpr("*", "0D AS score", "0D AS effect")
    if 0 < overall_rate < 1:
        scored = (
            GroupedRegression(
                examples, RISK_FACTORS, "term", "facility_id", FACILITY_PENALTY
            )
            .fit()
            .scored()
        )
    predicted = F.sum(logistic(F.expr("score + effect")))
    expected = F.sum(logistic(F.col("score")))
    return scored.groupBy("facility_id").agg(
        *case_counts(),
        predicted.alias("predicted"),
        expected.alias("expected"),
        (predicted / expected * overall_rate).alias("standardized_rate"),
    )
