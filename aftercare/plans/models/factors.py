"""Estimate separate readmission effects for the discharging hospital and the receiving nursing facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.rates import rate
from aftercare.sources.workspace import checkpoint, materialize

# Adaptive query execution replans after every shuffle, so a plan spanning many iterations is slow.
_ITERATIONS_PER_CHECKPOINT = 2


def fit_facility_factors(
    pairs: DataFrame, num_iterations: int = 10, prior_readmissions: float = 5.0
) -> DataFrame:
    """Fit ``overall rate * hospital factor * SNF factor`` to the case counts of hospital and SNF pairs.

    Each iteration (sweep) updates the hospital factors with the SNF factors fixed, then the reverse.
    A facility's factor is its ratio of observed to expected readmissions, with ``prior_readmissions``
    added to both to shrink low-volume facilities towards 1. The factors remain DataFrames throughout.
    """
    if num_iterations < 1:
        raise ValueError("At least one sweep is needed")
    pairs = materialize(
        pairs.filter("denominator > 0").select(
            "hospital_id", "snf_id", "denominator", "numerator"
        )
    )
    overall_rate = (
        pairs.agg(rate(F.sum("numerator"), F.sum("denominator"))).first()[0] or 0.0
    )
    expected = overall_rate * F.sum(F.col("denominator") * F.col("factor"))
    agg_exprs = [
        F.sum("denominator").alias("denominator"),
        F.sum("numerator").alias("numerator"),
        (
            (prior_readmissions + F.sum("numerator")) / (prior_readmissions + expected)
        ).alias("factor"),
    ]

    def update_factors(
        group_key: str, join_key: str, fixed_factors: DataFrame
    ) -> DataFrame:
        return (
            pairs.join(fixed_factors.select(join_key, "factor"), join_key)
            .groupBy(group_key)
            .agg(*agg_exprs)
        )

    snf_factors = pairs.select("snf_id").distinct().withColumn("factor", F.lit(1.0))
    for iteration in range(1, num_iterations + 1):
        hospital_factors = update_factors("hospital_id", "snf_id", snf_factors)
        if iteration == num_iterations or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            hospital_factors = checkpoint(hospital_factors)
        snf_factors = update_factors("snf_id", "hospital_id", hospital_factors)
    return _label_factors("hospital", hospital_factors).union(
        _label_factors("snf", snf_factors)
    )


def _label_factors(side: str, factors: DataFrame) -> DataFrame:
    return factors.selectExpr(
        f"'{side}' AS side",
        f"{side}_id AS facility_id",
        "denominator",
        "numerator",
        "factor",
    )
