"""Model queries over a folder of Parquet tables. If ``output`` is omitted, models are saved to a new shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.plans.measure.run import Measure
from aftercare.plans.measure.stays import build_stays
from aftercare.plans.models.adjustment import (
    compute_calibration_bins,
    fit_risk_model,
    standardize_rates,
    with_fitted_risk,
)
from aftercare.plans.models.alerts import compute_quarterly_alerts
from aftercare.plans.models.factors import fit_facility_factors
from aftercare.plans.models.features import risk_examples
from aftercare.plans.models.predictions import (
    predict_planned_probability,
    predict_snf_days,
    score_readmission_risk,
)
from aftercare.plans.models.segments import cluster_members_by_utilization
from aftercare.plans.reports.facilities import count_cases_by_facility_pair
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import new_scratch_path

# Predictive models are trained on care before this date and score care on or after it.
TRAINING_CUTOFF = date(2024, 1, 1)


def readmission_risk_model(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and save the risk-adjustment model, and return the odds ratio of each term."""
    model = fit_risk_model(risk_examples(Measure(TableFolder(spark, data))))
    coefficients = write_table(
        model, f"{output or new_scratch_path(spark, 'risk-model')}/coefficients"
    )
    return coefficients.select("term", F.exp("coefficient").alias("odds_ratio"))


def risk_model_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Compare observed with expected readmissions by risk bin to show where the risk model is miscalibrated."""
    return compute_calibration_bins(risk_examples(Measure(TableFolder(spark, data))))


def risk_standardized_rates(spark: SparkSession, data: str) -> DataFrame:
    """Compute each nursing facility's risk-adjusted rate, shrinking low-volume facilities towards the average."""
    return standardize_rates(risk_examples(Measure(TableFolder(spark, data))))


def facility_rate_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Flag the quarters in which a nursing facility's risk-adjusted readmissions have drifted upwards."""
    return compute_quarterly_alerts(
        with_fitted_risk(risk_examples(Measure(TableFolder(spark, data))))
    )


def hospital_snf_factors(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the multiplicative effect of each hospital and nursing facility on the readmission rate."""
    return fit_facility_factors(
        count_cases_by_facility_pair(
            Measure(TableFolder(spark, data), carry=["facility_id"]).cases
        )
    )


def readmission_risk_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score the readmission risk of new SNF cases for outreach, using features available at hospital discharge."""
    examples = risk_examples(Measure(TableFolder(spark, data)))
    return score_readmission_risk(
        examples, cutoff, f"{output or new_scratch_path(spark, 'risk-scores')}/model"
    )


def planned_flag_imputation(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate planned-admission probability. The numerator silently omits readmissions without a valid flag."""
    stays = build_stays(TableFolder(spark, data), ["planned_yn", "principal_dx"])
    return predict_planned_probability(
        stays, cutoff, f"{output or new_scratch_path(spark, 'planned')}/model"
    )


def snf_stay_length_model(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict SNF length of stay for patients discharged home, using features available at admission."""
    stays = build_stays(
        TableFolder(spark, data), ["discharge_status", "principal_dx", "facility_id"]
    )
    return predict_snf_days(
        stays, cutoff, f"{output or new_scratch_path(spark, 'stay-length')}/model"
    )


def member_care_segments(spark: SparkSession, data: str) -> DataFrame:
    """Cluster members into five segments by their utilization of acute, SNF, rehab and other care."""
    tables = TableFolder(spark, data)
    return cluster_members_by_utilization(tables["claims"], tables["members"])
