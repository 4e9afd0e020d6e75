"""Report queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.plans.measure.run import Measure
from aftercare.plans.reports.bootstrap import bootstrap_yearly_rates
from aftercare.plans.reports.case_review import (
    get_readmitted_cases,
    stratified_sample,
    top_diagnoses,
)
from aftercare.plans.reports.completion import (
    compute_case_lags,
    estimate_completed_counts,
)
from aftercare.plans.reports.facilities import (
    estimate_facility_reliability,
    score_facilities,
    compute_referral_flows,
)
from aftercare.plans.reports.members import (
    SAMPLE_ONE_IN,
    summarize_member_years,
    write_member_sample,
)
from aftercare.plans.reports.panels import assign_members, panel_rates
from aftercare.plans.reports.trends import monthly_rates, rate_cube, yearly_rates
from aftercare.plans.utilization.follow_up import last_receipt_date
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import new_scratch_path


def monthly_readmission_rate(spark: SparkSession, data: str) -> DataFrame:
    """Return the readmission rate by hospital discharge month, with the trailing twelve-month rate."""
    return monthly_rates(Measure(TableFolder(spark, data)).denominator_cases)


def readmission_rate_cube(spark: SparkSession, data: str) -> DataFrame:
    """Return the readmission rate by year, age band and diagnosis chapter, with all subtotals."""
    return rate_cube(
        Measure(
            TableFolder(spark, data), carry=["dob", "principal_dx"]
        ).denominator_cases
    )


def bootstrap_rate_interval(spark: SparkSession, data: str) -> DataFrame:
    """Return yearly rates with 95% bootstrap intervals, resampling members because their cases are not independent."""
    return bootstrap_yearly_rates(Measure(TableFolder(spark, data)).denominator_cases)


def facility_readmission_rates(spark: SparkSession, data: str) -> DataFrame:
    """Return each nursing facility's rate, confidence interval, standing and rank."""
    return score_facilities(Measure(TableFolder(spark, data)).denominator_cases)


def facility_rate_reliability(spark: SparkSession, data: str) -> DataFrame:
    """Return the signal-to-noise reliability of each nursing facility's rate, given its case count."""
    return estimate_facility_reliability(
        Measure(TableFolder(spark, data)).denominator_cases
    )


def hospital_snf_flows(spark: SparkSession, data: str) -> DataFrame:
    """Return transfer counts and readmission rates for each hospital-SNF pair."""
    return compute_referral_flows(
        Measure(TableFolder(spark, data), carry=["facility_id"]).cases
    )


def readmission_details(spark: SparkSession, data: str) -> DataFrame:
    """Return each numerator case with the details of its readmission."""
    return get_readmitted_cases(TableFolder(spark, data))


def top_readmission_diagnoses(spark: SparkSession, data: str) -> DataFrame:
    """Return the five most frequent readmission diagnoses for each nursing facility."""
    return top_diagnoses(get_readmitted_cases(TableFolder(spark, data)))


def chart_review_sample(spark: SparkSession, data: str) -> DataFrame:
    """Return a reproducible, weighted sample of up to five cases per facility and outcome for chart review."""
    return stratified_sample(Measure(TableFolder(spark, data)).denominator_cases)


def member_year_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize stays, measure outcomes and covered months by member and year, for care managers."""
    return summarize_member_years(Measure(TableFolder(spark, data)))


def member_sample_rate(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a one-in-eight sample of members, and estimate the yearly rate from it."""
    sample = write_member_sample(
        TableFolder(spark, data), output or new_scratch_path(spark, "sample")
    )
    rates = yearly_rates(Measure(sample).denominator_cases)
    return rates.withColumn("estimated_cases", F.col("denominator") * SAMPLE_ONE_IN)


def provider_panels(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Assign members to their main outpatient provider for each year, and return each provider's rate."""
    tables = TableFolder(spark, data)
    assignments = write_table(
        assign_members(tables["claims"]),
        f"{output or new_scratch_path(spark, 'panels')}/assignments",
    )
    return panel_rates(assignments, Measure(tables).denominator_cases)


def case_completion_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast each month's final denominator, numerator and rate after claims runout."""
    tables = TableFolder(spark, data)
    return estimate_completed_counts(
        compute_case_lags(tables), last_receipt_date(tables["claims"])
    )
