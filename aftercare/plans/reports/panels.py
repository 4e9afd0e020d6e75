"""Attribute members and their readmissions to their most-visited outpatient provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import SERVICE_PREFIXES
from aftercare.functions.rates import case_counts, rate
from aftercare.operators.ranking import first_per_group

_MEMBER_YEAR_KEY = ["member_id", "measure_year"]


def assign_members(claims: DataFrame) -> DataFrame:
    """Assign each member-year to the ``provider_id`` with the most outpatient visit days.

    Ties are broken by most recent visit, then by lowest provider ID.
    """
    outpatient = claims.filter(
        F.col("service_line").startswith(SERVICE_PREFIXES["outpatient"])
    )
    visits = (
        outpatient.selectExpr("member_id", "facility_id AS provider_id", "admit_date")
        .dropna()
        .distinct()
    )
    visit_counts = visits.groupBy(
        "member_id", F.year("admit_date").alias("measure_year"), "provider_id"
    ).agg(F.count("*").alias("visits"), F.max("admit_date").alias("last_visit"))
    return first_per_group(
        visit_counts,
        _MEMBER_YEAR_KEY,
        [F.desc("visits"), F.desc("last_visit"), "provider_id"],
    )


def panel_rates(assignments: DataFrame, denominator_cases: DataFrame) -> DataFrame:
    """Return panel size, case counts and rate by year and provider. Unassigned members' cases get a null provider."""
    year = F.year("index_discharge_date").alias("measure_year")
    outcomes = denominator_cases.groupBy("member_id", year).agg(*case_counts())
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("denominator", "numerator")
    ]
    return (
        assignments.join(outcomes, _MEMBER_YEAR_KEY, "full")
        .groupBy("measure_year", "provider_id")
        .agg(F.count("provider_id").alias("panel_members"), *sum_exprs)
        .withColumn("rate", rate())
    )
