"""Readmission rates by period and patient group. All functions count cases, not claim lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import dx_chapter
from aftercare.functions.dates import age_years
from aftercare.functions.flags import first_matching_label
from aftercare.functions.rates import case_counts, rate

TRAILING_MONTHS = 12
SUBTOTAL = "ALL"


def yearly_rates(denominator_cases: DataFrame) -> DataFrame:
    """Compute the rate by hospital discharge year."""
    cases_by_year = denominator_cases.groupBy(
        F.year("index_discharge_date").alias("discharge_year")
    )
    return cases_by_year.agg(*case_counts()).withColumn("rate", rate())


def monthly_rates(denominator_cases: DataFrame) -> DataFrame:
    """Compute the rate by hospital discharge month, and the trailing twelve-month rate ending in that month."""
    monthly_counts = denominator_cases.groupBy(
        F.trunc("index_discharge_date", "month").alias("month")
    ).agg(*case_counts())
    return (
        monthly_counts.withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MONTHS - 1)))
        )
        .groupBy(F.add_months("month", "months_on").alias("discharge_month"))
        .agg(
            F.expr("sum(denominator) FILTER (WHERE months_on = 0) AS denominator"),
            F.expr("sum(numerator) FILTER (WHERE months_on = 0) AS numerator"),
            F.sum("denominator").alias("denominator_12m"),
            F.sum("numerator").alias("numerator_12m"),
        )
        .filter("denominator > 0")
        .select(
            "discharge_month",
            "denominator",
            "numerator",
            rate().alias("rate"),
            "denominator_12m",
            "numerator_12m",
            rate("numerator_12m", "denominator_12m").alias("rate_12m"),
        )
    )


def rate_cube(denominator_cases: DataFrame) -> DataFrame:
    """Compute the rate by year, age band and diagnosis chapter, with all subtotals.

    Cases must be built with ``dob`` and ``principal_dx`` in ``carry``.
    """
    age = age_years("index_discharge_date", "index_dob")
    dimensions = {
        "discharge_year": F.year("index_discharge_date").cast("string"),
        "age_band": first_matching_label({"65-74": age < 75, "75-84": age < 85}, "85+"),
        "dx_chapter": dx_chapter("index_principal_dx"),
    }
    # Pre-aggregate at the finest grain, so the cube expands the aggregated rows eightfold instead of every case.
    base_counts = (
        denominator_cases.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*case_counts())
    )
    totals = base_counts.cube(*dimensions).agg(
        *[F.sum(name).alias(name) for name in ("denominator", "numerator")]
    )
    return totals.fillna(SUBTOTAL).withColumn("rate", rate())
