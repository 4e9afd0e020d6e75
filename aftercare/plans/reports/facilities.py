"""Compare nursing facilities and their referring hospitals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.flags import first_matching_label
from aftercare.functions.rates import case_counts, rate, wilson_bounds
from aftercare.operators.ranking import rank_shares
from aftercare.sources.workspace import checkpoint

MIN_CASES_FOR_RANK = 25


def score_facilities(
    denominator_cases: DataFrame, min_cases_for_rank: int = MIN_CASES_FOR_RANK
) -> DataFrame:
    """Return each facility's rate, 95% confidence interval, standing against the overall rate, and rank.

    Cases without a facility count only toward the overall rate. Facilities below ``min_cases_for_rank`` are unranked.
    """
    totals = checkpoint(
        denominator_cases.groupBy("facility_id")
        .agg(*case_counts())
        .withColumn("rate", rate())
    )
    overall_rate = totals.agg(rate(F.sum("numerator"), F.sum("denominator"))).scalar()
    facilities = totals.filter("facility_id IS NOT NULL")
    is_rankable = F.col("denominator") >= min_cases_for_rank
    rankable = facilities.filter(is_rankable)
    low, high = wilson_bounds(F.col("numerator"), F.col("denominator"))
    return (
        rankable.join(rank_shares(rankable, "rate", "rate_rank"), "rate")
        .unionByName(facilities.filter(~is_rankable), allowMissingColumns=True)
        .select(
            *totals.columns,
            low.alias("rate_low"),
            high.alias("rate_high"),
            first_matching_label(
                {"better": high < overall_rate, "worse": low > overall_rate}, "average"
            ).alias("standing"),
            "rate_rank",
        )
    )


def estimate_facility_reliability(denominator_cases: DataFrame) -> DataFrame:
    """Estimate the signal-to-noise reliability of each facility's rate, from 0 to 1.

    The between-facility variance of the true rates is estimated by one-way ANOVA. Reliability is
    its share of the total variance of a rate at the facility's case count; 0.7 is a common threshold
    for publishing a rate. It is null if the data is insufficient for an estimate.
    """
    cases = denominator_cases.filter("facility_id IS NOT NULL")
    totals = checkpoint(
        cases.groupBy("facility_id").agg(*case_counts()).withColumn("rate", rate())
    )
    sums = totals.selectExpr(
        "count(*) AS facilities",
        "sum(denominator) AS cases",
        "sum(numerator) AS readmitted",
        "sum(numerator * rate) AS explained",
        "sum(pow(denominator, 2)) AS squared_sizes",
    )
    mean_squares = sums.selectExpr(
        "try_divide(explained - pow(readmitted, 2) / cases, facilities - 1) AS among",
        "try_divide(readmitted - explained, cases - facilities) AS noise",
        "try_divide(cases - squared_sizes / cases, facilities - 1) AS typical_size",
    )
    variances = mean_squares.selectExpr(
        "struct(IF(among < noise, 0, among - noise) / typical_size AS signal, noise)"
    )
    reliability_sql = "try_divide(variances.signal, variances.signal + variances.noise / denominator) AS reliability"
    return totals.withColumn("variances", variances.scalar()).selectExpr(
        *totals.columns, reliability_sql
    )


def count_cases_by_facility_pair(cases: DataFrame) -> DataFrame:
    """Count cases per referring hospital and receiving SNF. Cases must be built with ``facility_id`` in ``carry``."""
    return (
        cases.withColumnsRenamed(
            {"index_facility_id": "hospital_id", "facility_id": "snf_id"}
        )
        .dropna(subset=["hospital_id", "snf_id"])
        .groupBy("hospital_id", "snf_id")
        .agg(F.count("*").alias("transfers"), *case_counts())
    )


def compute_referral_flows(cases: DataFrame) -> DataFrame:
    """Return :func:`count_cases_by_facility_pair` with each pair's rate and share of the hospital's transfers."""
    # Skew is not a concern here: after aggregation, even the largest hospital has only one row per receiving SNF.
    hospital_transfers = F.sum("transfers").over(Window.partitionBy("hospital_id"))
    return count_cases_by_facility_pair(cases).withColumns(
        {"rate": rate(), "hospital_share": rate("transfers", hospital_transfers)}
    )
