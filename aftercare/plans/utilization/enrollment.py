"""Enrollment by calendar month. A month is covered if any of the member's rows in it has medical coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import STAY_TYPES
from aftercare.functions.dates import first_day_of, month_number
from aftercare.operators.bitmaps import build_bitmaps, count_between, bitmap_positions
from aftercare.plans.measure.enrollment import (
    count_covered_dates,
    build_coverage_bitmaps,
    select_medical_coverage,
    with_enrollment_count,
)
from aftercare.plans.measure.index import count_links, select_index_stays
from aftercare.plans.measure.rules import is_enrolled
from aftercare.plans.measure.stays import get_birth_dates, meets_min_age
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings

_MONTHS_PER_THOUSAND_YEARS = 12_000


def build_covered_month_bitmaps(coverage: DataFrame) -> DataFrame:
    """Build a ``covered`` bitmap of month numbers for each member with medical coverage."""
    return build_bitmaps(
        select_medical_coverage(coverage),
        ["member_id"],
        month_number("elig_month"),
        {"covered": F.lit(True)},
    )


def build_coverage_spans(coverage: DataFrame) -> DataFrame:
    """Return one row per member and span of consecutive covered months."""
    span_starts = "filter(months, (month, place) -> get(months, place - 1) IS DISTINCT FROM month - 1)"
    span_ends = "filter(months, (month, place) -> get(months, place + 1) IS DISTINCT FROM month + 1)"
    return (
        build_covered_month_bitmaps(coverage)
        .select("member_id", bitmap_positions("covered").alias("months"))
        .selectExpr(
            "member_id",
            f"inline(arrays_zip({span_starts}, {span_ends})) AS (first_month, last_month)",
        )
        .select(
            "member_id",
            first_day_of("first_month").alias("span_start"),
            F.last_day(first_day_of("last_month")).alias("span_end"),
            F.expr("last_month - first_month + 1 AS months"),
        )
    )


def compute_enrollment_continuity(
    stays: DataFrame, coverage: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Compute the actual covered months and the longest gap in each index stay's enrollment window.

    The measure only counts dates, so a stay can pass despite a long gap; ``passes_measure`` shows whether it does.
    """
    index_stays = count_covered_dates(
        select_index_stays(stays, settings), build_coverage_bitmaps(coverage), settings
    )
    covered_months = build_covered_month_bitmaps(coverage).select(
        "member_id", bitmap_positions("covered").alias("months")
    )
    months_in_window = "filter(coalesce(months, array()), month -> month BETWEEN first_month AND last_month)"
    index_stays = index_stays.join(covered_months, "member_id", "left").withColumn(
        "months", F.expr(months_in_window)
    )
    gap_ends = "concat(months, array(last_month + 1))"
    gap_starts = "concat(array(first_month - 1), months)"
    return with_enrollment_count(count_links(index_stays, stays, settings)).select(
        "line_id",
        F.expr("last_month - first_month + 1 AS window_months"),
        F.size("months").alias("covered_months"),
        F.expr(
            f"array_max(zip_with({gap_ends}, {gap_starts}, (after, before) -> after - before - 1)) AS longest_gap"
        ),
        is_enrolled(settings).alias("passes_measure"),
    )


def stay_rates(
    stays: DataFrame,
    members: DataFrame,
    coverage: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Compute stays per thousand member-years by month and stay type, for covered members who meet the minimum age."""
    coverage_bitmaps = build_covered_month_bitmaps(coverage)
    exposure = (
        coverage_bitmaps.join(get_birth_dates(members), "member_id")
        .select("dob", F.explode(bitmap_positions("covered")).alias("month"))
        .filter(meets_min_age(settings, F.last_day(first_day_of("month"))))
        .groupBy("month")
        .agg(F.count("*").alias("member_months"))
        .withColumn("stay_type", F.explode(F.lit(list(STAY_TYPES.values()))))
    )
    discharges = (
        stays.withColumn("month", month_number("discharge_date"))
        .join(coverage_bitmaps, "member_id")
        .filter(count_between("covered", "month", "month") > 0)
        .groupBy("month", "stay_type")
        .agg(F.count("*").alias("stays"))
    )
    return (
        exposure.join(discharges, ["month", "stay_type"], "left")
        .fillna(0, ["stays"])
        .select(
            first_day_of("month").alias("month_start"),
            "stay_type",
            "member_months",
            "stays",
        )
        .withColumn(
            "per_thousand",
            F.expr(f"{_MONTHS_PER_THOUSAND_YEARS} * stays / member_months"),
        )
    )
