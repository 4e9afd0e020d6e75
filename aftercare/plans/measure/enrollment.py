"""Count medical coverage in the enrollment window of each index stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.dates import month_number
from aftercare.functions.flags import is_yes
from aftercare.operators.bitmaps import build_bitmaps, count_between
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings


def select_medical_coverage(coverage: DataFrame) -> DataFrame:
    """Select the medical coverage rows with a non-null member id and eligibility month."""
    return coverage.filter(is_yes("cover_medical")).filter(
        "member_id IS NOT NULL AND elig_month IS NOT NULL"
    )


def with_enrollment_window(
    index_stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Add the month numbers ``first_month`` (start of the lookback) and ``last_month`` (end of the risk window)."""
    return index_stays.withColumns(
        {
            "first_month": month_number("discharge_date") - settings.lookback_months,
            "last_month": month_number("risk_window_end"),
        }
    )


def build_coverage_bitmaps(coverage: DataFrame) -> DataFrame:
    """Build ``cover``, a bitmap of covered dates indexed by month, for each member with medical coverage.

    The measure counts dates rather than months, so each day of the month gets its own bitmap
    lane. Payers use the same day for nearly all rows, so a member needs only one or two bitmap words.
    """
    return build_bitmaps(
        select_medical_coverage(coverage),
        ["member_id"],
        month_number("elig_month"),
        {"cover": F.lit(True)},
        lane=F.dayofmonth("elig_month"),
    )


def count_covered_dates(
    index_stays: DataFrame,
    coverage_bitmaps: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Add the enrollment window and its ``covered_dates`` count, using the output of :func:`build_coverage_bitmaps`."""
    return (
        with_enrollment_window(index_stays, settings)
        .join(coverage_bitmaps, "member_id", "left")
        .withColumn(
            "covered_dates", count_between("cover", "first_month", "last_month")
        )
        .drop("cover", "cover_count")
    )


def with_enrollment_count(facts: DataFrame) -> DataFrame:
    """Add ``enrollment_count``. The measure counts each covered date once per readmission target."""
    return facts.withColumn("enrollment_count", F.expr("stay_links * covered_dates"))
