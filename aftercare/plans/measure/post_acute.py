"""Count SNF and rehab admissions for each index stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import ACUTE, REHAB, SNF, is_stay_type
from aftercare.operators.bitmaps import build_bitmaps, count_between
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings

MEASURE_COUNTS = (
    "count_snf_in_risk_window",
    "count_rehab_in_risk_window",
    "snf_exclusion",
)

_ADMISSION_TYPES = ("snf", "rehab", "adverse")


def build_admission_bitmaps(
    stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Build per-member bitmaps of the admit dates of SNF, rehab and adverse SNF stays."""
    is_adverse = is_stay_type(SNF) & F.col("adverse")
    return build_bitmaps(
        stays.filter(~is_stay_type(ACUTE)),
        settings.member_key,
        F.unix_date("admit_date"),
        {
            "snf_days": is_stay_type(SNF),
            "rehab_days": is_stay_type(REHAB),
            "adverse_days": is_adverse,
        },
    )


def count_admissions(
    index_stays: DataFrame,
    stays: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Add counts of the member's distinct admit dates as ``<kind>_in_window`` and ``<kind>_ever``.

    The kinds are ``snf``, ``rehab`` and ``adverse``. A null date counts as one date in the
    member's history, and is never in a window.
    """
    window_bounds = ("unix_date(risk_window_start)", "unix_date(risk_window_end)")
    counts = {
        f"{kind}_in_window": count_between(f"{kind}_days", *window_bounds)
        for kind in _ADMISSION_TYPES
    }
    counts |= {
        f"{kind}_ever": F.expr(f"coalesce({kind}_days_count, 0)")
        for kind in _ADMISSION_TYPES
    }
    return (
        index_stays.join(
            build_admission_bitmaps(stays, settings), settings.member_key, "left"
        )
        .withColumns(counts)
        .drop(
            *[
                f"{kind}_days{suffix}"
                for kind in _ADMISSION_TYPES
                for suffix in ("", "_count")
            ]
        )
    )


def with_measure_counts(
    facts: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Add the three post-acute counts used by the denominator rules.

    The standard measure counts combinations of a target, an SNF date and a rehab date, and
    looks for adverse discharges in the member's full history. As a result, rehab stays years
    outside the window multiply the SNF count. The products below give those counts without a
    cross join. With ``window_scoped``, the plain counts within the risk window are used instead.
    In both modes, ``snf_exclusion`` is null for a member with no SNF stays.
    """
    if settings.window_scoped:
        snf_expr = "snf_in_window"
        rehab_expr = "rehab_in_window"
        adverse_expr = "adverse_in_window"
    else:
        snf_expr = "group_links * snf_in_window * greatest(rehab_ever, 1)"
        rehab_expr = "group_links * rehab_in_window * greatest(snf_ever, 1)"
        adverse_expr = "group_links * adverse_ever * greatest(rehab_ever, 1)"
    return facts.withColumns(
        {
            "count_snf_in_risk_window": F.expr(snf_expr),
            "count_rehab_in_risk_window": F.expr(rehab_expr),
            "snf_exclusion": F.expr(f"IF(snf_ever > 0, {adverse_expr}, NULL)"),
        }
    )
