"""The denominator and numerator rules. Flags, exclusion reasons and the funnel all use these definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import any_of, is_no, is_yes, yes_no
from aftercare.functions.rates import DENOMINATOR_FLAG, NUMERATOR_FLAG
from aftercare.operators.columns import with_pushdown_barrier
from aftercare.plans.measure.post_acute import with_measure_counts
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings


def is_enrolled(settings: MeasureSettings = STANDARD_SETTINGS) -> Column:
    """Return true for an index stay that meets the minimum enrollment requirement."""
    return F.col("enrollment_count") >= settings.min_covered_months


def exclusion_conditions(
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> dict[str, Column]:
    """Map each denominator exclusion reason, in reporting order, to a condition that is never null."""
    return {
        "no_potential": F.expr("NOT has_potential"),
        "excluded_diagnosis": is_yes("ip_denom_exclusion_yn"),
        "several_snf": F.col("count_snf_in_risk_window") > settings.max_snf_admissions,
        "rehab": F.col("count_rehab_in_risk_window") > settings.max_rehab_admissions,
        "adverse_discharge": F.expr("(snf_exclusion > 0) IS TRUE"),
        "no_snf_stay": F.isnull("snf_exclusion"),
        "enrollment": ~is_enrolled(settings),
        "missing_key": F.expr("case_id IS NULL OR admit_date IS NULL"),
    }


def is_unplanned(eligible_flag: str, planned_flag: str) -> Column:
    """Return true for an admission that is eligible for the planned-admission check and was not planned."""
    return is_yes(eligible_flag) & is_no(planned_flag)


def apply_rules(
    facts: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Add the post-acute counts and the denominator and numerator flags to the index stay facts."""
    with_counts = with_measure_counts(facts, settings)
    with_exclusions = with_pushdown_barrier(
        with_counts, "excluded", any_of(exclusion_conditions(settings).values())
    )
    in_denominator = F.expr("NOT excluded")
    has_unplanned_readmission = F.col("readmitted") & is_unplanned(
        "readmit_planned_eligible_yn", "readmit_planned_yn"
    )
    return with_exclusions.withColumns(
        {
            NUMERATOR_FLAG: yes_no(in_denominator & has_unplanned_readmission),
            DENOMINATOR_FLAG: yes_no(in_denominator),
        }
    )
