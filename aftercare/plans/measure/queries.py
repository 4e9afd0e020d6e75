"""Queries that run the measure and its stages on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.rates import FLAGS
from aftercare.plans.measure.decorator import ReadmissionDecorator
from aftercare.plans.measure.enrollment import (
    count_covered_dates,
    build_coverage_bitmaps,
    with_enrollment_count,
)
from aftercare.plans.measure.explain import (
    count_exclusions_by_code,
    build_exclusion_funnel,
    classify_index_stays,
)
from aftercare.plans.measure.index import (
    INDEX_COLUMNS,
    LINK_COLUMNS,
    TARGET_FLAGS,
    count_links,
    link_target_groups,
    link_targets,
    select_index_stays,
)
from aftercare.plans.measure.post_acute import (
    MEASURE_COUNTS,
    count_admissions,
    with_measure_counts,
)
from aftercare.plans.measure.rules import is_enrolled
from aftercare.plans.measure.run import Measure, readmission_flags
from aftercare.plans.measure.stays import (
    STAY_ATTRIBUTE_COLUMNS,
    build_stays,
    with_exclusion_flag,
)
from aftercare.plans.measure.variants import (
    quarterly_rates_by_cutoff,
    rates_by_variant,
    compare_standard_and_scoped_flags,
)
from aftercare.schemas import CLAIMS
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import new_scratch_path


def snf_readmission(spark: SparkSession, data: str) -> DataFrame:
    """Flag every claim line as in or out of the measure's denominator and numerator."""
    return readmission_flags(TableFolder(spark, data))


def decorate_claims(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the claims table with both measure flags added, for tools that read a single table."""
    decorated = ReadmissionDecorator().decorate(TableFolder(spark, data))
    return write_table(
        decorated, f"{output or new_scratch_path(spark, 'decorated')}/claims"
    )


def inpatient_stays(spark: SparkSession, data: str) -> DataFrame:
    """Return one classified row per inpatient stay for members aged 65 or older."""
    tables = TableFolder(spark, data)
    stays = with_exclusion_flag(
        build_stays(tables, [*STAY_ATTRIBUTE_COLUMNS, "facility_id"]), tables["codes"]
    )
    return stays.select(
        *[name for name in CLAIMS if name in stays.columns],
        "ip_denom_exclusion_yn",
        "stay_type",
    )


def index_stays(spark: SparkSession, data: str) -> DataFrame:
    """Return hospital stays that end in an SNF transfer, with their risk windows and readmission targets."""
    stays = build_stays(TableFolder(spark, data), LINK_COLUMNS)
    return link_targets(select_index_stays(stays), stays).select(
        "line_id",
        "readmit_line_id",
        *INDEX_COLUMNS,
        *TARGET_FLAGS,
        "risk_window_start",
        "risk_window_end",
    )


def post_acute_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return each index stay's SNF, rehab and adverse-discharge counts, as used by the denominator rules."""
    stays = build_stays(TableFolder(spark, data), [*LINK_COLUMNS, "adverse"])
    facts = link_target_groups(
        count_admissions(select_index_stays(stays), stays), stays
    )
    return with_measure_counts(facts).select("line_id", *TARGET_FLAGS, *MEASURE_COUNTS)


def enrollment_count(spark: SparkSession, data: str) -> DataFrame:
    """Return the enrollment count of every index stay, whether or not it meets the minimum."""
    tables = TableFolder(spark, data)
    stays = build_stays(tables, LINK_COLUMNS)
    facts = count_links(
        count_covered_dates(
            select_index_stays(stays), build_coverage_bitmaps(tables["coverage"])
        ),
        stays,
    )
    return with_enrollment_count(facts).select(
        "line_id", *INDEX_COLUMNS, "enrollment_count"
    )


def enrollment_eligibility(spark: SparkSession, data: str) -> DataFrame:
    """Return the index stays whose member was enrolled long enough to have complete claims data."""
    return enrollment_count(spark, data).filter(is_enrolled())


def measure_flags(spark: SparkSession, data: str) -> DataFrame:
    """Return the denominator and numerator flags per index stay and readmission target group."""
    return Measure(TableFolder(spark, data)).index_flags.select(
        "line_id", *TARGET_FLAGS, *INDEX_COLUMNS, *FLAGS
    )


def snf_case_flags(spark: SparkSession, data: str) -> DataFrame:
    """Return the SNF cases that follow an index stay, with their flags. All rates are computed from these rows."""
    return Measure(TableFolder(spark, data)).cases


def window_scoped_measure(spark: SparkSession, data: str) -> DataFrame:
    """Compare each case's standard flags with those computed only from care within the risk window."""
    return compare_standard_and_scoped_flags(TableFolder(spark, data))


def index_exclusion_reasons(spark: SparkSession, data: str) -> DataFrame:
    """Return each index stay excluded from the denominator, with every rule that it fails."""
    verdicts = classify_index_stays(Measure(TableFolder(spark, data)))
    return verdicts.filter("verdict = 'excluded'").select(
        "line_id", "member_id", "reasons"
    )


def denominator_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count the index stays that each denominator rule excludes, on its own and after the preceding rules."""
    return build_exclusion_funnel(Measure(TableFolder(spark, data)))


def code_set_impact(spark: SparkSession, data: str) -> DataFrame:
    """How many index stays and readmissions each excluded diagnosis keeps out of the measure."""
    return count_exclusions_by_code(Measure(TableFolder(spark, data)))


def measure_settings_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Compute the overall rate's sensitivity to the age limit, risk window, enrollment minimum and transfer gap."""
    return rates_by_variant(TableFolder(spark, data))


def rate_by_receipt_cutoff(spark: SparkSession, data: str) -> DataFrame:
    """Compute quarterly rates as of each year end, to show how late-arriving claims restate them."""
    return quarterly_rates_by_cutoff(TableFolder(spark, data))
