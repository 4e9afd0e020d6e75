"""Enrollment and utilization reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.plans.measure.stays import build_stays
from aftercare.plans.utilization.enrollment import (
    compute_enrollment_continuity,
    build_coverage_spans,
    stay_rates,
)
from aftercare.plans.utilization.episodes import (
    count_transitions,
    merge_episodes,
    nightly_census,
)
from aftercare.plans.utilization.follow_up import (
    dated_readmissions,
    last_receipt_date,
    lines_in_risk_windows,
    readmission_curve,
)
from aftercare.plans.utilization.history import build_lookback_histories
from aftercare.plans.utilization.links import (
    group_connected_stays,
    resolve_readmission_chains,
)
from aftercare.plans.utilization.volumes import (
    estimate_members_served,
    monthly_member_sketches,
    stay_length_quantiles,
)
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import new_scratch_path


def enrollment_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return each member's spans of continuous medical coverage."""
    return build_coverage_spans(TableFolder(spark, data)["coverage"])


def enrollment_continuity(spark: SparkSession, data: str) -> DataFrame:
    """Compare actual monthly coverage around each index stay with the result of the measure's enrollment rule."""
    tables = TableFolder(spark, data)
    stays = build_stays(tables, ["case_id", "transferred", "readmit_case_id"])
    return compute_enrollment_continuity(stays, tables["coverage"])


def stays_per_thousand(spark: SparkSession, data: str) -> DataFrame:
    """Compute acute, SNF and rehab stays per thousand covered member-years, by month."""
    tables = TableFolder(spark, data)
    return stay_rates(build_stays(tables), tables["members"], tables["coverage"])


def care_episodes(spark: SparkSession, data: str) -> DataFrame:
    """Return each member's episodes of continuous inpatient care."""
    return merge_episodes(build_stays(TableFolder(spark, data)))


def discharge_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Count transitions between stay types by the gap from discharge to the next admission."""
    return count_transitions(build_stays(TableFolder(spark, data)))


def daily_snf_census(spark: SparkSession, data: str) -> DataFrame:
    """Count the stays in each nursing facility per night, through the latest claim receipt date."""
    tables = TableFolder(spark, data)
    return nightly_census(
        build_stays(tables, ["facility_id"]), last_receipt_date(tables["claims"])
    )


def readmissions_from_dates(spark: SparkSession, data: str) -> DataFrame:
    """Derive each acute stay's 30-day readmission from dates alone, to validate the supplied flag."""
    return dated_readmissions(
        build_stays(TableFolder(spark, data), ["case_id", "readmitted"])
    )


def time_to_readmission_curve(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the share of transferred patients not yet readmitted on each of the 90 days after discharge."""
    tables = TableFolder(spark, data)
    return readmission_curve(
        build_stays(tables, ["case_id", "transferred"]),
        last_receipt_date(tables["claims"]),
    )


def risk_window_claims(spark: SparkSession, data: str) -> DataFrame:
    """Match every claim line in a risk window to its index stay, for analysis of post-discharge care."""
    tables = TableFolder(spark, data)
    return lines_in_risk_windows(tables["claims"], build_stays(tables, ["transferred"]))


def readmission_chains(spark: SparkSession, data: str) -> DataFrame:
    """Traverse readmission links to the end of each chain to find repeat readmissions and cycles."""
    return resolve_readmission_chains(
        build_stays(
            TableFolder(spark, data), ["case_id", "readmitted", "readmit_case_id"]
        )
    )


def linked_stay_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group stays into courses of care connected by shared cases, readmission links and transfers."""
    detail_columns = ["case_id", "transferred", "readmitted", "readmit_case_id"]
    return group_connected_stays(build_stays(TableFolder(spark, data), detail_columns))


def approx_members_served(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write monthly member sketches and use them to estimate distinct members served per month and year."""
    sketches = monthly_member_sketches(TableFolder(spark, data)["claims"])
    return estimate_members_served(
        write_table(sketches, f"{output or new_scratch_path(spark, 'served')}/sketches")
    )


def approx_stay_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate length-of-stay quantiles per facility and stay type."""
    return stay_length_quantiles(build_stays(TableFolder(spark, data), ["facility_id"]))


def index_stay_history(spark: SparkSession, data: str) -> DataFrame:
    """Summarize care and diagnoses in the year before each index stay, as known at discharge, for risk adjustment."""
    tables = TableFolder(spark, data)
    return build_lookback_histories(
        build_stays(tables, ["transferred"]), tables["claims"]
    )
