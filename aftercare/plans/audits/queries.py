"""Audit queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.plans.audits.lines import (
    build_lag_triangle,
    find_uncovered_lines,
    find_member_issues,
    repeated_lines,
)
from aftercare.plans.audits.profile import find_heavy_hitters, profile_columns
from aftercare.plans.audits.stays import (
    audit_pointers,
    audit_transfer_flags,
    find_overlapping_stays,
    find_line_conflicts,
    find_duplicate_case_ids,
)
from aftercare.plans.measure.stays import build_stays
from aftercare.schemas import MEASURE_INPUTS
from aftercare.sources.tables import TableFolder


def input_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile nulls, distinct values, padding and lengths for every column of the measure's four inputs."""
    tables = TableFolder(spark, data)
    return profile_columns({name: tables[name] for name in MEASURE_INPUTS})


def heavy_claim_values(spark: SparkSession, data: str) -> DataFrame:
    """Find placeholder member ids and dominant facilities or diagnoses: values on 1% or more of the lines."""
    return find_heavy_hitters(
        TableFolder(spark, data)["claims"], ["member_id", "facility_id", "principal_dx"]
    )


def resubmitted_lines(spark: SparkSession, data: str) -> DataFrame:
    """Find claim lines that duplicate an earlier line under a new id."""
    return repeated_lines(TableFolder(spark, data)["claims"])


def uncovered_claims(spark: SparkSession, data: str) -> DataFrame:
    """Find claim lines for months in which the member had no medical coverage."""
    tables = TableFolder(spark, data)
    return find_uncovered_lines(tables["claims"], tables["coverage"])


def claim_lag_triangle(spark: SparkSession, data: str) -> DataFrame:
    """Report inpatient claims runout by discharge month, to show when a rate is complete."""
    return build_lag_triangle(TableFolder(spark, data)["claims"])


def member_integrity(spark: SparkSession, data: str) -> DataFrame:
    """Member ids on which claims, members and coverage don't agree."""
    tables = TableFolder(spark, data)
    return find_member_issues(tables["claims"], tables["members"], tables["coverage"])


def readmit_pointer_audit(spark: SparkSession, data: str) -> DataFrame:
    """Audit each readmission flag and pointer, which the measure uses without validation."""
    return audit_pointers(
        build_stays(
            TableFolder(spark, data), ["case_id", "readmitted", "readmit_case_id"]
        )
    )


def transfer_flag_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find acute stays flagged as transferred without a matching SNF claim, and vice versa."""
    tables = TableFolder(spark, data)
    return audit_transfer_flags(build_stays(tables, ["transferred"]), tables["claims"])


def stay_line_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Find stays with conflicting lines, flagging those where only the tie-breaker decides what the measure uses."""
    tables = TableFolder(spark, data)
    return find_line_conflicts(tables["claims"], tables["members"])


def reused_case_ids(spark: SparkSession, data: str) -> DataFrame:
    """Find case ids shared by several stays of one member, which inflate the measure's counts."""
    return find_duplicate_case_ids(
        build_stays(
            TableFolder(spark, data), ["case_id", "transferred", "readmit_case_id"]
        )
    )


def overlapping_stays(spark: SparkSession, data: str) -> DataFrame:
    """Find stays of the same member that overlap by at least one night."""
    return find_overlapping_stays(build_stays(TableFolder(spark, data)))
