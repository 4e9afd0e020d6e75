"""Audits of stays and their upstream flags and readmission pointers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftercare.functions.claims import (
    ACUTE,
    STAY_TYPES,
    is_snf_line,
    is_stay_type,
    stay_counts,
)
from aftercare.functions.flags import any_of, first_matching_label, matching_labels
from aftercare.operators.joins import join_upcoming
from aftercare.plans.measure.index import is_index_stay
from aftercare.plans.measure.stays import (
    STAY_ATTRIBUTE_COLUMNS,
    STAY_KEY,
    filter_by_min_age,
    filter_stay_lines,
)
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings

# Sentinel that the upstream system writes in place of a pointer when there is no readmission.
NO_POINTER = "none"

_COMPARED_COLUMNS = (*STAY_ATTRIBUTE_COLUMNS, "service_line")


def audit_pointers(
    stays: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each stay with a readmission flag or pointer, with its target count and first failed check, if any."""
    # Aggregates other than the count are used only when the case has exactly one stay.
    cases = stays.groupBy("member_id", F.col("case_id").alias("pointer")).agg(
        F.count("*").alias("targets"),
        F.min("line_id").alias("target_line_id"),
        F.min("admit_date").alias("target_admit_date"),
        F.bool_and(is_stay_type(ACUTE)).alias("target_is_acute"),
    )
    gap_days = F.datediff("target_admit_date", "discharge_date")
    findings = {
        "flag_without_pointer": F.isnull("pointer"),
        "pointer_without_flag": ~F.col("readmitted"),
        "dangling": F.expr("targets = 0"),
        "ambiguous": F.expr("targets > 1"),
        "self": F.expr("target_line_id = line_id"),
        "not_acute": F.expr("NOT target_is_acute"),
        "ok": gap_days.between(0, settings.risk_window_days),
    }
    return (
        stays.withColumn("pointer", F.nullif("readmit_case_id", F.lit(NO_POINTER)))
        .filter(F.col("readmitted") | F.isnotnull("pointer"))
        .join(cases, ["member_id", "pointer"], "left")
        .fillna(0, ["targets"])
        .select(
            "line_id",
            "targets",
            first_matching_label(findings, "outside_window").alias("finding"),
        )
    )


def audit_transfer_flags(
    stays: DataFrame, claims: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each acute stay whose transfer flag is inconsistent with the member's next SNF admission."""
    snf_admissions = (
        claims.filter(is_snf_line())
        .selectExpr("member_id", "admit_date AS day")
        .distinct()
    )
    with_next_snf = join_upcoming(
        stays.filter(is_stay_type(ACUTE)),
        snf_admissions,
        "member_id",
        "discharge_date",
        "day",
    )
    days_to_snf = F.datediff("upcoming.day", "discharge_date")
    has_snf_transfer = F.coalesce(
        days_to_snf <= settings.transfer_gap_days, F.lit(False)
    )
    is_flagged = F.col("transferred")
    return with_next_snf.filter(has_snf_transfer != is_flagged).select(
        "line_id",
        "member_id",
        days_to_snf.alias("days_to_snf"),
        F.when(is_flagged, "flag_without_snf")
        .otherwise("snf_without_flag")
        .alias("finding"),
    )


def find_line_conflicts(
    claims: DataFrame, members: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each stay with conflicting lines, and whether the lines tied to represent it also conflict.

    Lines conflict in a column if its minimum and maximum differ, so a stay's lines never need to be
    compared pairwise or collected.
    """
    # Prefix every value so the empty string can represent null, which min and max would otherwise skip.
    encoded_values = {
        name: F.expr(f"coalesce(concat('=', {name}), '')") for name in _COMPARED_COLUMNS
    }
    ties_differ = {
        name: F.expr(f"least_{name} != greatest_{name}") for name in _COMPARED_COLUMNS
    }
    lines_differ = {
        name: F.expr(f"min(least_{name}) != max(greatest_{name})")
        for name in _COMPARED_COLUMNS
    }
    tie_groups = (
        filter_stay_lines(claims)
        .groupBy(*STAY_KEY, "admits")
        .agg(
            F.min("line_id").alias("line_id"),
            F.count("*").alias("lines"),
            *[
                F.min(value).alias(f"least_{name}")
                for name, value in encoded_values.items()
            ],
            *[
                F.max(value).alias(f"greatest_{name}")
                for name, value in encoded_values.items()
            ],
        )
    )
    stays = tie_groups.groupBy(*STAY_KEY).agg(
        F.max(
            F.struct(
                "admits",
                "line_id",
                "lines",
                any_of(ties_differ.values()).alias("differ"),
            )
        ).alias("kept"),
        F.sum("lines").alias("candidate_lines"),
        matching_labels(lines_differ).alias("differing"),
    )
    return filter_by_min_age(
        stays.filter("size(differing) > 0"), members, settings
    ).selectExpr(
        "kept.line_id",
        "candidate_lines",
        "differing",
        "kept.lines AS tied_lines",
        "kept.differ AS tie_matters",
    )


def find_duplicate_case_ids(stays: DataFrame) -> DataFrame:
    """Return each case id shared by several stays of one member, with the number of index stays that reference it."""
    keys = ["member_id", "case_id"]
    duplicate_cases = (
        stays.filter("case_id IS NOT NULL")
        .groupBy(keys)
        .agg(
            F.count("*").alias("stays"),
            *stay_counts(),
            F.min("admit_date").alias("first_admit"),
            F.max("discharge_date").alias("last_discharge"),
        )
        .filter("stays > 1")
    )
    reference_counts = (
        stays.filter(is_index_stay())
        .groupBy("member_id", F.col("readmit_case_id").alias("case_id"))
        .count()
    )
    stay_type_count = " + ".join(f"least({name}_stays, 1)" for name in STAY_TYPES)
    return duplicate_cases.join(reference_counts, keys, "left").selectExpr(
        *keys,
        "stays",
        f"{stay_type_count} AS stay_types",
        "first_admit",
        "last_discharge",
        "coalesce(count, 0) AS pointing_stays",
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return each stay that overlaps other stays of its member, with the number of overlapping stays and nights.

    A sweep line avoids pairwise comparison. It keeps running totals of admissions, discharges and
    overlapping nights per member, and each stay looks them up at its admit and discharge dates.
    """
    events = stays.filter("admit_date < discharge_date").selectExpr(
        "line_id",
        "member_id",
        "stack(2, admit_date, true, discharge_date, false) AS (day, arrives)",
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    preceding = member_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        events.groupBy("member_id", "day")
        .agg(
            F.count_if("arrives").alias("arrivals"),
            F.expr("count_if(NOT arrives) AS departures"),
        )
        .withColumns(
            {
                "arrived": F.sum("arrivals").over(member_window),
                "departed": F.sum("departures").over(member_window),
                "nights": F.datediff(F.lead("day").over(member_window), "day"),
            }
        )
        .withColumn(
            "crowded_before",
            F.sum(F.expr("IF(arrived - departed > 1, nights, 0)")).over(preceding),
        )
    )
    # A stay overlaps every stay admitted before its discharge, except itself and those discharged by its admit date.
    return (
        events.join(running_totals, ["member_id", "day"])
        .groupBy("line_id", "member_id")
        .agg(
            F.expr(
                "sum(IF(arrives, -departed, arrived - arrivals)) - 1 AS other_stays"
            ),
            F.expr(
                "sum(IF(arrives, -crowded_before, crowded_before)) AS shared_nights"
            ),
        )
        .filter("other_stays > 0")
    )
