"""Deduplicate claim lines into inpatient stays.

A stay is keyed by member, admit date and discharge date. This step reduces data skew from
high-volume members: regardless of line count, each has at most one output row per pair of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import is_inpatient, stay_type
from aftercare.functions.flags import is_yes, yes_no
from aftercare.operators.ranking import first_per_group
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.tables import Tables

STAY_KEY = ("member_id", "admit_date", "discharge_date")

# Claim columns that a stay inherits from its representative line.
STAY_ATTRIBUTE_COLUMNS = (
    "case_id",
    "discharge_status",
    "snf_transfer_yn",
    "planned_eligible_yn",
    "planned_yn",
    "readmit_potential_yn",
    "readmit_yn",
    "readmit_case_id",
    "principal_dx",
)

# Stay attributes required by the measure. Columns used in only one predicate are reduced to a boolean indicator.
MEASURE_DETAIL_COLUMNS = (
    "case_id",
    "readmit_case_id",
    "planned_eligible_yn",
    "planned_yn",
    "principal_dx",
    "transferred",
    "has_potential",
    "readmitted",
    "adverse",
)


def line_indicators(settings: MeasureSettings = STANDARD_SETTINGS) -> dict[str, Column]:
    """Return non-null boolean indicators for a claim line. They sort and shuffle faster than the source strings."""
    return {
        "transferred": is_yes("snf_transfer_yn"),
        "has_potential": is_yes("readmit_potential_yn"),
        "readmitted": is_yes("readmit_yn"),
        "adverse": F.coalesce(
            F.col("discharge_status").isin(list(settings.adverse_statuses)),
            F.lit(False),
        ),
    }


def filter_stay_lines(claims: DataFrame) -> DataFrame:
    """Keep inpatient lines with a member ID and a discharge date, both of which are required to compute age."""
    return claims.filter(is_inpatient()).filter(
        "member_id IS NOT NULL AND discharge_date IS NOT NULL"
    )


def mask_unused_claim_fields(claims: DataFrame) -> DataFrame:
    """Null out fields the measure never reads. Non-inpatient lines keep only their line, member and case IDs."""
    detail_columns = claims.drop("line_id", "member_id", "case_id").columns
    return claims.withColumns(
        {name: F.when(is_inpatient(), F.col(name)) for name in detail_columns}
    )


def line_sort_order(settings: MeasureSettings = STANDARD_SETTINGS) -> list[Column]:
    """Return the sort order that ranks a stay's representative line first."""
    return [F.desc_nulls_last("admits"), *map(F.asc_nulls_last, settings.tie_break)]


def select_representative_lines(
    claims: DataFrame,
    details: Sequence[str] = MEASURE_DETAIL_COLUMNS,
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Deduplicate to one line per stay by highest ``admits``, then lowest ID. No age filter is applied."""
    key_columns = [*STAY_KEY, *settings.run_keys]
    indicators = line_indicators(settings)
    column_names = dict.fromkeys(
        [*key_columns, "line_id", "admits", *settings.tie_break, *details]
    )
    columns = [
        indicators[name].alias(name) if name in indicators else name
        for name in column_names
    ]
    lines = filter_stay_lines(claims).select(*columns, stay_type().alias("stay_type"))
    return first_per_group(lines, key_columns, line_sort_order(settings))


def get_birth_dates(members: DataFrame) -> DataFrame:
    """Return one ``dob`` per member, keeping the earliest if there are several."""
    return members.groupBy("member_id").agg(F.min("dob").alias("dob"))


def meets_min_age(
    settings: MeasureSettings = STANDARD_SETTINGS,
    as_of_date: Column | str = "discharge_date",
) -> Column:
    """Check whether the member meets the minimum age on ``as_of_date``, based on ``dob``."""
    return F.datediff(as_of_date, "dob") >= settings.min_age_days


def filter_by_min_age(
    stays: DataFrame, members: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Keep the stays of known members who meet the minimum age at discharge, and add their ``dob``."""
    return stays.join(get_birth_dates(members), "member_id").filter(
        meets_min_age(settings)
    )


def build_stays(
    tables: Tables,
    details: Sequence[str] = (),
    settings: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Build one row per stay from ``claims`` and ``members``, for members who meet the minimum age.

    The output contains the stay key, ``line_id``, ``admits``, ``stay_type``, ``dob`` and any claim
    columns and :func:`line_indicators` listed in ``details``.
    """
    return filter_by_min_age(
        select_representative_lines(tables["claims"], details, settings),
        tables["members"],
        settings,
    )


def with_exclusion_flag(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``ip_denom_exclusion_yn``, which indicates whether ``principal_dx`` is an exclusion code.

    The code set doesn't grow with claim volume, so it stays small enough for Spark to broadcast automatically.
    """
    exclusion_codes = codes.select(F.col("code").alias("excluding_code")).distinct()
    return (
        df.join(exclusion_codes, F.expr("principal_dx = excluding_code"), "left")
        .withColumn("ip_denom_exclusion_yn", yes_no(F.isnotnull("excluding_code")))
        .drop("excluding_code")
    )
