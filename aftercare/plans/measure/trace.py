"""Audit views of the measure's intermediate steps over a folder of Parquet tables.

Use these to trace a disputed flag through each filter, join and rule.
They are built from the same expressions as the measure itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.functions.claims import (
    ACUTE,
    SNF,
    is_inpatient,
    is_stay_type,
    service_group,
    length_of_stay,
    stay_type,
)
from aftercare.functions.dates import age_years, first_day_of, month_number, utc_date
from aftercare.functions.flags import yes_no
from aftercare.functions.rates import DENOMINATOR_FLAG, FLAGS
from aftercare.operators.skew import salted_join
from aftercare.plans.measure.attribution import (
    aggregate_case_flags,
    select_snf_lines,
    with_transfer_days,
)
from aftercare.plans.measure.enrollment import (
    select_medical_coverage,
    with_enrollment_window,
)
from aftercare.plans.measure.index import (
    LINK_COLUMNS,
    TARGET_FLAGS,
    count_target_groups,
    select_index_stays,
)
from aftercare.plans.measure.post_acute import count_admissions
from aftercare.plans.measure.queries import enrollment_count
from aftercare.plans.measure.rules import exclusion_conditions, is_enrolled
from aftercare.plans.measure.run import Measure
from aftercare.plans.measure.stays import (
    STAY_KEY,
    get_birth_dates,
    build_stays,
    meets_min_age,
    select_representative_lines,
    line_indicators,
    with_exclusion_flag,
)
from aftercare.sources.tables import TableFolder, Tables

_LINE_COLUMNS = ("line_id", *STAY_KEY)


def _build_index_stays(tables: Tables) -> DataFrame:
    return select_index_stays(build_stays(tables, ["transferred"]))


def _count_index_admissions(tables: Tables) -> DataFrame:
    stays = build_stays(tables, ["transferred", "adverse"])
    return count_admissions(select_index_stays(stays), stays)


def inpatient_lines(spark: SparkSession, data: str) -> DataFrame:
    """Return the inpatient claim lines."""
    return (
        TableFolder(spark, data)["claims"]
        .filter(is_inpatient())
        .select(*_LINE_COLUMNS, "service_line")
    )


def line_stay_types(spark: SparkSession, data: str) -> DataFrame:
    """Classify each inpatient line as acute, SNF or rehab care."""
    return inpatient_lines(spark, data).select(
        "line_id", "service_line", stay_type().alias("stay_type")
    )


def line_birth_dates(spark: SparkSession, data: str) -> DataFrame:
    """Return each inpatient line with the date of birth used to compute the member's age, if available."""
    birth_dates = get_birth_dates(TableFolder(spark, data)["members"])
    return salted_join(
        inpatient_lines(spark, data), birth_dates, ["member_id"], "left", ["line_id"]
    ).select(*_LINE_COLUMNS, "dob")


def line_ages(spark: SparkSession, data: str) -> DataFrame:
    """Return the member's age at discharge for each inpatient line, in fractional and whole years."""
    age = age_years("discharge_date", "dob")
    return line_birth_dates(spark, data).select(
        "line_id", age.alias("age"), F.floor(age).alias("whole_years")
    )


def lines_of_age(spark: SparkSession, data: str) -> DataFrame:
    """Return the inpatient lines whose member meets the minimum age at discharge."""
    return line_birth_dates(spark, data).filter(meets_min_age())


def line_exclusions(spark: SparkSession, data: str) -> DataFrame:
    """Flag whether each inpatient line's principal diagnosis is an exclusion code."""
    tables = TableFolder(spark, data)
    flagged_lines = with_exclusion_flag(
        tables["claims"].filter(is_inpatient()), tables["codes"]
    )
    return flagged_lines.select("line_id", "principal_dx", "ip_denom_exclusion_yn")


def line_periods(spark: SparkSession, data: str) -> DataFrame:
    """Return the service group and ``yyyy-MM`` discharge month of each line that has a discharge date."""
    period = F.concat_ws(
        "-",
        F.year("discharge_date"),
        F.lpad(F.month("discharge_date").cast("string"), 2, "0"),
    )
    discharged_lines = TableFolder(spark, data)["claims"].filter(
        "discharge_date IS NOT NULL"
    )
    return discharged_lines.select(
        "line_id", service_group().alias("service_group"), period.alias("period")
    )


def line_durations(spark: SparkSession, data: str) -> DataFrame:
    """Return each line's length of stay, days from discharge to receipt, and last day of the discharge month."""
    return TableFolder(spark, data)["claims"].select(
        "line_id",
        length_of_stay().alias("stay_days"),
        F.datediff(utc_date("received_at"), "discharge_date").alias("days_to_receipt"),
        F.last_day("discharge_date").alias("period_end"),
    )


def line_markers(spark: SparkSession, data: str) -> DataFrame:
    """Flag whether each line has a case ID, has an adverse discharge status, and was received during the stay."""
    return TableFolder(spark, data)["claims"].select(
        "line_id",
        yes_no(F.isnotnull("case_id")).alias("has_case_yn"),
        yes_no(line_indicators()["adverse"]).alias("adverse_status_yn"),
        yes_no(
            utc_date("received_at").between(
                F.col("admit_date"), F.col("discharge_date")
            )
        ).alias("interim_yn"),
    )


def one_line_per_stay(spark: SparkSession, data: str) -> DataFrame:
    """Return the representative line of each stay, before the minimum age filter."""
    return select_representative_lines(
        TableFolder(spark, data)["claims"], details=()
    ).select(*_LINE_COLUMNS, "admits", "stay_type")


def transferred_stays(spark: SparkSession, data: str) -> DataFrame:
    """Return one row per index stay, before the join to its readmission targets."""
    return _build_index_stays(TableFolder(spark, data)).select(*_LINE_COLUMNS)


def risk_windows(spark: SparkSession, data: str) -> DataFrame:
    """Return the first and last day of each index stay's risk window."""
    return _build_index_stays(TableFolder(spark, data)).select(
        "line_id", "risk_window_start", "risk_window_end"
    )


def target_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each index stay's ``readmit_case_id`` with the planned flags and counts of the stays it references."""
    stays = build_stays(TableFolder(spark, data), LINK_COLUMNS)
    groups = count_target_groups(select_index_stays(stays), stays).fillna(
        0, ["group_links", "stay_links"]
    )
    return groups.select(
        "line_id", "readmit_case_id", *TARGET_FLAGS, "group_links", "stay_links"
    )


def post_acute_starts(spark: SparkSession, data: str) -> DataFrame:
    """Return each member's distinct SNF and rehab admit dates."""
    stays = build_stays(TableFolder(spark, data))
    return (
        stays.filter(~is_stay_type(ACUTE))
        .select("member_id", "stay_type", "admit_date")
        .distinct()
    )


def snf_adverse_starts(spark: SparkSession, data: str) -> DataFrame:
    """Flag, per member and SNF admit date, whether any stay ended in death or discharge against medical advice."""
    stays = build_stays(TableFolder(spark, data), ["adverse"]).filter(is_stay_type(SNF))
    return stays.groupBy("member_id", "admit_date").agg(
        F.bool_or("adverse").alias("adverse")
    )


def snf_in_window(spark: SparkSession, data: str) -> DataFrame:
    """Count the member's SNF admit dates for each index stay, within the risk window and overall."""
    return _count_index_admissions(TableFolder(spark, data)).select(
        "line_id", "snf_in_window", "snf_ever"
    )


def rehab_in_window(spark: SparkSession, data: str) -> DataFrame:
    """Count the member's rehab admit dates for each index stay, within the risk window and overall."""
    return _count_index_admissions(TableFolder(spark, data)).select(
        "line_id", "rehab_in_window", "rehab_ever"
    )


def covered_dates(spark: SparkSession, data: str) -> DataFrame:
    """Return each member's distinct medical coverage dates."""
    return (
        select_medical_coverage(TableFolder(spark, data)["coverage"])
        .select("member_id", "elig_month")
        .distinct()
    )


def enrollment_windows(spark: SparkSession, data: str) -> DataFrame:
    """Return the first and last day of each index stay's enrollment window."""
    return with_enrollment_window(_build_index_stays(TableFolder(spark, data))).select(
        "line_id",
        first_day_of("first_month").alias("window_start"),
        F.last_day(first_day_of("last_month")).alias("window_end"),
    )


def coverage_in_window(spark: SparkSession, data: str) -> DataFrame:
    """Return the coverage dates within each index stay's enrollment window."""
    windows = with_enrollment_window(_build_index_stays(TableFolder(spark, data)))
    window_months = windows.select(
        "line_id",
        "member_id",
        F.explode(F.sequence("first_month", "last_month")).alias("month"),
    )
    coverage_dates = covered_dates(spark, data).withColumn(
        "month", month_number("elig_month")
    )
    return window_months.join(coverage_dates, ["member_id", "month"]).select(
        "line_id", "elig_month"
    )


def enrollment_marker(spark: SparkSession, data: str) -> DataFrame:
    """Flag whether each index stay passes the enrollment rule."""
    return enrollment_count(spark, data).select(
        "line_id", is_enrolled().alias("enrolled")
    )


def denominator_rule(spark: SparkSession, data: str) -> DataFrame:
    """Return the result of each exclusion rule and the denominator flag, per index stay and target group."""
    exclusion_flags = [
        condition.alias(f"fails_{reason}")
        for reason, condition in exclusion_conditions().items()
    ]
    return Measure(TableFolder(spark, data)).index_flags.select(
        "line_id", *TARGET_FLAGS, *exclusion_flags, DENOMINATOR_FLAG
    )


def numerator_rule(spark: SparkSession, data: str) -> DataFrame:
    """Return the numerator rule's inputs and both measure flags, per index stay and target group."""
    measure = Measure(TableFolder(spark, data), carry=["readmit_yn"])
    return measure.index_flags.select("line_id", "readmit_yn", *TARGET_FLAGS, *FLAGS)


def snf_cases(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct SNF cases and dates that an index stay can be linked to."""
    lines = select_snf_lines(TableFolder(spark, data)["claims"])
    return lines.select(
        "member_id", "case_id", "admit_date", "discharge_date"
    ).distinct()


def snf_transfer_links(spark: SparkSession, data: str) -> DataFrame:
    """Return each linked SNF admission with the count and lowest line ID of its matching index stays."""
    tables = TableFolder(spark, data)
    transfers = (
        with_transfer_days(_build_index_stays(tables))
        .groupBy("member_id", F.col("transfer_day").alias("admit_date"))
        .agg(
            F.count("*").alias("index_stays"),
            F.min("line_id").alias("first_index_line_id"),
        )
    )
    snf_admissions = (
        select_snf_lines(tables["claims"])
        .select("member_id", "admit_date", "case_id")
        .distinct()
    )
    return snf_admissions.join(transfers, ["member_id", "admit_date"])


def best_flags_per_case(spark: SparkSession, data: str) -> DataFrame:
    """Return each linked SNF case with the highest-ranked flags among its matching index stays."""
    tables = TableFolder(spark, data)
    return aggregate_case_flags(Measure(tables).index_flags, tables["claims"])


def claim_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Return every claim line with its flags and the case it inherits them from."""
    flagged_claims = Measure(TableFolder(spark, data)).flagged_claims
    return flagged_claims.select(
        "line_id", "member_id", "case_id", "service_line", *FLAGS
    )
