"""Case lists for clinical review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import is_yes
from aftercare.functions.rates import NUMERATOR_FLAG, rate
from aftercare.operators.ranking import first_per_group, top_n_per_group
from aftercare.plans.measure.attribution import attribute_cases
from aftercare.plans.measure.rules import is_unplanned
from aftercare.plans.measure.run import Measure
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings
from aftercare.sources.tables import Tables
from aftercare.sources.workspace import checkpoint

READMISSION_JOIN_KEY = ["member_id", "readmit_case_id"]


def get_first_readmissions(stays: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the earliest unplanned stay for each readmission join key, as the struct ``target``."""
    target = F.struct("line_id", "admit_date", *extra_cols).alias("target")
    unplanned = stays.filter(is_unplanned("planned_eligible_yn", "planned_yn"))
    candidates = unplanned.select(
        "member_id", F.col("case_id").alias("readmit_case_id"), target
    )
    return first_per_group(
        candidates,
        READMISSION_JOIN_KEY,
        [F.asc_nulls_last("target.admit_date"), "target.line_id"],
    )


def get_readmitted_cases(
    tables: Tables, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each numerator case with its readmission: the earliest unplanned stay that its index stay references."""
    measure = Measure(tables, settings, carry=["facility_id"])
    first_readmissions = get_first_readmissions(
        measure.stays, "principal_dx", "facility_id"
    )
    flags = measure.index_flags.filter(is_yes(NUMERATOR_FLAG)).join(
        first_readmissions, READMISSION_JOIN_KEY
    )
    cases = attribute_cases(
        flags, tables["claims"], settings, carry=["facility_id", "target"]
    )
    return cases.selectExpr(
        "member_id",
        "case_id",
        "facility_id",
        "index_line_id",
        "index_target.line_id AS readmit_line_id",
        "index_target.admit_date AS readmit_date",
        "index_target.principal_dx AS readmit_dx",
        "datediff(index_target.admit_date, index_discharge_date) AS days_to_readmission",
        "index_target.facility_id = index_facility_id AS same_hospital",
    )


def top_diagnoses(readmitted_cases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each facility's top diagnoses in :func:`get_readmitted_cases`, with their share of its total."""
    key = ["facility_id", "readmit_dx"]
    counts = checkpoint(
        readmitted_cases.dropna(subset=key)
        .groupBy(key)
        .agg(F.count("*").alias("readmissions"))
    )
    totals = counts.groupBy("facility_id").agg(F.sum("readmissions").alias("total"))
    return (
        top_n_per_group(
            counts,
            ["facility_id"],
            [F.desc("readmissions"), "readmit_dx"],
            top_n,
            "place",
        )
        .join(totals, "facility_id")
        .select(
            "facility_id",
            "place",
            "readmit_dx",
            "readmissions",
            rate("readmissions", "total").alias("share"),
        )
    )


def stratified_sample(denominator_cases: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Sample up to ``per_stratum`` cases per facility and outcome, each weighted by the number of cases it represents.

    Cases are selected by a hash of their key, so the sample is reproducible.
    """
    strata_cols = ["facility_id", NUMERATOR_FLAG]
    cases = checkpoint(
        denominator_cases.filter("facility_id IS NOT NULL").select(
            "member_id", "case_id", *strata_cols
        )
    )
    hashed_cases = cases.withColumn(
        "lot", F.sha2(F.concat_ws("|", "member_id", "case_id"), 256)
    )
    weights = cases.groupBy(strata_cols).agg(
        rate(F.count("*"), F.least(F.count("*"), F.lit(per_stratum))).alias("weight")
    )
    sampled_cases = top_n_per_group(
        hashed_cases, strata_cols, ["lot", "member_id"], per_stratum, "draw_no"
    )
    return sampled_cases.join(weights, strata_cols).select(
        *cases.columns, "draw_no", "weight"
    )
