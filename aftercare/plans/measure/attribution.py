"""Propagate flags from index stays to the SNF cases that follow them, and then to claim lines.

Index stays are reduced to one row per member and discharge date before the join to SNF
admissions, which avoids a cross product of stays and cases on high-volume days. Both sides are
reshuffled for that join, so adaptive query execution can split a skewed day's partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import is_snf_line
from aftercare.functions.flags import is_yes, yes_no
from aftercare.functions.rates import DENOMINATOR_FLAG, FLAGS, NUMERATOR_FLAG
from aftercare.operators.ranking import first_per_group
from aftercare.operators.skew import salted_join
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings


def select_snf_lines(claims: DataFrame) -> DataFrame:
    """Select the SNF lines with non-null join keys, whether or not they were retained as stays."""
    return claims.filter(is_snf_line()).filter(
        "member_id IS NOT NULL AND case_id IS NOT NULL AND admit_date IS NOT NULL"
    )


def with_transfer_days(
    discharges: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Explode each discharge into one row per ``transfer_day`` on which an SNF admission counts as its transfer.

    This turns a date range join into an equi-join.
    """
    exploded = discharges.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(settings.transfer_gap_days)))
    )
    return exploded.withColumn(
        "transfer_day", F.date_add("discharge_date", "gap")
    ).drop("gap")


def aggregate_case_flags(
    index_flags: DataFrame,
    claims: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
    flags: Sequence[str] = FLAGS,
) -> DataFrame:
    """Return one row per linked SNF case, with each flag set to ``Y`` if any linked index stay has it."""
    join_keys = [*settings.member_key, "transfer_day"]
    flag_aggs = [F.bool_or(is_yes(flag)).alias(flag) for flag in flags]
    transfers = with_transfer_days(
        index_flags.groupBy(*settings.member_key, "discharge_date").agg(*flag_aggs),
        settings,
    )
    admissions = (
        select_snf_lines(claims)
        .selectExpr(*settings.member_key, "admit_date AS transfer_day", "case_id")
        .distinct()
    )
    return (
        admissions.join(transfers, join_keys)
        .groupBy(*settings.member_key, "case_id")
        .agg(*[yes_no(F.bool_or(flag)).alias(flag) for flag in flags])
    )


def attribute_cases(
    index_flags: DataFrame,
    claims: DataFrame,
    settings: MeasureSettings = STANDARD_SETTINGS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of :func:`aggregate_case_flags` with each case's facility and attributed index stay.

    Stays are ranked by their flags (``Y`` first), then by lowest id. The top stay's ``line_id``,
    ``discharge_date`` and ``carry`` columns are included with the prefix ``index_``.
    """
    member_key = settings.member_key
    join_keys = [*member_key, "transfer_day"]
    index_aliases = {
        name: f"index_{name}" for name in ("line_id", "discharge_date", *carry)
    }
    flag_order = [F.desc(DENOMINATOR_FLAG), F.desc(NUMERATOR_FLAG)]

    discharges = index_flags.select(*member_key, *FLAGS, *index_aliases)
    top_discharges = first_per_group(
        discharges, [*member_key, "discharge_date"], [*flag_order, "line_id"]
    )
    transfers = with_transfer_days(top_discharges, settings).withColumnsRenamed(
        index_aliases
    )
    lines = select_snf_lines(claims).selectExpr(
        *member_key, "admit_date AS transfer_day", "case_id", "line_id", "facility_id"
    )
    admissions = first_per_group(lines, [*join_keys, "case_id"], ["line_id"])
    cases = first_per_group(
        admissions.join(transfers, join_keys),
        [*member_key, "case_id"],
        [*flag_order, "index_line_id", "line_id"],
    )
    return cases.select(
        *member_key, "case_id", *index_aliases.values(), "facility_id", *FLAGS
    )


def flag_lines(
    claims: DataFrame, cases: DataFrame, settings: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Join :func:`aggregate_case_flags` to every claim line, regardless of service line. Flags default to ``N``."""
    join_keys = [*settings.member_key, "case_id"]
    # Most office and pharmacy lines have no case id, so they bypass the join.
    lines = claims.drop(*FLAGS)
    has_case = F.expr("member_id IS NOT NULL AND case_id IS NOT NULL")
    flagged = salted_join(
        lines.filter(has_case), cases, join_keys, "left", settings.tie_break
    )
    return flagged.unionByName(
        lines.filter(~has_case), allowMissingColumns=True
    ).fillna("N", list(FLAGS))
