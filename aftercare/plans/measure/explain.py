"""Explain why index stays are excluded from the denominator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import first_matching_label, is_yes, matching_labels
from aftercare.functions.rates import DENOMINATOR_FLAG, FLAGS, NUMERATOR_FLAG
from aftercare.operators.joins import null_safe_join
from aftercare.plans.measure.rules import apply_rules, exclusion_conditions
from aftercare.plans.measure.run import Measure
from aftercare.plans.measure.stays import STAY_KEY


def classify_index_stays(measure: Measure) -> DataFrame:
    """Return each index stay with its ``verdict`` and the exclusion ``reasons`` that apply to all its target groups.

    The verdict is the highest level the stay reaches: ``excluded``, ``denominator`` or ``numerator``.
    """
    reason_conditions = {
        reason: F.bool_and(condition)
        for reason, condition in exclusion_conditions(measure.settings).items()
    }
    verdict_conditions = {
        "numerator": F.bool_or(is_yes(NUMERATOR_FLAG)),
        "denominator": F.bool_or(is_yes(DENOMINATOR_FLAG)),
    }
    return measure.index_flags.groupBy("line_id", *STAY_KEY).agg(
        first_matching_label(verdict_conditions, "excluded").alias("verdict"),
        matching_labels(reason_conditions).alias("reasons"),
    )


def find_changed_verdicts(before: Measure, after: Measure) -> DataFrame:
    """Return the index stays whose verdict differs between two runs, with their new and cleared exclusion reasons.

    Stays are joined on member and dates, since a correction can change a stay's representative line.
    If a stay is not an index stay in one run, it has the verdict ``absent`` and no reasons for that run.
    """
    old = classify_index_stays(before).selectExpr(
        *STAY_KEY, "verdict AS verdict_before", "reasons AS old"
    )
    new = classify_index_stays(after).selectExpr(
        *STAY_KEY, "verdict AS verdict_after", "reasons AS new"
    )
    return (
        null_safe_join(old, new, STAY_KEY, "full")
        .fillna("absent", ["verdict_before", "verdict_after"])
        .filter("verdict_before != verdict_after")
        .selectExpr(
            *STAY_KEY,
            "verdict_before",
            "verdict_after",
            "array_except(coalesce(new, array()), coalesce(old, array())) AS new_reasons",
            "array_except(coalesce(old, array()), coalesce(new, array())) AS cleared_reasons",
        )
    )


def build_exclusion_funnel(measure: Measure) -> DataFrame:
    """For each rule, count the stays that fail it, fail only it, and remain after it and all earlier rules."""
    rule_order = F.lit(list(exclusion_conditions(measure.settings)))
    reason_counts = classify_index_stays(measure).groupBy("reasons").count()
    # A zero-count row keeps every rule in the funnel even if there are no index stays.
    placeholder = reason_counts.sparkSession.range(1).selectExpr(
        "array() AS reasons", "0 AS count"
    )
    return (
        reason_counts.union(placeholder)
        .select("*", F.posexplode(rule_order).alias("place", "reason"))
        .withColumn("rules_so_far", F.slice(rule_order, 1, F.col("place") + 1))
        .groupBy(F.expr("place + 1 AS rule_no"), "reason")
        .agg(
            F.expr("sum(IF(array_contains(reasons, reason), count, 0)) AS failing"),
            F.expr("sum(IF(reasons = array(reason), count, 0)) AS failing_only"),
            F.expr(
                "sum(IF(arrays_overlap(reasons, rules_so_far), 0, count)) AS remaining"
            ),
        )
    )


def count_exclusions_by_code(measure: Measure) -> DataFrame:
    """For each exclusion code, count the index stays it matches and those that would be flagged without it."""
    matched = measure.index_flags.filter(is_yes("ip_denom_exclusion_yn"))
    without_exclusion = apply_rules(
        matched.withColumn("ip_denom_exclusion_yn", F.lit("N")), measure.settings
    )
    counts_by_code = (
        without_exclusion.groupBy(F.col("principal_dx").alias("code"), "line_id")
        .agg(*[F.bool_or(is_yes(flag)).alias(flag) for flag in FLAGS])
        .groupBy("code")
        .agg(
            F.count("*").alias("matched_stays"),
            F.count_if(DENOMINATOR_FLAG).alias("lost_denominator"),
            F.count_if(NUMERATOR_FLAG).alias("lost_numerator"),
        )
    )
    return (
        measure.tables["codes"]
        .select("code")
        .dropna()
        .distinct()
        .join(counts_by_code, "code", "left")
        .fillna(0)
    )
