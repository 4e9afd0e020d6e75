"""Approximate care volumes using fixed-size sketches, which are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import service_group, length_of_stay

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def monthly_member_sketches(claims: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of members per service group and admission month."""
    # Hash the ID first: the sketch ignores empty strings, which are valid IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("member_id"), _HLL_LG_CONFIG_K)
    return (
        claims.dropna(subset=["member_id", "admit_date"])
        .groupBy(
            service_group().alias("service_group"),
            F.trunc("admit_date", "month").alias("month"),
        )
        .agg(F.count("*").alias("claim_lines"), sketch.alias("members"))
    )


def estimate_members_served(sketches: DataFrame) -> DataFrame:
    """Count lines and estimate distinct members per month and year. Accepts a union of sketches from several loads."""
    periods = [
        F.format_string(fmt, F.year("month"), F.month("month"))
        for fmt in ("%04d-%02d", "%04d")
    ]
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("service_group", "period")
        .agg(
            F.sum("claim_lines").alias("claim_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members_estimate"),
        )
    )


def stay_length_quantiles(stays: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of stay per facility and stay type."""
    estimates = F.percentile_approx(
        length_of_stay(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stays.filter("facility_id IS NOT NULL AND admit_date <= discharge_date")
        .groupBy("facility_id", "stay_type")
        .agg(
            F.count("*").alias("stays"),
            *[estimates[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
