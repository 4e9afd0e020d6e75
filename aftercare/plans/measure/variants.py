"""Compute several measure variants in one query plan: alternative settings, alternative rules or claim snapshots."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.dates import utc_date
from aftercare.functions.flags import is_yes
from aftercare.functions.rates import (
    DENOMINATOR_FLAG,
    FLAGS,
    NUMERATOR_FLAG,
    case_counts,
    rate,
)
from aftercare.plans.measure.attribution import aggregate_case_flags
from aftercare.plans.measure.enrollment import build_coverage_bitmaps
from aftercare.plans.measure.index import select_index_stays
from aftercare.plans.measure.rules import apply_rules
from aftercare.plans.measure.run import Measure, build_index_facts
from aftercare.plans.measure.stays import select_representative_lines, filter_by_min_age
from aftercare.settings import STANDARD_SETTINGS, MeasureSettings, min_days_for_age
from aftercare.sources.tables import Tables, with_tables

Variants = Mapping[str, Mapping[str, int]]

# Setting overrides for each variant in the sensitivity analysis.
SENSITIVITY_VARIANTS = {
    "standard": {},
    "age_18": {"min_age_days": min_days_for_age(18)},
    "window_14": {"risk_window_days": 14},
    "window_60": {"risk_window_days": 60},
    "months_11": {"min_covered_months": 11},
    "gap_3": {"transfer_gap_days": 3},
}


def _build_variant_settings(
    variants: Variants, base: MeasureSettings
) -> MeasureSettings:
    """Build settings in which each overridden threshold is a conditional expression on the ``variant`` column."""
    thresholds = {}
    for variant, overrides in variants.items():
        for name, value in overrides.items():
            fallback = thresholds.get(name, getattr(base, name))
            thresholds[name] = F.when(F.col("variant") == variant, value).otherwise(
                fallback
            )
    return replace(base, run_keys=("variant",), **thresholds)


def rates_by_variant(
    tables: Tables,
    variants: Variants = SENSITIVITY_VARIANTS,
    base: MeasureSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Compute the overall rate for each variant, defined as a set of numeric overrides to ``base``.

    Claims and coverage are aggregated only once. Only the age limit affects the set of stays, so
    variants with the same limit share their stays and only index stays are replicated per variant.
    """
    variant_settings = _build_variant_settings(variants, base)
    age_settings = replace(
        variant_settings, run_keys=("age_limit",), min_age_days=F.col("age_limit")
    )
    age_limits = sorted(
        {
            overrides.get("min_age_days", base.min_age_days)
            for overrides in variants.values()
        }
    )
    exploded_variant = F.explode(F.lit(list(variants))).alias("variant")

    claims = tables["claims"]
    lines = select_representative_lines(claims, settings=base).withColumn(
        "age_limit", F.explode(F.lit(age_limits))
    )
    stays = filter_by_min_age(lines, tables["members"], age_settings)
    variant_stays = stays.select("*", exploded_variant).filter(
        F.col("age_limit") == variant_settings.min_age_days
    )
    index_stays = select_index_stays(variant_stays, variant_settings)
    bitmaps = build_coverage_bitmaps(tables["coverage"])
    flags = apply_rules(
        build_index_facts(index_stays, stays, bitmaps, tables["codes"], age_settings),
        variant_settings,
    )
    cases = aggregate_case_flags(
        flags.filter(is_yes(DENOMINATOR_FLAG)),
        claims.select("*", exploded_variant),
        variant_settings,
    )
    counts = cases.groupBy("variant").agg(*case_counts())
    all_variants = claims.sparkSession.range(1).select(exploded_variant)
    return (
        all_variants.join(counts, "variant", "left")
        .fillna(0)
        .withColumn("rate", rate())
    )


def compare_standard_and_scoped_flags(
    tables: Tables, base: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return each SNF case with its flags under both the standard and the ``window_scoped`` rules."""
    scoped_names = {
        NUMERATOR_FLAG: "scoped_numer_yn",
        DENOMINATOR_FLAG: "scoped_denom_yn",
    }
    scoped_flags = Measure(
        tables, replace(base, window_scoped=True)
    ).index_flags.withColumnsRenamed(scoped_names)
    combined_flags = apply_rules(scoped_flags, replace(base, window_scoped=False))
    return aggregate_case_flags(
        combined_flags, tables["claims"], base, [*FLAGS, *scoped_names.values()]
    )


def quarterly_rates_by_cutoff(
    tables: Tables, base: MeasureSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Compute quarterly rates as of the end of each year in which claims were received.

    Each line is included in the snapshot for its receipt year and in every later snapshot.
    """
    claims = tables["claims"].withColumn(
        "receipt_year", F.year(utc_date("received_at"))
    )
    receipt_years = (
        claims.select("receipt_year")
        .distinct()
        .agg(F.collect_list("receipt_year"))
        .first()[0]
    )
    cutoff_year = F.explode(F.lit(sorted(receipt_years)).cast("array<int>"))
    snapshots = claims.withColumn("cutoff_year", cutoff_year).filter(
        "receipt_year <= cutoff_year"
    )
    cases = Measure(
        with_tables(tables, claims=snapshots), replace(base, run_keys=("cutoff_year",))
    ).denominator_cases
    return (
        cases.groupBy(
            "cutoff_year",
            F.trunc("index_discharge_date", "quarter").alias("discharge_quarter"),
        )
        .agg(*case_counts())
        .withColumn("rate", rate())
    )
