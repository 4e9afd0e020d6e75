"""Maintenance jobs over a directory of Parquet tables. ``output`` defaults to a new shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.rates import FLAG_PREFIX
from aftercare.operators.reconcile import count_differences, list_differences
from aftercare.parallel import parallel_map, run_concurrently
from aftercare.plans.measure.explain import find_changed_verdicts
from aftercare.plans.measure.run import Measure, readmission_flags
from aftercare.plans.upkeep.batches import BatchedRun
from aftercare.plans.upkeep.feeds import (
    CLAIM_FEED,
    COVERAGE_FEED,
    consolidate_coverage,
    with_corrected_claims,
)
from aftercare.plans.upkeep.history import build_line_versions
from aftercare.plans.upkeep.publication import publish
from aftercare.plans.upkeep.refresh import refresh_result
from aftercare.sources.stored import KeyedTable
from aftercare.sources.tables import TableFolder, write_table
from aftercare.sources.workspace import materialize, new_scratch_path


def merge_claim_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store the claims and merge late lines, corrections and voids into them; invalid changes are quarantined."""
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "claims")
    claims = CLAIM_FEED.open_table(spark, f"{output}/claims", tables["claims"])
    CLAIM_FEED.merge(claims, tables["claim_changes"], f"{output}/invalid_claim_changes")
    return claims.read()


def merge_coverage_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store coverage with one row per member and date, and merge retroactive enrollment changes into it."""
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "coverage")
    source = tables["coverage"]
    coverage = COVERAGE_FEED.open_table(
        spark, f"{output}/coverage", consolidate_coverage(source), source
    )
    COVERAGE_FEED.merge(
        coverage, tables["coverage_changes"], f"{output}/invalid_coverage_changes"
    )
    return coverage.read()


def claim_line_versions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write every version of every claim line, with the columns that each correction changed."""
    tables = TableFolder(spark, data)
    history = build_line_versions(tables["claims"], tables["claim_changes"])
    return write_table(
        history, f"{output or new_scratch_path(spark, 'versions')}/history"
    )


def refresh_changed_members(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store the line flags, then apply both change feeds by recomputing only the affected members."""
    tables = TableFolder(spark, data)
    result = KeyedTable(
        spark, f"{output or new_scratch_path(spark, 'refresh')}/flags", ["line_id"]
    )
    result.create(readmission_flags(tables))
    refresh_result(result, tables)
    return result.read()


def resume_measure_run(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure between writing and committing a batch, then resume the run to completion."""
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "batches")
    interrupted_run = BatchedRun(tables, output)
    *completed, _uncommitted = parallel_map(
        spark, interrupted_run.write, range(3)
    ).values()
    for staged_batch in completed:
        interrupted_run.record(staged_batch)

    resumed_run = BatchedRun(tables, output)
    resumed_run.run()
    return resumed_run.result()


def publish_monthly_cases(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Publish denominator cases by month, republish after the claim corrections, and return the restatement summary."""
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "publication")
    _, corrected_cases = run_concurrently(
        spark,
        lambda: publish(materialize(Measure(tables).denominator_cases), output),
        lambda: materialize(
            Measure(with_corrected_claims(tables, "facility_id")).denominator_cases
        ),
    )
    return publish(corrected_cases, output)


def _write_baseline_and_corrected_flags(
    spark: SparkSession, data: str, output: str | None
) -> list[DataFrame]:
    tables = TableFolder(spark, data)
    output = output or new_scratch_path(spark, "reconcile")
    return run_concurrently(
        spark,
        lambda: write_table(readmission_flags(tables), f"{output}/expected"),
        lambda: write_table(
            readmission_flags(with_corrected_claims(tables)), f"{output}/actual"
        ),
    )


def reconcile_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store the line flags and reconcile each flag against a new run that includes the claim corrections."""
    return count_differences(
        *_write_baseline_and_corrected_flags(spark, data, output),
        ["line_id"],
        FLAG_PREFIX,
    )


def reconcile_columns(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """List every line and flag that the claim corrections add, remove or change."""
    return list_differences(
        *_write_baseline_and_corrected_flags(spark, data, output),
        ["line_id"],
        FLAG_PREFIX,
    )


def flag_change_causes(spark: SparkSession, data: str) -> DataFrame:
    """Explain a restated rate: list index stays whose outcome the claim corrections change, and the rules responsible."""
    tables = TableFolder(spark, data)
    return find_changed_verdicts(
        Measure(tables), Measure(with_corrected_claims(tables))
    )
