"""Validate a result against a golden CSV file."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from aftercare.operators.reconcile import list_findings
from aftercare.sources.csv_folder import load_csv, read_schema_file
from aftercare.sources.tables import write_table


class AcceptanceResult(NamedTuple):
    """A one-row summary with expected and actual row counts and a ``passed`` flag, plus the detailed findings."""

    verdict: DataFrame
    findings: DataFrame


def check_against_golden(
    actual_df: DataFrame,
    golden_file: str,
    schema_file: str,
    key: Sequence[str],
    prefix: str,
    output: str,
) -> AcceptanceResult:
    """Compare a stored result with a golden file, and write ``findings`` and ``verdict``.

    Column types come from the schema file. A missing schema or a malformed row fails the job before
    anything is written. The result passes only if there are no findings.
    """
    spark = actual_df.sparkSession
    expected_df = load_csv(spark, golden_file, read_schema_file(spark, schema_file))
    findings = write_table(
        list_findings(expected_df, actual_df, key, prefix), f"{output}/findings"
    )
    row_count_exprs = (
        f"{expected_df.count()}L AS expected_rows",
        f"{actual_df.count()}L AS actual_rows",
    )
    verdict = findings.selectExpr(
        *row_count_exprs, "count(*) AS findings", "count(*) = 0 AS passed"
    )
    return AcceptanceResult(write_table(verdict, f"{output}/verdict"), findings)
