"""Reconciliation of two keyed results, such as a stored run and a new one.

Both sides are unioned and aggregated to one row per key, with a row count for each side. Duplicate
keys are therefore reported instead of causing join fan-out. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.flags import any_of, first_matching_label, matching_labels


def _compare_by_key(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], prefix: str
) -> tuple[DataFrame, list[str]]:
    """Return per-key row counts, values and difference ``kind`` (null if none), plus the compared column names."""
    compared_cols = [
        name
        for name in expected.columns
        if name.startswith(prefix) and name not in keys
    ]
    if not compared_cols:
        raise ValueError(
            f"The expected result has no column that starts with {prefix!r}"
        )
    missing_cols = [name for name in compared_cols if name not in actual.columns]
    if missing_cols:
        raise ValueError(f"The actual result lacks the columns {missing_cols}")
    values = F.struct(*compared_cols)
    diff_conditions = {
        "repeated": F.expr("expected_rows > 1 OR actual_rows > 1"),
        "missing": F.expr("actual_rows = 0"),
        "extra": F.expr("expected_rows = 0"),
        "changed": F.expr("_expected != _actual"),
    }
    comparison = (
        expected.select(*keys, values.alias("_expected"))
        .unionByName(
            actual.select(*keys, values.alias("_actual")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *[
                F.count(f"_{side}").alias(f"{side}_rows")
                for side in ("expected", "actual")
            ],
            *[F.max(side).alias(side) for side in ("_expected", "_actual")],
        )
    )
    return (
        comparison.withColumn("kind", first_matching_label(diff_conditions)),
        compared_cols,
    )


def _has_changed(name: str) -> Column:
    return F.col("kind").eqNullSafe("changed") & ~F.equal_null(
        F.col("_expected")[name], F.col("_actual")[name]
    )


def list_differences(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Return one row per key and prefixed column that differs, with both values cast to strings.

    ``kind`` is ``repeated`` for a key duplicated on either side (the maximum row is shown),
    ``missing`` for a key only in ``expected``, ``extra`` for a key only in ``actual``, and
    ``changed`` otherwise.
    """
    comparison, compared_cols = _compare_by_key(expected, actual, keys, prefix)
    column_diffs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_expected")[name].cast("string").alias("expected_value"),
            F.col("_actual")[name].cast("string").alias("actual_value"),
            _has_changed(name).alias("_changed"),
        )
        for name in compared_cols
    ]
    return (
        comparison.filter("kind IS NOT NULL")
        .select(*keys, F.inline(F.array(*column_diffs)), "kind")
        .filter("kind != 'changed' OR _changed")
        .drop("_changed")
    )


def count_differences(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Summarize each prefixed column: row count per side, missing and extra keys, and mismatched values.

    ``passed`` is false for every column if either side has a duplicate key.
    """
    comparison, compared_cols = _compare_by_key(expected, actual, keys, prefix)
    mismatch_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(_has_changed(name)).alias("differing_rows"),
        )
        for name in compared_cols
    ]
    totals = comparison.agg(
        F.expr("coalesce(sum(expected_rows), 0) AS expected_rows"),
        F.expr("coalesce(sum(actual_rows), 0) AS actual_rows"),
        F.expr("count_if(actual_rows = 0) AS missing_rows"),
        F.expr("count_if(expected_rows = 0) AS extra_rows"),
        F.expr("count_if(kind = 'repeated') AS repeated_keys"),
        F.array(*mismatch_counts).alias("per_column"),
    )
    return totals.select("*", F.inline("per_column")).selectExpr(
        "column_name",
        "expected_rows",
        "actual_rows",
        "missing_rows",
        "extra_rows",
        "differing_rows",
        "missing_rows + extra_rows + differing_rows + repeated_keys = 0 AS passed",
    )


def list_findings(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Return one row per key that fails reconciliation, with its row count on each side.

    ``finding`` is ``null_key``, or else a ``kind`` from :func:`list_differences`. For a changed key,
    ``differing`` lists the mismatched columns.
    """
    comparison, compared_cols = _compare_by_key(expected, actual, keys, prefix)
    finding = (
        F.when(any_of(map(F.isnull, keys)), "null_key")
        .otherwise(F.col("kind"))
        .alias("finding")
    )
    differing = matching_labels(
        {name: _has_changed(name) for name in compared_cols}
    ).alias("differing")
    return comparison.select(
        *keys, "expected_rows", "actual_rows", finding, differing
    ).filter("finding IS NOT NULL")
