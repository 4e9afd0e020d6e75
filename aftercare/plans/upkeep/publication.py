"""Publish denominator cases partitioned by month, rewriting only the partitions that change."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.sources import files
from aftercare.sources.workspace import materialize

MONTH_COLUMN = "discharge_month"

_MONTHLY_CASE_KEY = [MONTH_COLUMN, "member_id", "case_id"]


def summarize_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count total, added, removed and changed cases for each month in either publication."""
    content = F.struct(
        *[name for name in after.columns if name not in _MONTHLY_CASE_KEY]
    )
    old = before.select(*_MONTHLY_CASE_KEY, content.alias("old"))
    new = after.select(*_MONTHLY_CASE_KEY, content.alias("new"))
    return (
        old.join(new, _MONTHLY_CASE_KEY, "full")
        .groupBy(MONTH_COLUMN)
        .agg(
            F.expr("count(old) AS cases_before"),
            F.expr("count(new) AS cases_after"),
            F.expr("count_if(old IS NULL) AS added"),
            F.expr("count_if(new IS NULL) AS removed"),
            F.expr("count_if(old != new) AS changed"),
        )
        .withColumn("rewritten", F.expr("added + removed + changed > 0"))
    )


def publish(cases: DataFrame, output: str) -> DataFrame:
    """Publish ``cases`` and return the report from :func:`summarize_restatement`.

    ``<output>/cases`` is plain Parquet that any tool can read, with one ``discharge_month=<date>``
    partition per month that has cases. Replaced partitions are archived in ``<output>/superseded``;
    the others are left untouched. Partitions are swapped one at a time once all are staged. If the job
    is interrupted, publishing again completes it. ``cases`` is read twice, so it should be materialized.
    """
    spark = cases.sparkSession
    current_path = f"{output}/cases"
    after = cases.withColumn(MONTH_COLUMN, F.trunc("index_discharge_date", "month"))
    before = (
        spark.read.schema(after.schema).parquet(current_path)
        if files.list_names(spark, current_path)
        else after.limit(0)
    )
    report = materialize(summarize_restatement(before, after))
    changed_months = [
        row[0]
        for row in report.filter("rewritten")
        .select(F.col(MONTH_COLUMN).cast("string"))
        .collect()
    ]
    if changed_months:
        version_id = uuid.uuid4().hex
        restated = after.filter(F.col(MONTH_COLUMN).cast("string").isin(changed_months))
        restated.hint("rebalance", MONTH_COLUMN).write.parquet(
            f"{output}/drafts/{version_id}", partitionBy=MONTH_COLUMN
        )
        _swap_partitions(
            spark,
            output,
            version_id,
            [f"{MONTH_COLUMN}={month}" for month in changed_months],
        )
    return report


def _swap_partitions(
    spark: SparkSession, output: str, version_id: str, partitions: Iterable[str]
) -> None:
    current_path = f"{output}/cases"
    staging_path = f"{output}/drafts/{version_id}"
    archive_path = f"{output}/superseded/{version_id}"
    existing_partitions = {
        path: files.list_names(spark, path) for path in (current_path, staging_path)
    }
    for partition in partitions:
        for source, target in [
            (current_path, archive_path),
            (staging_path, current_path),
        ]:
            if partition in existing_partitions[source]:
                files.reveal(spark, f"{source}/{partition}", f"{target}/{partition}")
