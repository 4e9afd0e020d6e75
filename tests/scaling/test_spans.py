"""Incremental coverage span updates when there are too many affected members to broadcast."""

from datetime import date

from aftercare import TableFolder
from aftercare.sources.stored import MicroBatch
from aftercare.streaming.changes import CurrentSpans
from tests.builders import month, write_tables
from tests.compare import assert_rows
from tests.effort import measured


def test_micro_batch_shuffle_scales_with_affected_members(
    spark, tmp_path, without_broadcasts
):
    coverage = spark.range(600_000).selectExpr(
        "string(id div 40) AS member_id",
        f"add_months('{month(0)}', int(id % 40)) AS elig_month",
        "'Y' cover_medical",
    )
    voids = [
        {
            "change_id": n,
            "change_type": "void",
            "member_id": str(n),
            "elig_month": month(1),
        }
        for n in range(100)
    ]
    changes = TableFolder(
        spark, write_tables(tmp_path / "data", coverage_changes=voids)
    )["coverage_changes"]
    job = CurrentSpans(spark, str(tmp_path), coverage)
    with measured(spark) as metrics:
        job.absorb(changes, MicroBatch("east", 0))
    assert 0 < metrics.shuffled_rows < 100_000
    expected = [
        (date(2023, 6, 1), 40, 14_900),
        (date(2023, 6, 1), 1, 100),
        (date(2023, 8, 1), 38, 100),
    ]
    assert_rows(job.result().groupBy("span_start", "months").count(), expected)
