"""Scaling test for consolidating coverage data too large for the session's shuffle partition count."""

from aftercare.plans.upkeep.feeds import consolidate_coverage
from tests.compare import assert_rows
from tests.effort import measured


def test_task_count_scales_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    coverage = spark.range(1_200_000).selectExpr(
        "string(id div 40) AS member_id",
        "date_from_unix_date(int(least(id % 40, 38))) AS elig_month",
        "IF(id % 40 = 39, 'Y', 'n') AS cover_medical",
    )
    with measured(spark) as metrics:
        counts = consolidate_coverage(coverage).groupBy("cover_medical").count()
        assert_rows(counts, [("Y", 30_000), ("N", 38 * 30_000)])
    assert metrics.most_rows_dealt_to_a_task < 550_000
