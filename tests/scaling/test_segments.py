"""Member segmentation when claim lines are heavily skewed toward one member ID."""

from aftercare.plans.models.segments import cluster_members_by_utilization
from tests.compare import assert_rows
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_claim_lines_are_aggregated_before_shuffle(spark, tmp_path, without_broadcasts):
    claims = generate_claim_lines(
        spark, tmp_path, 20_000, member_id="string(least(int(sqrt(line_id)), 9))"
    )
    members = spark.range(20).selectExpr("string(1 + id % 10) AS member_id")
    expected_counts = [(str(member_id), 2 * member_id + 1) for member_id in range(1, 9)]
    with measured(spark) as metrics:
        segments_df = cluster_members_by_utilization(claims, members, starts=1)
        assert_rows(
            segments_df.select("member_id", "acute_lines"),
            [*expected_counts, ("9", 20_000 - 81)],
        )
    assert metrics.most_rows_dealt_to_a_task < 1_000
