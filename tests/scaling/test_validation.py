"""Claim validation when claim lines are heavily skewed toward one member ID."""

from aftercare.plans.intake.validation import split_claims
from tests.compare import assert_rows
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_only_distinct_member_ids_are_shuffled(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    claims = generate_claim_lines(
        spark, tmp_path, 50_000, member_id="string(nullif(least(line_id, 2), 0))"
    )
    members = spark.range(1, 3_000).selectExpr("string(nullif(id, 1)) AS member_id")
    with measured(spark) as metrics:
        accepted_df, quarantined_df = split_claims(
            claims, members.union(members), str(tmp_path)
        )
    assert metrics.most_rows_dealt_to_a_task < 10_000
    assert_rows(
        quarantined_df.select("line_id", "reasons"),
        [(0, ["unknown_member"]), (1, ["unknown_member"])],
    )
    assert accepted_df.count() == 49_998
