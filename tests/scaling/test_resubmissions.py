"""Scaling test for detecting duplicate claim lines when there are too many to broadcast."""

from aftercare.plans.audits.lines import repeated_lines
from tests.compare import assert_rows
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_unique_lines_are_shuffled_once_and_not_materialized(
    spark, tmp_path, without_broadcasts
):
    claims = generate_claim_lines(
        spark, tmp_path, 20_100, member_id="string(line_id % 20000)"
    )
    with measured(spark) as metrics:
        assert_rows(
            repeated_lines(claims),
            [(20_000 + line_id, line_id, 1, 0) for line_id in range(100)],
        )
    assert 0 < metrics.shuffled_rows < 25_000 and metrics.written_rows < 2_500
