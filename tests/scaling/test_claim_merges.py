"""Scaling test for merging a change feed into a large claims table."""

from aftercare import TableFolder
from aftercare.plans.upkeep.feeds import CLAIM_FEED
from tests.builders import make_claim, write_tables
from tests.compare import assert_rows
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_merge_does_not_reshuffle_existing_claims(spark, tmp_path):
    table = CLAIM_FEED.open_table(
        spark, f"{tmp_path}/claims", generate_claim_lines(spark, tmp_path, 510_000)
    )
    operations = dict.fromkeys(range(-50, 50), "upsert") | {50: "void", 51: "hold"}
    changes = [
        make_claim("B", 0, 1, line_id=n, change_id=n, change_type=op)
        for n, op in operations.items()
    ]
    feed = TableFolder(
        spark, write_tables(tmp_path / "data", claim_changes=changes * 2)
    )["claim_changes"]
    with measured(spark) as metrics:
        CLAIM_FEED.merge(table, feed, f"{tmp_path}/invalid")
    assert 0 < metrics.shuffled_rows < 10_000
    assert_rows(table.read().groupBy("case_id").count(), [("A", 509_949), ("B", 100)])
