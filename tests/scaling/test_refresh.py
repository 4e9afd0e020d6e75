"""Scaling test for incrementally refreshing a result table when few claim lines change."""

from aftercare import TableFolder
from aftercare.plans.upkeep.refresh import refresh_result
from aftercare.sources.stored import KeyedTable
from aftercare.sources.tables import with_tables
from tests.builders import make_claim, write_tables
from tests.compare import assert_rows
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_result_too_large_to_broadcast_is_not_shuffled(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "500k")
    claims = generate_claim_lines(
        spark, tmp_path, 510_000, case_id="string(NULL)", service_line="'P32'"
    )
    changes = [
        make_claim(None, 0, 1, line_id=n, change_id=n, change_type="void")
        for n in range(2_000)
    ]
    changes += [
        make_claim(
            None, 0, 1, line_id=-1, member_id=None, change_id=-1, change_type="upsert"
        )
    ]
    tables = with_tables(
        TableFolder(spark, write_tables(tmp_path / "data", claim_changes=changes)),
        claims=claims,
    )
    result = KeyedTable(spark, f"{tmp_path}/flags", ["line_id"])
    result.create(
        claims.selectExpr(
            "line_id",
            "'N' snfrm_numer_yn",
            "IF(line_id = 5000, 'Y', 'N') snfrm_denom_yn",
        )
    )
    with measured(spark) as metrics:
        refresh_result(result, tables)
    assert 0 < metrics.shuffled_rows < 250_000
    assert_rows(
        result.read().filter("line_id < 2000 OR snfrm_denom_yn = 'Y'"), [(-1, "N", "N")]
    )
    assert result.read().count() == 508_001
