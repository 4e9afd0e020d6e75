"""Tests for the on-disk output and rerun behavior of merges, refreshes, batched runs and publishing."""

import pytest

from aftercare import BatchedRun, TableFolder
from aftercare.plans.upkeep import queries
from aftercare.plans.upkeep.publication import publish
from aftercare.plans.upkeep.refresh import get_affected_members
from aftercare.sources import files
from aftercare.sources.stored import KeyedTable
from aftercare.sources.tables import with_tables
from tests.builders import make_claim, day, month, write_tables
from tests.compare import assert_rows, make_df, query_duckdb, run_statement


def test_claim_merge_and_quarantine_are_idempotent(spark, messy_data, tmp_path):
    queries.merge_claim_changes(spark, messy_data, str(tmp_path))
    merged_df = queries.merge_claim_changes(spark, messy_data, str(tmp_path))
    assert_rows(merged_df, run_statement(messy_data, "merge_claim_changes"))
    is_invalid = (
        "line_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'void')"
    )
    quarantine = KeyedTable(spark, f"{tmp_path}/invalid_claim_changes", ["change_id"])
    assert_rows(
        quarantine.read(),
        query_duckdb(
            messy_data, f"SELECT DISTINCT * FROM claim_changes WHERE {is_invalid}"
        ),
    )


def test_invalid_coverage_changes_are_quarantined(spark, tmp_path):
    changes = [(1, "upsert", "M1", month(0)), (2, "Void", "M1", month(0))]
    changes += [(3, "void", None, month(0)), (4, "void", "M1", None)]
    columns = ["change_id", "change_type", "member_id", "elig_month"]
    duplicated_changes = [dict(zip(columns, row, strict=True)) for row in changes * 2]
    data_dir = write_tables(tmp_path / "data", coverage_changes=duplicated_changes)
    assert_rows(
        queries.merge_coverage_changes(spark, data_dir, str(tmp_path)),
        [("M1", month(0), "N")],
    )
    quarantine = KeyedTable(
        spark, f"{tmp_path}/invalid_coverage_changes", ["change_id"]
    )
    assert_rows(quarantine.read().select(columns), changes[1:])


def test_reassigned_claim_line_affects_old_and_new_members(spark, tmp_path):
    member_ids = ["giver", "voided", "held", "untouched"]
    data_dir = write_tables(
        tmp_path,
        claims=[
            make_claim("A", 0, 1, line_id=i, member_id=member_id)
            for i, member_id in enumerate(member_ids)
        ],
        claim_changes=[
            {
                "change_id": 1,
                "change_type": "upsert",
                "line_id": 0,
                "member_id": "taker",
            },
            {"change_id": 2, "change_type": "void", "line_id": 1},
            {"change_id": 3, "change_type": "hold", "line_id": 2, "member_id": "held"},
        ],
        coverage_changes=[
            {
                "change_id": 1,
                "change_type": "void",
                "member_id": "lapsed",
                "elig_month": month(0),
            },
            {"change_id": 2, "change_type": "void", "member_id": "undated"},
        ],
    )
    assert_rows(
        get_affected_members(TableFolder(spark, data_dir)),
        [("giver",), ("taker",), ("voided",), ("lapsed",)],
    )


def test_second_refresh_writes_no_rows(spark, messy_data, tmp_path):
    queries.refresh_changed_members(spark, messy_data, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    refreshed_df = queries.refresh_changed_members(spark, messy_data, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == initial_files
    assert_rows(refreshed_df, run_statement(messy_data, "refresh_changed_members"))


def test_resumed_run_outputs_each_line_exactly_once(spark, messy_data):
    result_df = queries.resume_measure_run(spark, messy_data)
    assert_rows(
        result_df.drop("batch_no"), run_statement(messy_data, "snf_readmission")
    )
    claims_df = TableFolder(spark, messy_data)["claims"]
    member_batches = set(
        result_df.join(claims_df, "line_id").select("member_id", "batch_no").collect()
    )
    assert len(member_batches) == len({row.member_id for row in member_batches})
    assert {row.batch_no for row in member_batches} == {0, 1, 2, 3}


def test_resumed_run_skips_recorded_batches_and_overwrites_the_rest(
    spark, messy_data, empty_data, tmp_path
):
    tables = TableFolder(spark, messy_data)
    interrupted_run = BatchedRun(tables, str(tmp_path), batch_count=2)
    interrupted_run.record(interrupted_run.write(0))
    interrupted_run.write(1)
    with pytest.raises(RuntimeError, match=r"\[1\]"):
        interrupted_run.result()
    with pytest.raises(ValueError, match="2 batches"):
        BatchedRun(tables, str(tmp_path), batch_count=3)

    tables_with_empty_claims = with_tables(
        tables, claims=TableFolder(spark, empty_data)["claims"]
    )
    resumed_run = BatchedRun(tables_with_empty_claims, str(tmp_path), batch_count=2)
    assert resumed_run.run() == [1]
    assert resumed_run.run() == []
    assert_rows(
        resumed_run.result().drop("batch_no"),
        run_statement(messy_data, "snf_readmission"),
    )


def cases(spark, *rows):
    return make_df(
        spark,
        "member_id string, case_id string, index_discharge_date date, facility_id string",
        rows,
    )


def test_publish_rewrites_only_changed_partitions_as_plain_parquet(
    spark, empty_data, tmp_path
):
    unchanged = ("M1", "A", day(0), None)
    updated = ("M2", "A", day(30), None)
    moved = ("M3", "A", day(60), "F1")
    restated_rows = [unchanged, ("M2", "A", day(30), "F2"), ("M3", "A", day(90), "F1")]
    publish(cases(spark, unchanged, updated, moved), str(tmp_path))
    initial_files = set(tmp_path.glob("cases/*/*.parquet"))
    assert_rows(
        publish(cases(spark, *restated_rows), str(tmp_path)),
        [
            (month(0, 1), 1, 1, 0, 0, 0, False),
            (month(1, 1), 1, 1, 0, 0, 1, True),
            (month(2, 1), 1, 0, 0, 1, 0, True),
            (month(3, 1), 0, 1, 1, 0, 0, True),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cases").drop("discharge_month"), restated_rows
    )
    all_files_query = f"SELECT * EXCLUDE discharge_month FROM '{tmp_path}/cases/**/*.parquet' ORDER BY 1"
    assert query_duckdb(empty_data, all_files_query) == restated_rows
    assert {path.name for path in tmp_path.glob("cases/*")} == {
        f"discharge_month={month(n, 1)}" for n in (0, 1, 3)
    }
    assert [path.parent.name for path in initial_files if path.exists()] == [
        f"discharge_month={month(0, 1)}"
    ]


def test_publish_retry_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    restated_rows = [("M1", "A", day(0), "F2")]
    original_reveal = files.reveal

    def move_and_fail(*args):
        original_reveal(*args)
        raise OSError("machine lost")

    publish(cases(spark, ("M1", "A", day(0), "F1")), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(files, "reveal", move_and_fail)
        publish(cases(spark, *restated_rows), str(tmp_path))
    publish(cases(spark, *restated_rows), str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cases").drop("discharge_month"), restated_rows
    )
