"""Test streaming jobs for failure recovery and table state between micro-batches."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from aftercare import TableFolder
from aftercare.sources import files
from aftercare.sources.declared import schemas_by_file
from aftercare.sources.stored import StoredTable
from aftercare.sources.tables import with_tables
from aftercare.streaming import queries
from aftercare.streaming.changes import CurrentClaims, CurrentSpans
from aftercare.streaming.deliveries import DeliveryIngestionJob
from aftercare.streaming.measure import CurrentCaseFlags
from aftercare.streaming.replay import split_into_batches, read_inbox
from aftercare.streaming.stays import CurrentStays, LateLines, WeeklyAdmissions
from aftercare.streaming.transfers import TransferMatcher
from tests.builders import make_claim, day, timestamp_at, month, write_tables
from tests.compare import assert_rows, run_statement

# Maps each reference SQL statement to (source table, job class, factory for extra constructor arguments).
JOBS = {
    "stream_claim_changes": (
        "claim_changes",
        CurrentClaims,
        lambda tables: [tables["claims"]],
    ),
    "stream_enrollment_spans": (
        "coverage_changes",
        CurrentSpans,
        lambda tables: [tables["coverage"]],
    ),
    "stream_delivery_intake": (
        "delivery_lines",
        DeliveryIngestionJob,
        lambda tables: [schemas_by_file(tables["schema_fields"])],
    ),
    "stream_inpatient_stays": ("claims", CurrentStays, lambda tables: [tables]),
    "stream_measure_flags": ("claims", CurrentCaseFlags, lambda tables: [tables]),
    "stream_snf_transfers": ("claims", TransferMatcher, lambda tables: []),
    "stream_weekly_admissions": ("claims", WeeklyAdmissions, lambda tables: []),
}


def run_micro_batch(job, batch_df):
    batch_df.write.parquet(f"{job.folder}/inbox", mode="append")
    job.start(
        job.spark.readStream.schema(batch_df.schema).parquet(f"{job.folder}/inbox")
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_failure_after_commit_preserves_exactly_once_output(
    spark, messy_data, tmp_path, monkeypatch, name
):
    tables = TableFolder(spark, messy_data)
    source, job_cls, get_args = JOBS[name]
    source_df = tables[source]
    first_batch, second_batch, third_batch = split_into_batches(
        source_df, F.hash(source_df.columns[0]), 3
    )
    commit = files.create_text

    def commit_and_fail(*args):
        commit(*args)
        raise OSError("machine lost")

    def make_job():
        return job_cls(spark, str(tmp_path), *get_args(tables))

    run_micro_batch(make_job(), first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(files, "create_text", commit_and_fail)
        run_micro_batch(make_job(), second_batch)
    run_micro_batch(make_job(), third_batch)
    assert_rows(make_job().result(), run_statement(messy_data, name))


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {"stream_delivery_intake", "stream_weekly_admissions"})
)
def test_late_row_scans_small_fraction_of_history(
    spark, sample_data, empty_data, tmp_path, monkeypatch, name
):
    tables = TableFolder(spark, sample_data)
    source, job_cls, get_args = JOBS[name]
    source_df = tables[source]
    id_col = tables[source].columns[0]
    candidate_filter = (
        "service_line = 'I31' AND case_id != ''"
        if source == "claims"
        else "change_type = 'upsert'"
    )
    is_late = (
        F.col(id_col)
        == source_df.filter(candidate_filter).dropna().agg(F.max(id_col)).first()[0]
    )
    run_micro_batch(
        job_cls(spark, str(tmp_path), *get_args(tables)), source_df.filter(~is_late)
    )

    def sum_file_sizes(paths):
        return sum(path.stat().st_size for path in paths if "births" not in path.parts)

    history_files = set(tmp_path.glob("*/data/**/*.parquet"))
    scanned_files = set()
    original_scan = StoredTable._scan

    def spy_scan(table, schema, folders):
        scanned_df = original_scan(table, schema, folders)
        scanned_files.update(
            Path(unquote(urlparse(uri).path)) for uri in scanned_df.inputFiles()
        )
        return scanned_df

    # State derived from the static tables was saved on the first run, so they can be empty on restart.
    job = job_cls(
        spark,
        str(tmp_path),
        *get_args(with_tables(TableFolder(spark, empty_data), codes=tables["codes"])),
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", spy_scan)
        run_micro_batch(job, source_df.filter(is_late))
    assert (
        0
        < sum_file_sizes(scanned_files & history_files)
        < sum_file_sizes(history_files) / 3
    )
    assert_rows(job.result(), run_statement(sample_data, name))


def test_replay_fails_on_null_or_missing_received_at(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", claims=[make_claim("A", 0, 1, received_at=None)]
    )
    with pytest.raises(ValueError, match="order is null"):
        queries.stream_snf_transfers(spark, data_dir)
    tables = TableFolder(spark, data_dir)
    for name in ("claims", "claim_changes"):
        tables[name].drop("received_at").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(AnalysisException, match="received_at"):
        queries.stream_claim_changes(spark, str(tmp_path))


@pytest.fixture
def one_transfer(spark, tmp_path):
    transfer_flags = {"snf_transfer_yn": "Y", "readmit_potential_yn": "Y"}
    lines = [
        make_claim("snf", 1, 9, line_id=10, service_line="I31"),
        make_claim(
            "index", -3, 0, line_id=20, received_at=timestamp_at(48), **transfer_flags
        ),
        make_claim(
            "late", 300, 301, line_id=30, service_line="I31", discharge_status="20"
        ),
        make_claim("index", -3, 0, line_id=40, admits=2),
        make_claim(
            "index", -3, 0, line_id=5, received_at=timestamp_at(96), **transfer_flags
        ),
    ]
    members = [{"member_id": "M1", "dob": date(1940, 1, 1)}]
    coverage = [
        {"member_id": "M1", "elig_month": month(offset), "cover_medical": "Y"}
        for offset in range(-12, 2)
    ]
    return TableFolder(
        spark,
        write_tables(
            tmp_path / "data", claims=lines, members=members, coverage=coverage
        ),
    )


def test_late_lines_insert_update_and_delete_case(spark, one_transfer, tmp_path):
    job = CurrentCaseFlags(spark, str(tmp_path), one_transfer)
    for line_ids, expected in [
        ([10, 20], [("snf", "Y")]),
        ([30], [("snf", "N")]),
        ([40], []),
    ]:
        run_micro_batch(
            job, one_transfer["claims"].filter(F.col("line_id").isin(line_ids))
        )
        assert_rows(job.result().select("case_id", "snfrm_denom_yn"), expected)


def test_transfer_is_matched_once_both_claims_arrive(spark, one_transfer, tmp_path):
    job = TransferMatcher(spark, str(tmp_path))
    for line_id, expected in [
        (10, []),
        (20, [("M1", "snf", 20, day(2))]),
        (5, [("M1", "snf", 5, day(2))]),
    ]:
        run_micro_batch(job, one_transfer["claims"].filter(F.col("line_id") == line_id))
        assert_rows(job.result(), expected)


def test_running_job_processes_each_batch_and_preserves_session_conf(
    spark, one_transfer, tmp_path
):
    claims = one_transfer["claims"]
    original_conf = spark.conf.getAll
    job = WeeklyAdmissions(spark, str(tmp_path))
    query = job.start(
        read_inbox(spark, str(tmp_path), claims.schema), every="100 milliseconds"
    )
    try:
        for batch_num in (1, 2):
            claims.write.parquet(f"{tmp_path}/draft")
            files.reveal(spark, f"{tmp_path}/draft", f"{tmp_path}/arrival-{batch_num}")
            query.processAllAvailable()
            assert_rows(job.result().agg(F.sum("timely_lines")), [(5 * batch_num,)])
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_interrupted_backfill_resumes_and_quarantines_each_late_line_once(
    spark, messy_data, tmp_path, monkeypatch
):
    original_reveal = files.reveal

    def fail_on_second_batch(session, staging_path, path):
        if path.endswith("arrival-1"):
            raise OSError("machine lost")
        original_reveal(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(files, "reveal", fail_on_second_batch)
        queries.stream_weekly_admissions(spark, messy_data, str(tmp_path))
    queries.stream_weekly_admissions(spark, messy_data, str(tmp_path))
    late_ids = [
        row.line_id for row in LateLines(spark, f"{tmp_path}/late").result().collect()
    ]
    expected = sum(
        week.late_lines
        for week in run_statement(messy_data, "stream_weekly_admissions")
    )
    assert len(late_ids) == len(set(late_ids)) == expected
    assert files.list_names(spark, f"{tmp_path}/progress/commits") == ["0", "1", "2"]
