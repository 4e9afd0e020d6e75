"""Test query plans for scan pruning, reuse of intermediate results and skew handling."""

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from aftercare import Measure, TableFolder
from aftercare.catalog import JOBS
from aftercare.plans.audits import lines as line_audits
from aftercare.plans.upkeep.feeds import with_corrected_claims
from aftercare.sources.tables import with_tables
from tests.builders import make_claim, timestamp_at, month, write_tables
from tests.compare import assert_rows, run_statement

# Jobs that read the stays in more than one place.
STAY_SHARING_JOBS = [
    "snf_readmission",
    "index_stays",
    "enrollment_continuity",
    "code_set_impact",
    "measure_settings_sweep",
    "readmission_details",
    "member_year_summary",
    "discharge_transitions",
    "readmissions_from_dates",
    "time_to_readmission_curve",
    "readmit_pointer_audit",
    "transfer_flag_audit",
    "reused_case_ids",
    "overlapping_stays",
]
SALTING_JOBS = [
    "measure_deliveries",
    "validate_claims",
    "refresh_changed_members",
    "uncovered_claims",
]


@pytest.fixture
def plan_of(spark, sample_data, configure, without_broadcasts, capsys):
    configure("spark.sql.adaptive.enabled", "false")

    def explain(name: str, mode: str = "simple") -> str:
        JOBS[name](spark, sample_data).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_transfer(spark, tmp_path):
    lines = [
        make_claim(
            "index", -3, 0, line_id=-1, snf_transfer_yn="Y", readmit_potential_yn="Y"
        ),
        make_claim("snf", 0, 9, line_id=-2, service_line="I31"),
    ]
    members = [{"member_id": "M1", "dob": date(1940, 1, 1)}]
    coverage = [
        {"member_id": "M1", "elig_month": month(offset), "cover_medical": "Y"}
        for offset in range(-12, 2)
    ]
    return TableFolder(
        spark, write_tables(tmp_path, claims=lines, members=members, coverage=coverage)
    )


def with_many_snf_lines(tables, case_id_expr):
    snf_df = (
        tables["claims"]
        .filter("case_id = 'snf'")
        .withColumn("line_id", F.expr("explode(sequence(1L, 200000L))"))
    )
    return with_tables(
        tables,
        claims=tables["claims"].union(
            snf_df.withColumn("case_id", F.expr(case_id_expr))
        ),
    )


@pytest.mark.parametrize("name", STAY_SHARING_JOBS)
def test_plan_deduplicates_claims_once_without_cross_joins_broadcasts_or_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert len(re.findall(r"WindowGroupLimit .*admits.* Partial", plan)) == 1
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)


def test_measure_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("snf_readmission", "formatted")
    assert "StringStartsWith(service_line,I)" in plan
    assert "EqualTo(service_line,I31)" in plan
    assert "EqualNullSafe(cover_medical,Y)" in plan
    assert not re.search("facility_id|received_at", plan)


@pytest.mark.parametrize("name", SALTING_JOBS)
def test_results_do_not_depend_on_broadcasts(
    spark, messy_data, without_broadcasts, name
):
    assert_rows(JOBS[name](spark, messy_data), run_statement(messy_data, name))


def test_skewed_case_lines_are_spread_across_partitions(
    one_transfer, configure, without_broadcasts
):
    configure("spark.sql.adaptive.enabled", "false")
    flagged = Measure(with_many_snf_lines(one_transfer, "'snf'")).flagged_claims
    partition_counts = (
        flagged.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(snfrm_denom_yn = 'Y')"))
        .collect()
    )
    assert sum(line_count for _, line_count in partition_counts) == 200_001
    assert max(line_count for _, line_count in partition_counts) < 70_000


def test_reused_case_id_pairs_are_spread_across_partitions(spark, tmp_path):
    lines = [
        make_claim("A", -n, 0, line_id=n, snf_transfer_yn="Y", readmit_case_id="A")
        for n in range(600)
    ]
    data_dir = write_tables(
        tmp_path, claims=lines, members=[{"member_id": "M1", "dob": date(1940, 1, 1)}]
    )
    pairs = JOBS["index_stays"](spark, data_dir)
    partition_counts = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 600 * 600 and max(partition_counts) < 120_000


def test_raw_line_text_is_not_shuffled(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    exchanges = re.findall(
        r"\) Exchange\nInput .*", plan_of("scan_csv_strict", "formatted")
    )
    assert exchanges and not any("line_text" in exchange for exchange in exchanges)


def test_corrected_claims_are_materialized(spark, messy_data, capsys):
    with_corrected_claims(TableFolder(spark, messy_data))["claims"].explain()
    assert not re.search("Join|Exchange|Union", capsys.readouterr().out)


def test_only_duplicate_lines_are_sorted_by_content(spark, sample_data, monkeypatch):
    input_counts = []
    original_number_rows = line_audits.number_rows

    def spy_number_rows(df, *args):
        input_counts.append(df.count())
        return original_number_rows(df, *args)

    monkeypatch.setattr(line_audits, "number_rows", spy_number_rows)
    duplicates = JOBS["resubmitted_lines"](spark, sample_data).collect()
    assert input_counts == [
        len(duplicates) + len({row.original_line_id for row in duplicates})
    ]


def test_skewed_duplicate_and_version_groups_are_numbered_correctly(spark, tmp_path):
    lines = [
        make_claim(None, 0, 1, line_id=i, received_at=timestamp_at(-i % 50))
        for i in range(12_000)
    ]
    changes = [
        make_claim(
            "A", 0, i % 3, change_id=i, change_type="upsert" if i % 7 else "void"
        )
        for i in range(12_000)
    ]
    data_dir = write_tables(tmp_path, claims=lines, claim_changes=changes)
    for name in ("resubmitted_lines", "claim_line_versions"):
        assert_rows(JOBS[name](spark, data_dir), run_statement(data_dir, name))


def test_aqe_splits_join_skewed_on_one_date(
    one_transfer, configure, without_broadcasts, capsys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    count_df = (
        Measure(with_many_snf_lines(one_transfer, "string(line_id)"))
        .denominator_cases.groupBy()
        .count()
    )
    assert_rows(count_df, [(200_001,)])
    count_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_every_job_accepts_session_and_data_dir_and_has_docstring():
    for job in JOBS.values():
        inspect.signature(job).bind("session", "folder")
        assert job.__doc__
