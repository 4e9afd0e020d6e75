"""Jobs with no reference SQL query: sketches, resampling and connected components of stays."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from aftercare.plans.reports.queries import bootstrap_rate_interval, member_sample_rate
from aftercare.plans.utilization import queries
from aftercare.plans.utilization.volumes import estimate_members_served
from aftercare.schemas import MEASURE_INPUTS
from tests.brute_force import find_connected_components
from tests.builders import make_claim, write_tables
from tests.compare import assert_rows, query_duckdb, run_statement


@pytest.fixture(params=["messy_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_linked_stay_groups_match_connected_components(spark, data):
    components = find_connected_components(run_statement(data, "stay_ties"))
    expected = [
        (line_id, min(component), len(component))
        for component in components
        for line_id in component
    ]
    assert_rows(queries.linked_stay_groups(spark, data), expected)


def test_monthly_and_yearly_member_estimates_are_within_tolerance(spark, data):
    stay_types = {
        line.line_id: line.stay_type for line in run_statement(data, "line_stay_types")
    }
    members_by_group = defaultdict(list)
    for line in query_duckdb(data, "SELECT line_id, member_id, admit_date FROM claims"):
        if line.member_id is not None and line.admit_date:
            for period in (f"{line.admit_date:%Y}", f"{line.admit_date:%Y-%m}"):
                members_by_group[stay_types.get(line.line_id, "Other"), period].append(
                    line.member_id
                )
    estimates = queries.approx_members_served(spark, data)
    assert_rows(
        estimates.drop("members_estimate"),
        [(*key, len(member_ids)) for key, member_ids in members_by_group.items()],
    )
    for row in estimates.collect():
        assert row.members_estimate == pytest.approx(
            len(set(members_by_group[row.service_group, row.period])), rel=0.03, abs=1
        )


def test_stored_sketches_merge_across_loads_without_double_counting(spark, tmp_path):
    for load, member_ids in {"june": "ABB", "july": "BC"}.items():
        lines = [
            make_claim(None, 0 if load == "june" else 30, 40, member_id=member_id)
            for member_id in member_ids
        ]
        queries.approx_members_served(
            spark, write_tables(tmp_path / load, claims=lines), f"{tmp_path}/{load}"
        )
    sketches = spark.read.parquet(
        f"{tmp_path}/june/sketches", f"{tmp_path}/july/sketches"
    )
    expected = [
        ("IP_Acute", "2023-06", 3, 2),
        ("IP_Acute", "2023-07", 2, 2),
        ("IP_Acute", "2023", 5, 3),
    ]
    assert_rows(estimate_members_served(sketches), expected)


def test_sample_output_contains_full_history_of_sampled_members(
    spark, sample_data, tmp_path
):
    member_sample_rate(spark, sample_data, str(tmp_path))
    for name in MEASURE_INPUTS:
        sample_filter = "" if name == "codes" else "WHERE sha256(member_id) < '2'"
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"),
            query_duckdb(sample_data, f"FROM {name} {sample_filter}"),
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    stay_lengths = defaultdict(list)
    for stay in run_statement(data, "inpatient_stays"):
        if (
            stay.facility_id is not None
            and stay.admit_date
            and stay.admit_date <= stay.discharge_date
        ):
            stay_lengths[stay.facility_id, stay.stay_type].append(
                (stay.discharge_date - stay.admit_date).days
            )
    rows = queries.approx_stay_length_quantiles(spark, data).collect()
    assert {row[:2]: row.stays for row in rows} == {
        key: len(days) for key, days in stay_lengths.items()
    }
    for row in rows:
        days = np.array(stay_lengths[row[:2]])
        for quantile, estimate in [
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ]:
            assert estimate in days
            assert (
                (days < estimate).mean() - 0.001
                <= quantile
                <= (days <= estimate).mean() + 0.001
            )


def test_bootstrap_matches_clustered_standard_error_and_is_deterministic(
    spark, sample_data
):
    case_counts = defaultdict(Counter)
    readmit_counts = defaultdict(Counter)
    for case in run_statement(sample_data, "denominator_cases"):
        case_counts[case.index_discharge_date.year][case.member_id] += 1
        readmit_counts[case.index_discharge_date.year][
            case.member_id
        ] += case.readmitted
    rows = bootstrap_rate_interval(spark, sample_data).collect()
    assert {row[:3] for row in rows} == {
        (year, case_counts[year].total(), readmit_counts[year].total())
        for year in case_counts
    }
    for year, denominator, numerator, rate, low, high in rows:
        residuals = [
            readmit_counts[year][member_id] - rate * count
            for member_id, count in case_counts[year].items()
        ]
        std_error = math.hypot(*residuals) / denominator
        assert rate == numerator / denominator
        assert (low, high) == pytest.approx(
            (rate - 1.96 * std_error, rate + 1.96 * std_error), abs=0.3 * std_error
        )
    assert_rows(bootstrap_rate_interval(spark, sample_data), rows, tolerance=0)
