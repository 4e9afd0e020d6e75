"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aftercare.catalog import JOBS
from aftercare.sources.workspace import checkpoint
from aftercare.statements import statement_files
from tests.compare import assert_rows, run_statement

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]

# Jobs that evaluate their input eagerly or report on a fixed set of items.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "denominator_funnel",
    "measure_settings_sweep",
    "rate_by_receipt_cutoff",
    "measure_deliveries",
    "measure_from_csv_folder",
    "publish_monthly_cases",
    "reconcile_counts",
    "resume_measure_run",
    "readmission_chains",
    "linked_stay_groups",
    "input_profile",
    "resubmitted_lines",
    "readmission_risk_model",
    "risk_standardized_rates",
    "hospital_snf_factors",
    "readmission_risk_scores",
    "planned_flag_imputation",
    "snf_stay_length_model",
    "member_care_segments",
    "facility_rate_alerts",
    "case_completion_forecast",
    "index_stay_history",
    "stream_inpatient_stays",
    "stream_measure_flags",
    "stream_snf_transfers",
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected (job, dataset). Jobs on small tables mostly wait, so they run concurrently."""

    def run_job(name, data_dir):
        return checkpoint(JOBS[name](spark, data_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["messy_data", "sample_data"])
def test_job_matches_reference_sql(results, request, folder, name):
    expected = run_statement(request.getfixturevalue(folder), name)
    result = results[name, folder].result()
    assert expected, "the data should give the job something to find"
    assert result.columns == list(expected[0]._fields)
    assert_rows(result, expected)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
@pytest.mark.parametrize("folder", ["empty_data"])
def test_job_handles_empty_tables(results, empty_data, folder, name):
    assert_rows(
        results[name, folder].result(),
        run_statement(empty_data, name) if name in JOBS_WITH_SQL else [],
    )
