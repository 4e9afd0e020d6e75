"""Reports and audits on small synthetic datasets, checked against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aftercare import TableFolder
from aftercare.catalog import JOBS
from aftercare.functions.dates import month_number
from aftercare.plans.intake.repairs import build_repair_log, repair_table
from aftercare.plans.models.alerts import compute_quarterly_alerts
from aftercare.plans.reports.completion import estimate_completed_counts
from aftercare.plans.reports.facilities import (
    estimate_facility_reliability,
    score_facilities,
)
from aftercare.plans.reports.panels import assign_members, panel_rates
from aftercare.plans.reports.trends import monthly_rates
from aftercare.schemas import MEASURE_INPUTS
from tests.builders import make_claim, day, timestamp_at, month, write_tables
from tests.compare import assert_rows, make_df

SNF_TRANSFER_FLAGS = {"snf_transfer_yn": "Y", "readmit_potential_yn": "Y"}


def cases(spark, schema, *groups):
    """Build a DataFrame of denominator cases from ``(*values, case_count, readmit_count)`` tuples."""
    rows = [
        (*values, "YN"[n >= readmit_count], "Y")
        for *values, case_count, readmit_count in groups
        for n in range(case_count)
    ]
    return make_df(
        spark, f"{schema}, snfrm_numer_yn string, snfrm_denom_yn string", rows
    )


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes claim lines, numbered from 1, with age-eligible, continuously covered members."""

    def write_inputs(*lines, **tables):
        member_ids = {line["member_id"] for line in lines}
        months = [month(offset) for offset in range(-12, 2)]
        return write_tables(
            tmp_path / "data",
            claims=[
                line | {"line_id": line_id} for line_id, line in enumerate(lines, 1)
            ],
            members=[
                {"member_id": member_id, "dob": date(1940, 1, 1)}
                for member_id in member_ids
            ],
            coverage=[
                {"member_id": member_id, "elig_month": elig_month, "cover_medical": "Y"}
                for member_id in member_ids
                for elig_month in months
            ],
            **tables,
        )

    return write_inputs


def test_facility_wilson_interval_standing_and_rank(spark):
    cases_df = cases(
        spark,
        "facility_id string",
        ("A", 25, 0),
        ("B", 100, 20),
        ("C", 24, 24),
        (None, 71, 0),
    )
    scores = score_facilities(cases_df).select(
        "facility_id", "rate_low", "rate_high", "standing", "rate_rank"
    )
    expected = [("A", 0.0, 0.13320, "better", 1), ("B", 0.13337, 0.28883, "average", 2)]
    assert_rows(scores, [*expected, ("C", 0.86202, 1.0, "worse", None)], tolerance=1e-4)


def test_facility_reliability(spark):
    # The between-facility mean square is 1.8 and the within-facility one is 3.2 / 18, so reliability is 1 - 8 / 81.
    cases_df = cases(
        spark, "facility_id string", ("A", 10, 2), ("B", 10, 8), (None, 5, 5)
    )
    assert_rows(
        estimate_facility_reliability(cases_df),
        [("A", 10, 2, 0.2, 73 / 81), ("B", 10, 8, 0.8, 73 / 81)],
    )


def test_trailing_rate_uses_twelve_month_window(spark):
    cases_df = cases(
        spark,
        "index_discharge_date date",
        (month(0, 30), 4, 1),
        (month(11), 1, 1),
        (month(12, 1), 3, 0),
    )
    expected = [
        (month(0, 1), 4, 1, 0.25, 4, 1, 0.25),
        (month(11, 1), 1, 1, 1.0, 5, 2, 0.4),
    ]
    assert_rows(
        monthly_rates(cases_df), [*expected, (month(12, 1), 3, 0, 0.0, 4, 1, 0.25)]
    )


def test_time_to_readmission_curve(spark, folder):
    data_dir = folder(
        make_claim("back on day 2", -3, 0, **SNF_TRANSFER_FLAGS),
        make_claim("same day", 0, 1),
        make_claim("again", 2, 3, received_at=timestamp_at(4 * 24 + 23)),
        make_claim("followed for 1 day", -3, 3, member_id="M2", **SNF_TRANSFER_FLAGS),
        make_claim("followed for 4 days", -3, 0, member_id="M3", **SNF_TRANSFER_FLAGS),
        make_claim("after the end", 5, 6, member_id="M3"),
        make_claim("not followed", 1, 4, member_id="M4", **SNF_TRANSFER_FLAGS),
    )
    expected = [
        (1, 3, 0, 1, 1.0),
        (2, 2, 1, 0, 0.5),
        (3, 1, 0, 0, 0.5),
        (4, 1, 0, 1, 0.5),
    ]
    assert_rows(JOBS["time_to_readmission_curve"](spark, data_dir), expected)


def test_overlapping_stays_count_distinct_nights(spark, folder):
    data_dir = folder(
        make_claim("A", 0, 10),
        make_claim("B", 2, 5),
        make_claim("C", 4, 7),
        make_claim("next", 10, 12),
        make_claim("no night", 3, 3),
    )
    assert_rows(
        JOBS["overlapping_stays"](spark, data_dir),
        [(1, "M1", 2, 5), (2, "M1", 2, 3), (3, "M1", 2, 3)],
    )


def test_census_excludes_discharge_day_and_stops_at_data_cutoff(spark, folder):
    snf_fields = {"service_line": "I31", "received_at": timestamp_at(5 * 24)}
    data_dir = folder(
        make_claim("A", 0, 2, **snf_fields),
        make_claim("B", 1, 3, **snf_fields),
        make_claim("open", 4, 900, **snf_fields),
        make_claim("acute", 0, 9),
    )
    expected = [(0, 1, 1), (1, 2, 1), (2, 1, 0), (4, 1, 1), (5, 1, 0)]
    assert_rows(
        JOBS["daily_snf_census"](spark, data_dir),
        [("F1", day(offset), *counts) for offset, *counts in expected],
    )


def test_episodes_merge_stays_at_most_one_day_apart(spark, folder):
    rehab = make_claim("B", 2, 3, service_line="I11b")
    snf = make_claim("C", 11, 20, service_line="I31")
    data_dir = folder(
        make_claim("A", 0, 10),
        rehab,
        snf,
        make_claim("D", 22, 22),
        make_claim("reversed", 21, 19),
    )
    expected = [
        ("M1", day(0), day(20), 1, 1, 1, 1),
        ("M1", day(22), day(22), 1, 0, 0, 4),
    ]
    assert_rows(JOBS["care_episodes"](spark, data_dir), expected)


def test_flag_change_causes(spark, folder):
    snf = make_claim("snf", 1, 9, service_line="I31")
    changes = [
        snf
        | {
            "change_id": 1,
            "change_type": "upsert",
            "line_id": 2,
            "discharge_status": "20",
        },
        snf
        | {"change_id": 2, "change_type": "upsert", "line_id": 9, "member_id": "M2"},
        {"change_id": 3, "change_type": "void", "line_id": 4},
    ]
    m1_claim, m2_claim, m3_claim = (
        make_claim("index", -3, 0, member_id=member_id, **SNF_TRANSFER_FLAGS)
        for member_id in ("M1", "M2", "M3")
    )
    assert_rows(
        JOBS["flag_change_causes"](
            spark, folder(m1_claim, snf, m2_claim, m3_claim, claim_changes=changes)
        ),
        [
            (
                "M1",
                day(-3),
                day(0),
                "denominator",
                "excluded",
                ["adverse_discharge"],
                [],
            ),
            ("M2", day(-3), day(0), "excluded", "denominator", [], ["no_snf_stay"]),
            ("M3", day(-3), day(0), "excluded", "absent", [], ["no_snf_stay"]),
        ],
    )


def test_dangling_readmit_case_id_matches_no_stay(spark, folder):
    index_claims = [
        make_claim("A", offset, offset, readmit_case_id=target_id, **SNF_TRANSFER_FLAGS)
        for offset, target_id in [(0, "back"), (40, "gone")]
    ]
    data_dir = folder(
        *index_claims,
        make_claim("back", 5, 6),
        make_claim("back", 8, 9),
        make_claim("back", 11, 12, planned_yn="Y"),
    )
    expected = [
        (1, "back", "N", "N", 2, 3),
        (1, "back", "N", "Y", 1, 3),
        (2, "gone", None, None, 0, 0),
    ]
    assert_rows(JOBS["target_groups"](spark, data_dir), expected)


def test_index_stay_history_includes_only_claims_known_at_discharge(spark, folder):
    # The lookback window starts on the first day of the same month one year earlier, which is day -374.
    data_dir = folder(
        make_claim("index", -3, 0, **SNF_TRANSFER_FLAGS),
        make_claim("undated", None, 0, **SNF_TRANSFER_FLAGS),
        make_claim(None, -375, -375, principal_dx="X1"),
        make_claim(None, -374, -374, principal_dx="b2", service_line="O1"),
        make_claim(None, -374, -374, principal_dx="", service_line="O2"),
        make_claim(None, -9, -9, principal_dx="b2", service_line="R1"),
        make_claim(
            None,
            -5,
            -5,
            principal_dx="C3",
            service_line="O1",
            received_at=timestamp_at(23),
        ),
        make_claim(
            None,
            -4,
            -4,
            principal_dx="X2",
            service_line="P1",
            received_at=timestamp_at(24),
        ),
    )
    expected = [(1, 4, 0, 2, 0, 1, 2, ["C", "b"], 2), (2, 0, 0, 0, 0, 0, 0, [], None)]
    assert_rows(JOBS["index_stay_history"](spark, data_dir), expected)


def test_alert_evidence_accumulates_and_resets(spark):
    # At a risk of 0.25, each readmission multiplies the evidence (a likelihood ratio) by 1.6 and any other case by 0.8.
    quarters = [(0, 3, 0), (3, 4, 4), (12, 3, 3), (15, 2, 1)]
    schema = "facility_id string, index_discharge_date date, risk double"
    cases_df = cases(
        spark,
        schema,
        *[("A", month(offset), 0.25, *counts) for offset, *counts in quarters],
    )
    assert_rows(
        compute_quarterly_alerts(cases_df).drop("facility_id"),
        [
            (date(2023, 4, 1), 3, 0, 0.75, 1.0, False),
            (date(2023, 7, 1), 4, 4, 1.0, 6.5536, False),
            (date(2024, 4, 1), 3, 3, 0.75, 26.8435456, True),
            (date(2024, 7, 1), 2, 1, 0.5, 1.28, False),
        ],
    )


def test_members_are_assigned_to_provider_with_most_visit_days(spark, folder):
    visits = [
        ("most", "B", 1),
        ("most", "B", 2),
        *[("most", "A", 3)] * 3,
        ("last", "A", 1),
        ("last", "B", 2),
    ]
    visits += [("lowest", "A", 1), ("lowest", "B", 1)]
    lines = [
        make_claim(
            None,
            offset,
            offset,
            member_id=member_id,
            facility_id=facility_id,
            service_line="O1",
        )
        for member_id, facility_id, offset in visits
    ]
    assignments = assign_members(TableFolder(spark, folder(*lines))["claims"])
    groups = ("most", day(9), 2, 1), ("most", day(365), 1, 0)
    cases_df = cases(spark, "member_id string, index_discharge_date date", *groups)
    expected = [
        (2023, "A", 1, 0, 0, None),
        (2023, "B", 2, 2, 1, 0.5),
        (2024, None, 0, 1, 0, 0.0),
    ]
    assert_rows(panel_rates(assignments, cases_df), expected)


def test_recent_months_are_completed_with_historical_development_factors(spark):
    # Denominators grew from 4 to 6 at lag 1 and from 3 to 4 at lag 2; numerators only from 1 to 2 at lag 2.
    lags = [(-2, 0, 1), (-2, 0, 2), (-2, 1, None), (-2, 2, None)]
    lags += [(-1, 0, None), (-1, 0, None), (-1, 1, None), (0, 0, 0), (1, 0, 0)]
    lags_df = make_df(spark, "month int, denominator_lag int, numerator_lag int", lags)
    as_of_date = F.lit(day(0))
    assert_rows(
        estimate_completed_counts(
            lags_df.withColumn("month", F.col("month") + month_number(as_of_date)),
            as_of_date,
        ),
        [
            (month(-2, 1), 2, 4, 2, 4.0, 2.0, 0.5),
            (month(-1, 1), 1, 3, 0, 4.0, 0.0, 0.0),
            (month(0, 1), 0, 1, 1, 2.0, 2.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("column", "spellings"),
    [
        (
            "principal_dx",
            {
                ". j18.9 .": "J189",
                " see note. ": " see note. ",
                "é1": "é1",
                "a1\n": "a1\n",
                " . ": None,
            },
        ),
        ("service_line", {" i11B": "I11b", "ÉÉ": "ÉÉ", "": None, None: None}),
        ("discharge_status", {" 7": "07", "x": "x", "7\n": "7\n", "20": "20"}),
        ("member_id", {" mß1\t": "Mß1\t"}),
        ("case_id", {" a.b ": "a.b"}),
    ],
)
def test_repair_table_normalizes_values(spark, column, spellings):
    df = make_df(spark, f"place int, {column} string", enumerate(spellings))
    assert_rows(repair_table(df), enumerate(spellings.values()))


def test_repair_preserves_schema_and_row_count_and_is_idempotent(
    spark, messy_data, tmp_path
):
    JOBS["standardize_inputs"](spark, messy_data, str(tmp_path))
    before = TableFolder(spark, messy_data)
    after = TableFolder(spark, str(tmp_path))
    for name in MEASURE_INPUTS:
        assert (after[name].dtypes, after[name].count()) == (
            before[name].dtypes,
            before[name].count(),
        )
    assert build_repair_log(after).isEmpty()
