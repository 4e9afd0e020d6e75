"""The readmission measure on synthetic claim histories, checked against manually derived flags.

Each scenario represents one member, and day 0 is the hospital discharge date. The expected flags
(denominator, then numerator) apply to lines with case ID ``snf``. All other lines must get ``NN``.
"""

from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.sql import functions as F

from aftercare import (
    ClaimDecorator,
    Measure,
    MeasureSettings,
    ReadmissionDecorator,
    TableFolder,
    readmission_flags,
)
from aftercare.plans.measure.decorator import DecoratorError
from aftercare.plans.measure.queries import decorate_claims
from aftercare.schemas import MEASURE_INPUTS, NON_MEASURE_COLUMNS
from aftercare.sources.tables import with_tables
from tests.builders import make_claim, day, month, write_tables
from tests.compare import assert_rows


def hospital_claim(admitted=-5, discharged=0, case_id="index", **overrides):
    flags = {
        "snf_transfer_yn": "Y",
        "readmit_potential_yn": "Y",
        "readmit_yn": "Y",
        "readmit_case_id": "back",
    }
    return make_claim(case_id, admitted, discharged, **flags | overrides)


def snf_claim(admitted=0, case_id="snf", **overrides):
    return make_claim(
        case_id, admitted, admitted + 9, **{"service_line": "I31"} | overrides
    )


def rehab_claim(admitted, **overrides):
    return make_claim(
        "rehab", admitted, admitted + 7, **{"service_line": "I11b"} | overrides
    )


def readmission_claim(admitted=12, **overrides):
    return make_claim(
        "back", admitted, admitted + 3, **{"planned_eligible_yn": "Y"} | overrides
    )


def coverage_months(*offsets):
    return [month(offset) for offset in offsets]


DEFAULT_CLAIMS = [hospital_claim(), snf_claim(), readmission_claim()]


@dataclass
class Scenario:
    expected: str
    lines: list[dict] = field(default_factory=DEFAULT_CLAIMS.copy)
    scoped: str | None = None
    births: tuple = (date(1940, 1, 1),)
    covered: list[date] = field(default_factory=lambda: coverage_months(*range(-12, 2)))


SCENARIOS = {
    "unplanned readmission": Scenario("YY"),
    "no readmission": Scenario(
        "YN", [hospital_claim(readmit_yn="N"), snf_claim(), readmission_claim()]
    ),
    "pointer leads nowhere": Scenario(
        "YN", [hospital_claim(readmit_case_id="none"), snf_claim(), readmission_claim()]
    ),
    "planned readmission": Scenario(
        "YN", [hospital_claim(), snf_claim(), readmission_claim(planned_yn="Y")]
    ),
    "untestable readmission": Scenario(
        "YN",
        [hospital_claim(), snf_claim(), readmission_claim(planned_eligible_yn="N")],
    ),
    "readmission without a planned flag": Scenario(
        "YN", [hospital_claim(), snf_claim(), readmission_claim(planned_yn=None)]
    ),
    "the index stay's own flags don't matter": Scenario(
        "YY", [hospital_claim(planned_yn="Y"), snf_claim(), readmission_claim()]
    ),
    "pointer beyond the window is trusted": Scenario(
        "YY", [hospital_claim(), snf_claim(), readmission_claim(90)]
    ),
    "later index stay without an SNF case": Scenario(
        "YY", [*DEFAULT_CLAIMS, hospital_claim(17, 31)]
    ),
    "excluded diagnosis": Scenario(
        "NN", [hospital_claim(principal_dx="C50"), snf_claim(), readmission_claim()]
    ),
    "diagnoses compare exactly": Scenario(
        "YY", [hospital_claim(principal_dx="c50"), snf_claim(), readmission_claim()]
    ),
    "no readmission potential": Scenario(
        "NN",
        [hospital_claim(readmit_potential_yn=None), snf_claim(), readmission_claim()],
    ),
    "transfer flag in lower case": Scenario(
        "NN", [hospital_claim(snf_transfer_yn="y"), snf_claim(), readmission_claim()]
    ),
    "unknown inpatient line is acute": Scenario(
        "YY", [hospital_claim(service_line="I97"), snf_claim(), readmission_claim()]
    ),
    "index stay without a case": Scenario(
        "NN", [hospital_claim(case_id=None), snf_claim(), readmission_claim()]
    ),
    "index stay without an admit date": Scenario(
        "NN", [hospital_claim(admitted=None), snf_claim(), readmission_claim()]
    ),
    "just old enough": Scenario("YY", births=(day(-23742),)),
    "a day too young": Scenario("NN", births=(day(-23741),)),
    "earliest birth date decides": Scenario(
        "YY", births=(day(-100), None, day(-30000))
    ),
    "unknown member": Scenario("NN", births=()),
    "line with fewer admits is ignored": Scenario(
        "YY", [hospital_claim(admits=0, principal_dx="C50"), *DEFAULT_CLAIMS]
    ),
    "line without admits comes last": Scenario(
        "NN",
        [hospital_claim(admits=None), make_claim("x", -5, 0, admits=-1), snf_claim()],
    ),
    "lowest line id breaks a tie": Scenario(
        "NN", [hospital_claim(principal_dx="C50"), *DEFAULT_CLAIMS]
    ),
    "transfer on the next day": Scenario(
        "YY", [hospital_claim(), snf_claim(1), readmission_claim()]
    ),
    "transfer after two days": Scenario(
        "NN", [hospital_claim(), snf_claim(2), readmission_claim()]
    ),
    "doctor's line of the SNF case": Scenario(
        "YY", [*DEFAULT_CLAIMS, make_claim("snf", 200, 200, service_line="P32")]
    ),
    "best of two index stays": Scenario(
        "YY",
        [hospital_claim(-9, -1, "other", readmit_potential_yn="N"), *DEFAULT_CLAIMS],
    ),
    "second SNF stay on day 30": Scenario(
        "NN", [*DEFAULT_CLAIMS, snf_claim(30, "other")]
    ),
    "second SNF stay on day 31": Scenario(
        "YY", [*DEFAULT_CLAIMS, snf_claim(31, "other")]
    ),
    "rehab on day 30": Scenario(
        "NN", [*DEFAULT_CLAIMS, rehab_claim(30, service_line="I11c")]
    ),
    "rehab on day 31": Scenario("YY", [*DEFAULT_CLAIMS, rehab_claim(31)]),
    "two distant rehab stays": Scenario(
        "NN", [*DEFAULT_CLAIMS, rehab_claim(-300), rehab_claim(300)], scoped="YY"
    ),
    "undated rehab is one more date": Scenario(
        "NN",
        [*DEFAULT_CLAIMS, rehab_claim(-300), rehab_claim(9, admit_date=None)],
        scoped="YY",
    ),
    "died in the SNF": Scenario(
        "NN", [hospital_claim(), snf_claim(discharge_status="20"), readmission_claim()]
    ),
    "left an SNF a year later": Scenario(
        "NN",
        [*DEFAULT_CLAIMS, snf_claim(365, "other", discharge_status="07")],
        scoped="YY",
    ),
    "pointer names two like stays": Scenario(
        "NN", [*DEFAULT_CLAIMS, readmission_claim(20)], scoped="YY"
    ),
    "two targets double the cover": Scenario(
        "YY",
        [*DEFAULT_CLAIMS, readmission_claim(20, planned_yn="Y")],
        covered=coverage_months(*range(-6, 1)),
    ),
    "one month uncovered": Scenario(
        "YY", covered=coverage_months(*range(-12, -3), *range(-2, 2))
    ),
    "two months uncovered": Scenario(
        "NN", covered=coverage_months(-13, *range(-11, 1), 2)
    ),
    "two dates in a month count twice": Scenario(
        "YY", covered=[*coverage_months(*range(-11, 1)), month(0, 1)]
    ),
    "repeated rows count once": Scenario(
        "NN", covered=coverage_months(*range(-11, 1), 0)
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [
        line | {"member_id": name}
        for name, scenario in SCENARIOS.items()
        for line in scenario.lines
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("scenarios"),
        claims=[line | {"line_id": line_id} for line_id, line in enumerate(lines)],
        members=[
            {"member_id": name, "dob": dob}
            for name, scenario in SCENARIOS.items()
            for dob in scenario.births
        ],
        coverage=[
            {"member_id": name, "elig_month": elig_month, "cover_medical": "Y"}
            for name, scenario in SCENARIOS.items()
            for elig_month in scenario.covered
        ],
        codes=[{"code": "C50"}, {"code": "C50"}, {"code": None}],
    )
    return TableFolder(spark, data_dir)


@pytest.fixture(scope="module", params=[False, True], ids=["standard", "window scoped"])
def run(request, tables):
    return (
        request.param,
        Measure(
            tables, MeasureSettings(window_scoped=request.param)
        ).flagged_claims.collect(),
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_flags(run, name):
    is_scoped, lines = run
    scenario = SCENARIOS[name]
    expected = scenario.scoped if is_scoped and scenario.scoped else scenario.expected
    member_lines = [line for line in lines if line.member_id == name]
    assert len(member_lines) == len(scenario.lines)
    for line in member_lines:
        assert line.snfrm_denom_yn + line.snfrm_numer_yn == (
            expected if line.case_id == "snf" else "NN"
        )


def test_columns_are_resolved_by_name_and_extra_inputs_are_ignored(tables):
    reordered_tables = {
        name: tables[name].select(*tables[name].columns[::-1]).repartition(5)
        for name in MEASURE_INPUTS
    }
    extra_columns = {
        name: F.lit("x")
        for name in ("stay_type", "transfer_day", "position", "snfrm_denom_yn")
    }
    modified_tables = {
        name: df.withColumns(extra_columns).drop(*NON_MEASURE_COLUMNS)
        for name, df in reordered_tables.items()
    }
    assert_rows(
        readmission_flags(modified_tables | {"unrelated": None}),
        readmission_flags(tables).collect(),
    )


def test_negative_settings_are_rejected():
    with pytest.raises(ValueError, match="transfer_gap_days"):
        MeasureSettings(transfer_gap_days=-1)


class Selection(ClaimDecorator):
    prefix = "snfrm_"

    def __init__(self, *columns):
        self.columns = columns

    def compute(self, tables):
        return tables["claims"].selectExpr(*self.columns)


def test_decorator_joins_keyed_and_prefixed_result_to_claims(tables):
    decorated_df = Selection("line_id", "-line_id AS snfrm_n").decorate(tables)
    assert_rows(
        decorated_df, [(*line, -line.line_id) for line in tables["claims"].collect()]
    )


def test_readmission_decorator_returns_valid_result(tables):
    assert ReadmissionDecorator().result(tables).columns == [
        "line_id",
        "snfrm_numer_yn",
        "snfrm_denom_yn",
    ]


def test_decorating_twice_replaces_flag_columns(tables):
    first_pass_df = ReadmissionDecorator().decorate(tables)
    second_pass_df = ReadmissionDecorator().decorate(
        with_tables(tables, claims=first_pass_df)
    )
    assert (
        first_pass_df.columns
        == second_pass_df.columns
        == [*tables["claims"].columns, "snfrm_numer_yn", "snfrm_denom_yn"]
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["line_id", "admits AS other_n"], "other_n"),
        (["admits AS snfrm_n"], "line_id"),
        (["line_id % 2 AS line_id", "admits AS snfrm_n"], "repeats"),
    ],
)
def test_decorator_rejects_wrong_prefix_and_missing_or_duplicate_keys(
    spark, messy_data, tmp_path, monkeypatch, columns, complaint
):
    monkeypatch.setattr(ReadmissionDecorator, "compute", Selection(*columns).compute)
    with pytest.raises(DecoratorError, match=complaint):
        decorate_claims(spark, messy_data, str(tmp_path))
    assert not any(tmp_path.iterdir())
