"""Test fitted models against a dense reference solver and predictions against held-out outcomes."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aftercare import Measure, TableFolder
from aftercare.plans.models import queries
from aftercare.plans.models.adjustment import (
    compute_calibration_bins,
    fit_risk_model,
    standardize_rates,
)
from aftercare.plans.models.features import RISK_FACTORS, risk_examples
from aftercare.plans.models.predictions import (
    READMISSION_PREDICTOR,
    score_readmission_risk,
)
from aftercare.plans.models.regression import (
    GroupedRegression,
    ConvergenceError,
    Regression,
)
from aftercare.plans.models.segments import cluster_members_by_utilization
from aftercare.sources.workspace import checkpoint
from tests.brute_force import fit_logistic, logistic
from tests.builders import day
from tests.compare import assert_rows, make_df, query_duckdb, run_statement

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture(scope="module", params=["messy_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(spark, data):
    return checkpoint(risk_examples(Measure(TableFolder(spark, data))))


@pytest.fixture(scope="module")
def stated_examples(data):
    return pd.DataFrame(run_statement(data, "risk_examples"))


def build_design_matrix(cases):
    return cases.assign(intercept=1)[["intercept", *RISK_FACTORS]].join(
        pd.get_dummies("dx_" + cases.dx_chapter)
    )


def fit_reference_risk_model(cases):
    design = build_design_matrix(cases).astype(float)
    return design, fit_logistic(
        design.to_numpy(),
        cases.readmitted.to_numpy(float),
        [0] + [1] * (design.shape[1] - 1),
    )


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_risk_features_match_reference_sql(data, examples):
    expected = run_statement(data, "risk_examples")
    assert_rows(
        examples.selectExpr("*", "label = 1 AS readmitted").select(
            *expected[0]._fields
        ),
        expected,
    )


def test_risk_model_matches_dense_solver(spark, data, stated_examples, tmp_path):
    design, coefs = fit_reference_risk_model(stated_examples)
    odds_ratios = queries.readmission_risk_model(spark, data, str(tmp_path))
    assert_rows(
        odds_ratios, zip(design.columns, np.exp(coefs), strict=True), tolerance=1e-8
    )
    assert spark.read.parquet(f"{tmp_path}/coefficients").count() == design.shape[1]


def test_calibration_sums_predicted_risk_per_bin(spark, data, stated_examples):
    design, coefs = fit_reference_risk_model(stated_examples)
    cases = stated_examples.assign(risk=logistic(design @ coefs))
    expected = [
        (
            bin_id / 20,
            len(rows),
            int(rows.readmitted.sum()),
            rows.risk.sum(),
            rows.readmitted.sum() / rows.risk.sum(),
        )
        for bin_id, rows in cases.groupby(np.floor(cases.risk * 20))
    ]
    assert_rows(queries.risk_model_calibration(spark, data), expected, tolerance=1e-8)


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["effects broadcast", "effects shuffled"]
)
def test_standardized_rates_match_dense_solver(
    spark, data, stated_examples, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    cases = stated_examples.dropna(subset="facility_id")
    features = build_design_matrix(cases).to_numpy(float)
    facilities = pd.get_dummies(cases.facility_id)
    design = np.hstack([features, facilities])
    labels = cases.readmitted.to_numpy(float)
    coefs = fit_logistic(
        design, labels, [0] + [1] * (features.shape[1] - 1) + [8] * facilities.shape[1]
    )
    with_effect = logistic(design @ coefs)
    without_effect = logistic(features @ coefs[: features.shape[1]])
    expected = []
    for facility, mask in facilities.items():
        risk_sums = with_effect[mask].sum(), without_effect[mask].sum()
        counts = int(mask.sum()), int(labels[mask].sum())
        expected.append(
            (facility, *counts, *risk_sums, risk_sums[0] / risk_sums[1] * labels.mean())
        )
    assert_rows(queries.risk_standardized_rates(spark, data), expected, tolerance=1e-8)


def test_facility_alerts_match_reference_model(spark, data, stated_examples):
    design, coefs = fit_reference_risk_model(stated_examples)
    dates = (
        pd.DataFrame(run_statement(data, "snf_case_flags"))
        .set_index(["member_id", "case_id"])
        .index_discharge_date
    )
    quarters = dates.map(
        lambda dt: dt.replace(month=(dt.month - 1) // 3 * 3 + 1, day=1)
    ).rename("quarter")
    cases = stated_examples.assign(risk=logistic(design @ coefs)).join(
        quarters, on=["member_id", "case_id"]
    )
    prev_evidence, expected = {}, []
    for (facility, quarter), rows in cases.groupby(["facility_id", "quarter"]):
        evidence = max(
            1.0,
            prev_evidence.get(facility, 1)
            * 2.0 ** rows.readmitted.sum()
            / (1 + rows.risk).prod(),
        )
        prev_evidence[facility] = 1 if evidence >= 20 else evidence
        counts = len(rows), int(rows.readmitted.sum())
        expected.append(
            (
                facility,
                quarter,
                *counts,
                rows.risk.sum(),
                evidence,
                bool(evidence >= 20),
            )
        )
    assert_rows(queries.facility_rate_alerts(spark, data), expected, tolerance=1e-7)


def test_regression_with_high_cardinality_category_matches_dense_solver(spark):
    rng, size = np.random.default_rng(0), 4_200
    chapters = [chr(0x4E00 + i % 2_100) for i in range(size)]
    cases = pd.DataFrame(
        {
            "age": rng.normal(size=size),
            "chapter": chapters,
            "facility": rng.integers(0, 20, size),
        }
    )
    cases["label"] = (
        rng.random(size) < logistic(cases.age + cases.facility / 20 - 1)
    ).astype(float)
    design = np.column_stack(
        [
            np.ones(size),
            cases.age,
            pd.get_dummies(cases.chapter),
            pd.get_dummies(cases.facility),
        ]
    )
    expected = fit_logistic(
        design, cases.label.to_numpy(), [0] + [1] * 2_101 + [8] * 20
    )
    model = GroupedRegression(
        spark.createDataFrame(pa.table(cases)), ["age"], "chapter", "facility", 8.0
    ).fit()
    assert model.coefficients == pytest.approx(expected[:-20], abs=1e-7)
    assert_rows(model.effects, enumerate(expected[-20:]), tolerance=1e-5)


def test_fit_raises_when_not_converged(spark, sample_data):
    train_df = make_df(
        spark,
        "age double, chapter string, label double",
        [(-1.0, "a", 0.0), (2.0, "a", 1.0)] * 20,
    )
    with pytest.raises(ConvergenceError):
        Regression(train_df, ["age"], "chapter").fit(max_steps=2)
    tables = TableFolder(spark, sample_data)
    with pytest.raises(ConvergenceError):
        cluster_members_by_utilization(
            tables["claims"], tables["members"], starts=1, max_steps=1
        )


def test_facility_encoding_has_no_collisions(spark, tmp_path):
    factors = [f"0D AS {name}" for name in RISK_FACTORS]
    cases = spark.range(70_000).selectExpr(
        *factors, "'J' AS dx_chapter", "id AS facility_id", "id % 2D AS label"
    )
    READMISSION_PREDICTOR.learn(cases, str(tmp_path))
    assert (
        READMISSION_PREDICTOR.score(cases, str(tmp_path))
        .where("score * (label - 0.5) > 0.01")
        .count()
        == 70_000
    )


def test_solver_backtracks_after_overshooting(spark):
    rows = [(0.0, "a", f"F{i % 3}", 0.0) for i in range(300)] + [
        (12.0, "a", "F0", 1.0)
    ] * 3
    rows += [(12.0, "a", "F1", 0.0)]
    train_df = make_df(
        spark, "age double, chapter string, facility string, label double", rows
    )
    model = GroupedRegression(train_df, ["age"], "chapter", "facility", 8.0).fit()
    cases = model.scored().toPandas()
    residuals = logistic(cases.score + cases.effect) - cases.label
    effect_gradients = (
        residuals.groupby(cases.facility).sum()
        + 8 * cases.groupby("facility").effect.first()
    )
    gradient = [
        residuals.sum(),
        residuals @ cases.age + model.coefficients[1],
        *effect_gradients,
    ]
    assert gradient == pytest.approx([0] * 5, abs=1e-7)


def test_single_class_input_returns_empty_results(examples):
    assert fit_risk_model(examples.where("label = 0")).isEmpty()
    assert compute_calibration_bins(examples.where("label = 0")).isEmpty()
    assert standardize_rates(examples.where("label = 1")).isEmpty()


def test_hospital_snf_factors_match_ten_reference_iterations(spark, data):
    pairs = [
        pair._asdict()
        for pair in run_statement(data, "hospital_snf_flows")
        if pair.denominator
    ]
    overall_rate = sum(pair["numerator"] for pair in pairs) / sum(
        pair["denominator"] for pair in pairs
    )
    fitted = {}
    for side, other_side in [("hospital", "snf"), ("snf", "hospital")] * 10:
        cases = Counter()
        readmitted = Counter()
        exposure = Counter()
        for pair in pairs:
            key = side, pair[f"{side}_id"]
            cases[key] += pair["denominator"]
            readmitted[key] += pair["numerator"]
            exposure[key] += (
                pair["denominator"]
                * fitted.get((other_side, pair[f"{other_side}_id"]), [1.0])[-1]
            )
        for key in cases:
            fitted[key] = [
                cases[key],
                readmitted[key],
                (5 + readmitted[key]) / (5 + overall_rate * exposure[key]),
            ]
    assert_rows(
        queries.hospital_snf_factors(spark, data),
        [(*key, *values) for key, values in fitted.items()],
    )


def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(spark, large_data):
    scored = queries.readmission_risk_scores(spark, large_data).toPandas()
    readmitted = scored.snfrm_numer_yn == "Y"
    assert readmitted.sum() >= 200
    assert area_under_curve(readmitted, scored.risk) >= 0.65
    assert scored.risk.mean() == pytest.approx(readmitted.mean(), abs=0.03)


def test_holdout_labels_do_not_leak_into_training(spark, messy_data, tmp_path):
    cutoff = day(30)
    cases = checkpoint(risk_examples(Measure(TableFolder(spark, messy_data))))
    non_label_cols = [name for name in cases.columns if name != "label"]
    flipped = cases.selectExpr(
        *non_label_cols,
        f"IF(index_discharge_date >= '{cutoff}', 1 - label, label) AS label",
    )
    scores = score_readmission_risk(cases, cutoff, f"{tmp_path}/true").collect()
    assert len(scores) == cases.where(cases.index_discharge_date >= cutoff).count() > 0
    assert all(0 <= row.risk <= 1 for row in scores)
    assert_rows(score_readmission_risk(flipped, cutoff, f"{tmp_path}/flipped"), scores)


def test_training_without_readmissions_predicts_zero_risk(examples, tmp_path):
    scores = score_readmission_risk(
        examples.where("label = 0"), day(30), f"{tmp_path}/model"
    )
    assert_rows(scores.select("risk").distinct(), [(0.0,)])


def test_planned_flag_imputation_meets_auc_and_calibration_thresholds(
    spark, sample_data
):
    labelled = queries.planned_flag_imputation(spark, sample_data).dropna().toPandas()
    planned = labelled.known_planned_yn == "Y"
    assert area_under_curve(planned, labelled.planned_probability) >= 0.75
    assert labelled.planned_probability.mean() == pytest.approx(
        planned.mean(), abs=0.03
    )


def test_planned_flag_imputation_scores_all_unlabelled_and_holdout_stays(
    spark, messy_data
):
    acute = [
        stay
        for stay in run_statement(messy_data, "inpatient_stays")
        if stay.stay_type == "IP_Acute"
    ]
    labels = {
        stay.line_id: stay.planned_yn for stay in acute if stay.planned_yn in ("Y", "N")
    }
    expected_ids = [
        stay.line_id
        for stay in acute
        if stay.line_id not in labels or stay.discharge_date >= CUTOFF
    ]
    result = queries.planned_flag_imputation(spark, messy_data)
    actual = result.selectExpr(
        "line_id", "known_planned_yn", "planned_probability BETWEEN 0 AND 1"
    )
    assert_rows(
        actual, [(line_id, labels.get(line_id), True) for line_id in expected_ids]
    )


def test_length_of_stay_model_beats_median_baseline(spark, sample_data):
    stays = [
        s
        for s in run_statement(sample_data, "inpatient_stays")
        if s.stay_type == "SNF" and s.admit_date
    ]
    lengths = {
        s: (s.discharge_date - s.admit_date).days
        for s in stays
        if s.discharge_status in ("01", "06")
    }
    lengths = {stay: days for stay, days in lengths.items() if 1 <= days <= 100}
    median = np.median(
        [days for stay, days in lengths.items() if stay.discharge_date < CUTOFF]
    )
    scored = (
        queries.snf_stay_length_model(spark, sample_data)
        .toPandas()
        .set_index("line_id")
    )
    assert scored.actual_days.to_dict() == {
        s.line_id: days for s, days in lengths.items() if s.admit_date >= CUTOFF
    }
    assert scored.predicted_days.between(1, 100).all()
    assert (scored.predicted_days - scored.actual_days).abs().mean() <= 0.9 * (
        scored.actual_days - median
    ).abs().mean()


def test_member_segments_converge_with_low_inertia(spark, sample_data):
    segmented = queries.member_care_segments(spark, sample_data)
    counts_sql = """
        SELECT member_id,
               count(*) FILTER (starts_with(service_line, 'I') AND service_line NOT IN ('I31', 'I11b', 'I11c')) AS a,
               count(*) FILTER (service_line = 'I31') AS s, count(*) FILTER (service_line IN ('I11b', 'I11c')) AS r,
               count(*) - a - s - r AS other
        FROM claims SEMI JOIN members USING (member_id) GROUP BY member_id"""
    assert_rows(segmented.drop("segment"), query_duckdb(sample_data, counts_sql))
    members = segmented.toPandas()
    points = np.log1p(members.filter(like="_lines"))
    centroids = points.groupby(members.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.98
    assert (
        distances[members.index, members.segment].sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
