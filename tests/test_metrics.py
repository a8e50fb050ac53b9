"""Tests for score metrics against hand-computed values and single-node references."""

import numpy as np
import pandas as pd
import pytest

from pitscore.operators import calibration, estimates, metrics, top
from pitscore.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    features_sql,
    profiling,
)
from tests.support import (
    reference_average_precision,
    run_sql,
    session_settings,
    sorted_rows,
)


@pytest.fixture(scope="module")
def ten_cases(spark):
    labels = [1, 0, 1, 1, 0, 1, 0, 1, 1, 0]
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    cases = pd.DataFrame(dict(m="m", id=range(10), label=labels, score=scores))
    return spark.createDataFrame(cases)


@pytest.fixture(scope="module")
def awkward_cases() -> pd.DataFrame:
    """Return per-model scores that stress binning, sampling and normal approximations."""
    rng = np.random.default_rng(3)
    size = 30_000
    probs = rng.random(size)
    base_labels = rng.random(size) < probs
    near_separable_labels = probs > 0.5
    near_separable_labels[np.argsort(probs)[int(0.6 * size)]] = False
    models = {
        "smooth": (base_labels, probs),
        "crowded": (base_labels, 0.5 + probs * 1e-9),
        "narrow": (base_labels, 0.5 + probs * 0.005),
        "tiny": (base_labels, probs**200),
        "tied": (base_labels, np.where(rng.random(size) < 0.4, 0.5, probs.round(1))),
        "constant": (base_labels, np.full(size, 0.5)),
        "rare": (rng.random(size) < probs**150, probs),
        "backwards": (base_labels, 1 - probs),
        "one_slip": (near_separable_labels, probs),
        "small": (base_labels[:260], probs[:260]),
        "no_positives": (np.zeros(50), probs[:50]),
        "single": (np.ones(1), probs[:1]),
    }
    return pd.concat(
        pd.DataFrame(dict(model_name=name, label=labels.astype("int32"), score=scores))
        for name, (labels, scores) in models.items()
    )


def load_scored_cases(source_dir) -> pd.DataFrame:
    return run_sql(source_dir, evaluation_sql.CASES_SQL).to_pandas()


def test_average_precision_is_stepwise_and_groups_tied_scores(ten_cases):
    result = metrics.compute_score_metrics(ten_cases, ["m"]).first()
    assert result.average_precision == pytest.approx(0.729166667)
    assert result.accuracy == 0.5


def test_precision_at_k_matches_expected_values(ten_cases):
    report = top.top_precision(
        ten_cases, ["m"], "id", [5, 15, 20, 35, 70, 100]
    ).collect()
    expected = {5: None, 15: 1, 20: 1 / 2, 35: 2 / 3, 70: 4 / 7, 100: 6 / 10}
    assert {row.k_percent: row.top_precision for row in report} == expected


def test_top_k_size_is_floored_in_double_precision(spark):
    cases_df = spark.range(90).selectExpr(
        "'m' AS m", "id", "1 AS label", "0.5D AS score"
    )
    assert top.select_top_fraction(cases_df, ["m"], "id", 0.7).count() == 62
    assert top.top_precision(cases_df, ["m"], "id", [70]).first().top_cases == 62


def assert_estimates_are_close(rows, cases):
    assert len(rows) == cases.model_name.nunique()
    for row in rows:
        model_cases = cases[cases.model_name == row.model_name]
        assert (row.cases, row.positives) == (len(model_cases), model_cases.label.sum())
        exact_ap = reference_average_precision(model_cases.label, model_cases.score)
        assert row.estimate == pytest.approx(
            exact_ap, abs=0.005 if exact_ap else 0
        ), row
        assert 0 <= row.estimate <= 1


def test_binned_average_precision(spark, awkward_cases):
    ap_df = estimates.binned_average_precision(
        spark.createDataFrame(awkward_cases), "model_name"
    )
    assert_estimates_are_close(ap_df.collect(), awkward_cases)


def test_only_concentrated_scores_fall_back_to_exact_curve(
    spark, awkward_cases, monkeypatch
):
    fallback_models = set()

    def spy_score_curve(df, groups):
        fallback_models.update(
            row.model_name for row in df.select(*groups).distinct().collect()
        )
        return metrics.score_curve(df, groups)

    monkeypatch.setattr(estimates, "score_curve", spy_score_curve)
    for estimator in (
        estimates.binned_average_precision,
        estimates.approval_thresholds,
    ):
        estimator(spark.createDataFrame(awkward_cases), "model_name")
    assert fallback_models == {"crowded", "narrow", "tiny"}


def test_approx_average_precision(spark, cluster_like, hostile_exports):
    rows = evaluation.approx_average_precision(spark, hostile_exports).collect()
    assert_estimates_are_close(rows, load_scored_cases(hostile_exports))


def assert_thresholds_are_close(thresholds, cases):
    assert len(thresholds) == 17 * cases.model_name.nunique()
    for model_name, group in cases.groupby("model_name"):
        model_thresholds = thresholds[thresholds.model_name == model_name].sort_values(
            "k_percent"
        )
        assert model_thresholds.threshold.is_monotonic_decreasing
        assert model_thresholds.threshold.isin(group.score).all()
        for row in model_thresholds.itertuples():
            k = row.k_percent / 100
            approved = group[group.score >= row.threshold]
            assert (group.score > row.threshold).sum() <= (k + 0.001) * len(group) + 1
            assert len(approved) >= (k - 0.001) * len(group) - 1
            assert (row.cases, row.approved) == (len(group), len(approved))
            assert row.approved_precision == pytest.approx(approved.label.mean())


def test_approval_thresholds(spark, awkward_cases):
    thresholds = estimates.approval_thresholds(
        spark.createDataFrame(awkward_cases), "model_name"
    )
    assert_thresholds_are_close(thresholds.toPandas(), awkward_cases)


def test_approx_approval_thresholds(spark, cluster_like, hostile_exports):
    thresholds = evaluation.approx_approval_thresholds(
        spark, hostile_exports
    ).toPandas()
    assert_thresholds_are_close(thresholds, load_scored_cases(hostile_exports))


def assert_intervals_match_resampled_cases(rows, cases):
    rng = np.random.default_rng(5)
    assert len(rows) == cases.model_name.nunique()
    for row in rows:
        model_cases = cases[cases.model_name == row.model_name]
        labels, scores = model_cases.label.to_numpy(), model_cases.score.to_numpy()
        assert row.cases == len(model_cases)
        assert row.average_precision == pytest.approx(
            reference_average_precision(labels, scores)
        )
        assert 0 <= row.ap_low <= row.ap_high <= 1
        if min(labels.sum(), (1 - labels).sum()) >= 100:
            resamples = (
                rng.integers(len(model_cases), size=len(model_cases))
                for _ in range(600)
            )
            ap_values = [
                reference_average_precision(labels[idx], scores[idx])
                for idx in resamples
            ]
            low, high = np.quantile(ap_values, [0.025, 0.975])
            expected_interval = pytest.approx((low, high), abs=(high - low) / 4)
            assert (row.ap_low, row.ap_high) == expected_interval, row


def test_bootstrap_average_precision(spark, awkward_cases):
    cases_df = spark.createDataFrame(awkward_cases)
    intervals_df = estimates.bootstrap_average_precision(cases_df, "model_name")
    assert_intervals_match_resampled_cases(intervals_df.collect(), awkward_cases)
    repartitioned_df = estimates.bootstrap_average_precision(
        cases_df.repartition(3), "model_name"
    )
    assert sorted_rows(repartitioned_df) == sorted_rows(intervals_df)


@pytest.mark.parametrize("exports", ["sample_exports", "planted_exports"])
def test_average_precision_interval(spark, request, exports):
    source_dir = request.getfixturevalue(exports)
    rows = evaluation.average_precision_interval(spark, source_dir).collect()
    assert_intervals_match_resampled_cases(rows, load_scored_cases(source_dir))


def assert_isotonic_fit_is_optimal(fitted, cases):
    """Assert a non-decreasing fit whose cumulative residuals are >= 0, and 0 at each increase."""
    score_counts = (
        cases.groupby(["model_name", "score"]).label.agg(["size", "sum"]).reset_index()
    )
    merged = score_counts.merge(
        fitted, on=["model_name", "score"], validate="one_to_one"
    )
    assert len(merged) == len(score_counts) == len(fitted)
    assert (merged["size"] == merged.cases).all()
    for _, group in merged.sort_values("score").groupby("model_name"):
        increments = np.diff(group.calibrated, append=2)
        cumulative_residuals = (group["sum"] - group.cases * group.calibrated).cumsum()
        assert (increments >= 0).all()
        assert (cumulative_residuals > -1e-6).all()
        assert (cumulative_residuals[increments > 0].abs() < 1e-6).all()


def test_isotonic_fit_with_multilevel_pooling(spark, cluster_like, awkward_cases):
    num_partitions = str(2 * calibration.POOLING_FAN_IN)
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        fitted_df = calibration.fit_isotonic(
            spark.createDataFrame(awkward_cases), ["model_name"]
        )
        assert_isotonic_fit_is_optimal(fitted_df.toPandas(), awkward_cases)


def test_monotone_score_calibration(spark, hostile_exports):
    fitted = evaluation.monotone_score_calibration(spark, hostile_exports).toPandas()
    assert_isotonic_fit_is_optimal(fitted, load_scored_cases(hostile_exports))


@pytest.mark.parametrize("exports", ["sample_exports", "hostile_exports"])
def test_approx_feature_quantiles(spark, request, exports):
    source_dir = request.getfixturevalue(exports)
    matrix = run_sql(source_dir, features_sql.FEATURE_MATRIX_SQL).to_pandas()
    rows = profiling.approx_feature_quantiles(spark, source_dir).collect()
    assert len({(row.feature, row.pct) for row in rows}) == len(rows) == 112
    for feature, pct, estimate in rows:
        values = matrix[feature]
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * len(values) + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * len(values) - 1


@pytest.mark.parametrize("exports", ["sample_exports", "hostile_exports"])
def test_approx_history_coverage(spark, request, exports):
    source_dir = request.getfixturevalue(exports)
    estimated = sorted_rows(audits.approx_history_coverage(spark, source_dir))
    exact = sorted_rows(run_sql(source_dir, audits_sql.EXACT_MONTHLY_COVERAGE_SQL))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    expected_counts = pytest.approx([row[3] for row in exact], rel=0.05, abs=2)
    assert [row[3] for row in estimated] == expected_counts


@pytest.mark.parametrize(
    "job",
    [
        audits.approx_history_coverage,
        profiling.approx_feature_quantiles,
        evaluation.approx_approval_thresholds,
        evaluation.approx_average_precision,
        evaluation.average_precision_interval,
        evaluation.monotone_score_calibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_exports, job):
    assert job(spark, empty_exports).collect() == []
