"""Tests for model training, persistence and inspection."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from pitscore.errors import SourceError
from pitscore.lending.features import FEATURES
from pitscore.model import inspection
from pitscore.model.dataset import load_dataset
from pitscore.model.trees import ModelStore, RepaymentModel, TreeSettings
from pitscore.plans import diagnostics, evaluation_sql, features_sql, training
from pitscore.plans.features import every_advance_features
from pitscore.plans.shared_sql import COHORT_CTE
from pitscore.sources.exports import Exports
from tests.made_up import write_exports
from tests.support import (
    reference_average_precision,
    run_sql,
    session_settings,
    sorted_rows,
)

SMALL_MODEL_SETTINGS = TreeSettings(n_estimators=3)
# Minimum margin by which a model's average precision must exceed the base repayment rate.
MARGIN = 0.03


@pytest.fixture(scope="module")
def dataset(spark, planted_exports):
    return load_dataset(Exports(spark, planted_exports))


@pytest.fixture(scope="module")
def model(dataset):
    return RepaymentModel.fit(dataset.train, dataset.features)


@pytest.fixture(scope="module")
def holdout(model, dataset) -> pd.DataFrame:
    return model.score(dataset.holdout).orderBy("user_id").toPandas()


def test_holdout_scores_beat_base_rate_and_are_deterministic(
    spark, planted_exports, holdout
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        scores = (
            training.holdout_scores(spark, planted_exports)
            .orderBy("user_id")
            .toPandas()
        )
    assert scores.equals(holdout[["user_id", "label", "score", "prediction"]])
    holdout_df = training.stratified_holdout(spark, planted_exports).where(
        "split = 'holdout'"
    )
    assert list(scores.user_id) == sorted(row.user_id for row in holdout_df.collect())
    assert scores.score.between(0, 1).all()
    assert (scores.prediction == (scores.score > 0.5)).all()
    assert (
        reference_average_precision(scores.label, scores.score)
        > scores.label.mean() + MARGIN
    )


def test_model_beats_base_rate_on_sample_exports(spark, sample_exports):
    scores = training.holdout_scores(spark, sample_exports).toPandas()
    assert (
        reference_average_precision(scores.label, scores.score)
        > scores.label.mean() + MARGIN
    )


def test_fit_handles_edge_case_rows_and_overflowing_ratios(
    spark, hostile_exports, tmp_path
):
    decision_time = datetime(2024, 1, 10)
    overflow_dir = write_exports(
        tmp_path,
        advances=[(n, n, "", decision_time) for n in range(60)],
        loan_labels=[(n, n % 2 == 0) for n in range(60)],
        balances=[
            (n, n, datetime(2024, 1, 1), (-1) ** n * 1e308, 0) for n in range(60)
        ],
    )
    for source_dir in (hostile_exports, overflow_dir):
        scores = training.holdout_scores(
            spark, source_dir, SMALL_MODEL_SETTINGS
        ).toPandas()
        assert len(scores) and scores.score.between(0, 1).all()


def test_empty_cohort_raises(spark, empty_exports):
    with pytest.raises(SourceError, match="outcome to learn from"):
        training.holdout_scores(spark, empty_exports)


def test_rejects_unsupported_hyperparameters():
    assert TreeSettings.from_record({"max_depth": 4, "num_leaves": None}).max_depth == 4
    with pytest.raises(ValueError, match="num_leaves, reg_alpha"):
        TreeSettings.from_record({"num_leaves": 31, "reg_alpha": 0.1})


def test_feature_importance_counts_every_split(spark, planted_exports, model):
    rows = (
        training.feature_importance(spark, planted_exports)
        .orderBy("importance_rank")
        .collect()
    )
    splits = (model.trees.totalNumNodes - model.trees.getNumTrees) // 2
    assert (
        {row.total_splits for row in rows}
        == {sum(row.split_count for row in rows)}
        == {splits}
    )
    assert [row.importance_rank for row in rows] == list(range(1, 17))
    assert rows == sorted(
        rows, key=lambda row: (-row.split_count, FEATURES.index(row.feature))
    )


def test_constant_feature_has_zero_importance(spark, dataset):
    df = dataset.rows.withColumn("flat", lit(1.0))
    features = ["flat", "last_current_balance"]
    fitted_model = RepaymentModel.fit(df, features, SMALL_MODEL_SETTINGS)
    assert (
        fitted_model.importances(spark).where("feature = 'flat'").first().split_count
        == 0
    )
    scores = dict(
        inspection.permuted_average_precision(fitted_model, df, "user_id").collect()
    )
    assert scores["flat"] == scores[None] > scores["last_current_balance"]


def test_cross_validation(spark, planted_exports, dataset):
    report = (
        training.cross_validation(spark, planted_exports).orderBy("fold").toPandas()
    )
    labels_by_fold = dataset.train.toPandas().groupby("fold").label
    assert list(report.test_users) == list(labels_by_fold.size())
    assert list(report.train_users) == list(
        labels_by_fold.size().sum() - labels_by_fold.size()
    )
    assert list(report.repaid_share) == pytest.approx(list(labels_by_fold.mean()))
    assert list(report.mean_score) == pytest.approx([report.fold_score.mean()] * 5)
    assert report.mean_score[0] > report.repaid_share.mean() + MARGIN

    fold_model = RepaymentModel.fit(dataset.rows.where("fold != 2"), FEATURES)
    oof = fold_model.score(dataset.rows.where("fold = 2")).toPandas()
    assert report.fold_score[2] == pytest.approx(
        reference_average_precision(oof.label, oof.score)
    )


def test_scores_unlabelled_advances_with_fitted_model(
    spark, planted_exports, model, tmp_path
):
    scores_df = training.score_unlabelled_advances(
        spark, planted_exports, str(tmp_path)
    )
    labels_df = Exports(spark, planted_exports).labels
    unlabelled_df = every_advance_features(spark, planted_exports).join(
        labels_df, "advance_id", "left_anti"
    )
    assert sorted_rows(scores_df) == sorted_rows(
        model.score(unlabelled_df).select(*scores_df.columns)
    )
    assert scores_df.select("score").distinct().count() > 1

    model_store = ModelStore(spark, str(tmp_path))
    version = model_store.latest()
    rerun_df = training.score_unlabelled_advances(spark, planted_exports, str(tmp_path))
    assert sorted_rows(rerun_df) == sorted_rows(scores_df)
    assert model_store.latest() == version
    assert tuple(model_store.load(version).features) == FEATURES


def test_boosting_curve_matches_model_with_fewer_trees(spark, planted_exports, dataset):
    curve = (
        diagnostics.boosting_curve(spark, planted_exports).orderBy("trees").toPandas()
    )
    assert list(curve.trees) == list(range(1, TreeSettings().n_estimators + 1))
    assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
    assert list(curve.index[curve.is_best]) == [curve.validation_score.idxmax()]

    small_model = RepaymentModel.fit(
        dataset.rows.where("fold > 0"), FEATURES, SMALL_MODEL_SETTINGS
    )
    scored = small_model.score(dataset.train).toPandas()
    loss = -np.log(np.where(scored.label, scored.score, 1 - scored.score))
    is_validation = scored.fold == 0
    score = reference_average_precision(
        scored.label[is_validation], scored.score[is_validation]
    )
    assert list(
        curve.loc[2, ["train_loss", "validation_loss", "validation_score"]]
    ) == (
        pytest.approx([loss[~is_validation].mean(), loss[is_validation].mean(), score])
    )


def test_permutation_importance(spark, planted_exports, holdout):
    report = diagnostics.permutation_importance(spark, planted_exports).toPandas()
    baseline_ap = reference_average_precision(holdout.label, holdout.score)
    assert sorted(report.feature) == sorted(FEATURES)
    assert list(report.base_score) == pytest.approx([baseline_ap] * 16)
    assert (report.score_drop == report.base_score - report.shuffled_score).all()
    assert report.score_drop.max() > 0
    informative_features = ("last_available_balance", "last_current_balance")
    assert report.feature[report.score_drop.idxmax()] in informative_features


def test_partial_dependence_matches_brute_force_scoring(
    spark, planted_exports, dataset, model
):
    report = diagnostics.partial_dependence(spark, planted_exports).toPandas()
    scored = model.score(dataset.rows).toPandas()
    assert len(report) == 16 * 9 and set(report.users) == {len(scored)}
    assert list(report.base_score) == pytest.approx([scored.score.mean()] * len(report))
    for row in report.itertuples():
        rank = math.ceil(row.percentile * len(scored) / 100)
        assert row.feature_value == sorted(scored[row.feature])[rank - 1]
    for row in report.loc[
        [report.mean_score.idxmin(), report.mean_score.idxmax()]
    ].itertuples():
        rescored_df = model.score(
            dataset.rows.withColumn(row.feature, lit(row.feature_value))
        )
        assert (
            row.base_score
            != row.mean_score
            == pytest.approx(rescored_df.toPandas().score.mean())
        )
    is_unused = report.feature.isin(
        [name for name, n in zip(FEATURES, model.split_counts()) if not n]
    )
    assert (report.mean_score == report.base_score)[is_unused].all()


def test_feature_contributions_sum_to_log_odds_minus_bias(model, dataset, holdout):
    contributions_df = inspection.compute_feature_contributions(
        model, dataset.holdout, "user_id"
    )
    totals = contributions_df.orderBy("user_id").toPandas().effects.map(sum)
    bias = np.log(holdout.score / (1 - holdout.score)) - totals
    assert np.ptp(bias) < 1e-9 < np.ptp(totals)


def test_decline_reasons_identify_informative_feature(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 7 AS noise", "id % 2 AS cause", "cause AS label"
    )
    fitted_model = RepaymentModel.fit(df, ["noise", "cause"], SMALL_MODEL_SETTINGS)
    reasons_df = inspection.get_decline_reasons(fitted_model, df, "id", 1)
    strong = reasons_df.where("log_odds_effect < -0.1").collect()
    assert reasons_df.count() == 400
    assert {(row.id % 2, row.feature, row.feature_value) for row in strong} == {
        (0, "cause", 0)
    }
    assert len(strong) == 200


def test_every_holdout_user_has_ranked_reasons(spark, planted_exports, holdout):
    reasons = diagnostics.score_explanations(spark, planted_exports).toPandas()
    assert set(reasons.user_id) == set(holdout.user_id)
    assert (reasons.log_odds_effect.dropna() < 0).all()
    for _, group in reasons.sort_values("reason_rank").groupby("user_id"):
        assert (
            list(group.reason_rank) == list(range(1, len(group) + 1))
            and len(group) <= 4
        )
        assert group.log_odds_effect.dropna().is_monotonic_increasing


def test_history_ablation(spark, planted_exports, holdout):
    report = (
        diagnostics.history_ablation(spark, planted_exports)
        .toPandas()
        .set_index("variant")
    )
    expected_counts = {
        "all": 16,
        "no_applications": 13,
        "no_balances": 12,
        "no_transactions": 7,
    }
    assert report.feature_count.to_dict() == expected_counts
    assert set(report.holdout_users) == {len(holdout)}
    baseline_ap = reference_average_precision(holdout.label, holdout.score)
    assert list(report.score_drop + report.holdout_score) == pytest.approx(
        [baseline_ap] * 4
    )
    assert report.holdout_score.nunique() == 4
    assert report.score_drop.idxmax() == "no_balances"


def test_challenger_is_compared_to_each_model_on_shared_advances(
    spark, planted_exports, holdout
):
    logged = run_sql(planted_exports, evaluation_sql.CASES_SQL).to_pandas()
    shared = logged.merge(
        holdout[["advance_id", "score"]], on="advance_id", suffixes=("", "_new")
    )
    report = sorted(diagnostics.challenger_comparison(spark, planted_exports).collect())
    assert [row.model_name for row in report] == sorted(set(shared.model_name))
    for row, (_, group) in zip(report, shared.groupby("model_name")):
        old_ap, new_ap = (
            reference_average_precision(group.label, group[c])
            for c in ("score", "score_new")
        )
        assert row[1:] == pytest.approx(
            (len(group), group.label.mean(), old_ap, new_ap, new_ap - old_ap)
        )


@pytest.mark.parametrize(
    "exports", ["sample_exports", "hostile_exports", "empty_exports"]
)
def test_backtest_trains_only_on_labels_known_before_test_period(
    spark, request, exports
):
    source_dir = request.getfixturevalue(exports)
    labels_subquery = "(SELECT DISTINCT * FROM loan_labels)"
    query = f"WITH {COHORT_CTE} FROM cohort JOIN {labels_subquery} USING (advance_id)"
    users = run_sql(source_dir, query).to_pandas()
    expected = []
    for start, test_set in users.groupby(
        users.underwritten_at.dt.to_period("Q").dt.start_time
    ):
        train_set = users[(users.underwritten_at < start) & (users.labelled_at < start)]
        if train_set.label.nunique() == 2:
            expected.append(
                (start.date(), len(train_set), len(test_set), test_set.label.mean())
            )
    report = sorted(
        diagnostics.out_of_time_backtest(
            spark, source_dir, SMALL_MODEL_SETTINGS
        ).collect()
    )
    assert [row[:4] for row in report] == expected
    large_sample_rows = [row for row in report if row.train_users > 500]
    assert all(row.test_score > row.repaid_share + MARGIN for row in large_sample_rows)


@pytest.mark.parametrize("exports", ["sample_exports", "hostile_exports"])
def test_logistic_baseline_matches_newton_method_solution(spark, request, exports):
    source_dir = request.getfixturevalue(exports)
    matrix = run_sql(source_dir, features_sql.FEATURE_MATRIX_SQL).to_pandas()
    values = matrix[list(FEATURES)].to_numpy(float)
    log_x = np.sign(values) * np.log1p(np.abs(values))
    design = np.column_stack(
        [(log_x - log_x.mean(0)) / log_x.std(0), np.ones(len(log_x))]
    )
    penalty = np.diag([0.01] * 16 + [0])
    weights = np.zeros(17)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - matrix.label) / len(design) + penalty @ weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(design) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    terms = (
        diagnostics.logistic_baseline(spark, source_dir).toPandas().set_index("term")
    )
    terms = terms.loc[[*FEATURES, "intercept"]]
    assert list(terms.odds_ratio) == pytest.approx(np.exp(weights), rel=1e-6)
    assert list(terms.centre) == pytest.approx([*log_x.mean(0), math.nan], nan_ok=True)
    assert list(terms.spread) == pytest.approx([*log_x.std(0), math.nan], nan_ok=True)


def test_logistic_baseline_requires_both_classes_but_not_history(
    spark, empty_exports, tmp_path
):
    def fit_odds_ratios(name, labels):
        advances = [(n, n, "", datetime(2024, 1, 1)) for n in range(len(labels))]
        source_dir = write_exports(
            tmp_path / name, advances=advances, loan_labels=enumerate(labels)
        )
        terms = diagnostics.logistic_baseline(spark, source_dir).collect()
        return {row.term: row.odds_ratio for row in terms}

    assert diagnostics.logistic_baseline(spark, empty_exports).isEmpty()
    assert fit_odds_ratios("alike", [True, True]) == {}
    expected = dict.fromkeys(FEATURES, 1) | {"intercept": 3}
    assert fit_odds_ratios("mixed", [True, True, True, False]) == pytest.approx(
        expected
    )
