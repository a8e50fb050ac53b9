"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from pitscore.lending.features import build_cohort_features
from pitscore.lending.scores import load_labelled_scores
from pitscore.plans import advances, audits, evaluation, features, profiling, training
from pitscore.sources.exports import Exports


@pytest.fixture
def plans_of(spark, cluster_like, hostile_exports, monkeypatch, capsys):
    """Return a function that captures the plans of a job's result and all its checkpoints."""
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(job) -> str:
        job(spark, hostile_exports).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


def unstored_matrix(spark, source):
    return build_cohort_features(Exports(spark, source))


@pytest.mark.parametrize(
    "job",
    [
        unstored_matrix,
        features.every_advance_features,
        features.lookback_cash_flow,
        advances.labelled_advances,
        advances.prior_repayment_history,
        audits.repeated_transaction_impact,
        profiling.feature_drift,
        training.training_folds,
        evaluation.precision_at_k,
        evaluation.approx_average_precision,
        evaluation.model_comparison,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plans_of, job):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas", plans_of(job)
    )


def test_feature_matrix_prunes_columns_and_pushes_down_filters(plans_of):
    plans = plans_of(unstored_matrix)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plans))
    assert "txn_date" in read_schemas
    assert not re.findall(
        "description|category|received_at|servicer_note|disbursed_at", read_schemas
    )
    assert "IsNotNull(txn_date)" in plans


def test_failed_score_filter_is_pushed_down(plans_of):
    assert "GreaterThanOrEqual(score,0.0)" in plans_of(evaluation.class_report)


def test_scores_and_labels_are_each_shuffled_once(plans_of):
    plans = plans_of(lambda spark, source: load_labelled_scores(Exports(spark, source)))
    assert len(re.findall(r"\(\d+\) Exchange", plans)) == 2


def test_skewed_history_is_scanned_once_plus_once_for_sampling(plans_of):
    scans = re.findall(
        "ReadSchema: .*updated_at.*", plans_of(features.every_advance_features)
    )
    assert sorted("current_balance" in scan for scan in scans) == [False, True]
