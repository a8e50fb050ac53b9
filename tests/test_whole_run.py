"""Test the pipeline end to end, from exports to report, through the Python API and the CLI."""

import shutil
from inspect import signature

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitscore.cli import main
from pitscore.lending.features import FEATURES
from pitscore.model.trees import TreeSettings
from pitscore.plans import repayment
from pitscore.plans.training import holdout_scores, score_unlabelled_advances
from pitscore.sources.tables import StoredTable
from pitscore.streaming.decisions import stream_advance_scoring
from tests.support import reference_average_precision, run_sql


def get_metrics_by_section(report_df) -> dict[str, dict[str, float]]:
    sections = {}
    for section, metric, value in report_df.collect():
        assert metric not in sections.setdefault(section, {})
        sections[section][metric] = value
    return sections


def test_report_metrics_match_holdout_scores(spark, planted_exports):
    settings = TreeSettings(n_estimators=4, subsample=0.8)
    report = get_metrics_by_section(
        repayment.repayment_model_rerun(spark, planted_exports, settings=settings)
    )
    scores = holdout_scores(spark, planted_exports, settings).toPandas()
    scores = scores.sort_values(["score", "user_id"], ascending=[False, True])

    assert report["search"] == {"trials": 0}
    assert report["setting"] == settings.record()
    assert (
        report["users"]["holdout"]
        == len(scores)
        == np.ceil(report["users"]["cohort"] / 5)
    )
    assert report["users"]["train"] == report["users"]["cohort"] - len(scores)
    assert report["quality"] == pytest.approx(
        {
            "average_precision": reference_average_precision(
                scores.label, scores.score
            ),
            "accuracy": (scores.label == scores.prediction).mean(),
        }
    )
    assert len(report["class"]) == 16
    assert report["class"]["recall_1"] == pytest.approx(
        scores.prediction[scores.label == 1].mean()
    )
    assert report["precision_at_k"] == pytest.approx(
        {
            str(k): scores.label[: int(len(scores) * (k / 100))].mean()
            for k in range(10, 95, 5)
        }
    )
    assert set(report["importance"]) == set(FEATURES)


def test_cli_settings_and_extra_feature_propagate_to_scoring(
    spark, tiny_exports, tmp_path
):
    source = shutil.copytree(
        tiny_exports, tmp_path / "in", copy_function=shutil.copyfile
    )
    # Add two synthetic columns that leak the label; only one is requested as an extra feature.
    label_leakage_sql = """SELECT advances.*, repaid_full_30d::INTEGER AS named, named AS unnamed
        FROM advances LEFT JOIN loan_labels ON advance_id = request_id"""
    pq.write_table(
        run_sql(tiny_exports, label_leakage_sql), source / "advances.parquet"
    )
    output = str(tmp_path / "out")
    options = ["--settings", '{"n_estimators": 2}', "--extra-features", "named"]
    main(["run", "--input", str(source), "--output", output, *options])

    report = get_metrics_by_section(StoredTable(spark, f"{output}/report").read())
    assert (report["search"], report["setting"]["n_estimators"]) == ({"trials": 0}, 2)
    assert set(report["importance"]) == {*FEATURES, "named"}
    assert report["quality"]["accuracy"] == 1
    assert (
        get_metrics_by_section(
            repayment.repayment_model_rerun(spark, str(source), output)
        )
        == report
    )
    batch_scores = score_unlabelled_advances(spark, str(source), output).collect()
    assert {row.prediction for row in batch_scores} == {0}
    streaming_scores = stream_advance_scoring(spark, str(source), output).collect()
    assert {(row.named, row.prediction) for row in streaming_scores} == {(0, 0), (1, 1)}
