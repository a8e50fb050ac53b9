"""Test that the label model recovers known accuracies and the scorer matches held-out labels."""

import random

import numpy as np
import pytest

from pitscore.llm.quality import QualityModel
from pitscore.llm.queries import quality_scores, read_table
from pitscore.llm.weak_labels import ABSTAIN, CLEAN, JUNK, LabelModel
from tests.llm.support import make_documents_df, generate_corrupted_text, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randrange(20, 300)) for _ in range(600)]
    texts += [generate_corrupted_text(rng, n) for n in range(120)]
    return QualityModel.fit(make_documents_df(spark, texts), sample_docs=500)


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.5])
    is_clean = rng.random(200_000) < 0.7
    votes = np.where(
        (rng.random((len(is_clean), 5)) < accuracies) == is_clean[:, None], CLEAN, JUNK
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.clean_share == pytest.approx(0.7, abs=0.015)
    majority_vote_accuracy = np.mean(((votes - ABSTAIN).sum(axis=1) >= 0) == is_clean)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_clean)
        > majority_vote_accuracy + 0.03
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    texts = [generate_prose(rng, size) for size in range(10, 410, 4)] + [
        generate_corrupted_text(rng, n) for n in range(100)
    ]
    predictions = sorted(model.classify(make_documents_df(spark, texts)).collect())
    assert [row.keep for row in predictions] == [True] * 100 + [False] * 100


def test_predictions_match_manual_sample_labels(spark, sample_exports):
    labels_df = read_table(spark, sample_exports, "labels")
    predictions_pdf = (
        quality_scores(spark, sample_exports).join(labels_df, "doc_id").toPandas()
    )
    keep_rate_by_label = predictions_pdf.groupby("quality").keep.mean()
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark, [generate_prose(rng, rng.randrange(3, 200)) for _ in range(300)]
    )
    assert QualityModel.fit(docs_df).classify(docs_df).where("NOT keep").collect() == []


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    text, corrupted_text = (
        generate_prose(rng, 50),
        generate_prose(rng, 2000) + " ###" * 200_000,
    )
    docs_df = make_documents_df(
        spark,
        [
            None,
            "",
            " \n",
            corrupted_text,
            generate_prose(rng, 200_000),
            *[(None, text)] * 2,
        ],
    )
    predictions = model.classify(
        docs_df.selectExpr("*", "'x' AS keep", "1 AS label")
    ).collect()
    assert [(row.keep, row.label) for row in predictions] == [(False, 1)] * 4 + [
        (True, 1)
    ] * 3
    assert [row.quality_score for row in predictions[:3]] == [0, 0, 0] and predictions[
        -1
    ] == predictions[-2]
    untrained_model = QualityModel.fit(docs_df.limit(3))
    assert [row.keep for row in untrained_model.classify(docs_df).collect()] == [
        False
    ] * 3 + [True] * 4
    assert QualityModel.fit(docs_df.limit(0)).classify(docs_df.limit(0)).collect() == []
    duplicates_df = make_documents_df(spark, [text] * 50)
    assert (
        QualityModel.fit(duplicates_df, sample_docs=2)
        .classify(duplicates_df)
        .where("keep")
        .count()
        == 50
    )
