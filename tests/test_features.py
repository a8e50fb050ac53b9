"""Tests for feature values on a small hand-computed dataset, and for pipeline guarantees."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from pitscore.errors import LeakageError
from pitscore.lending.cohort import CUTOFF_COL
from pitscore.lending.features import (
    FEATURES,
    get_features_excluding,
    build_labelled_aggregates,
)
from pitscore.lending.histories import HISTORIES
from pitscore.plans.audits import leakage_audit
from pitscore.plans.features import every_advance_features, feature_matrix
from pitscore.sources.exports import Exports
from pitscore.sources.tables import StoredTable
from tests.made_up import write_exports
from tests.support import assert_same_rows


def january_datetime(day, hour=0):
    return datetime(2024, 1, day, hour)


DECISION_TIME = january_datetime(10, 12)
INPUT_ROWS = {
    "advances": [
        (10, 1, "$20.00", january_datetime(5, 12)),
        (11, 1, "$50.00", DECISION_TIME),
        (12, 1, "$75.00", january_datetime(31)),
        (22, 2, "$30.00", DECISION_TIME),
        (21, 2, "$1,250.50", DECISION_TIME),
        (31, 3, "n/a", DECISION_TIME),
        (41, 4, "$10.00", None),
        (51, None, "$10.00", DECISION_TIME),
        (61, 6, "$10.00", DECISION_TIME),
    ],
    "loan_labels": [
        *((advance_id, True) for advance_id in (11, 22, 31, 41, 51, 99)),
        *((advance_id, False) for advance_id in (12, 21, 61)),
    ],
    "applications": [
        (1, january_datetime(1, 13)),
        (1, january_datetime(9, 13)),
        (1, DECISION_TIME),
        (2, january_datetime(11)),
        (2, None),
    ],
    "balances": [
        (1, 1, january_datetime(2, 12), 10, 20),
        (2, 1, january_datetime(8, 12), 80, 100),
        (3, 1, DECISION_TIME, 999, 999),
        (5, 2, january_datetime(10, 11), 5, 0),
        (4, 2, january_datetime(10, 11), 8, 1),
        (6, 6, january_datetime(7, 12), 7, 7),
        (7, 6, january_datetime(9, 12), 9, None),
    ],
    "bank_transactions": [
        (1, 1, january_datetime(5), -100),
        (2, 1, january_datetime(8), 30),
        (None, 1, january_datetime(9), 10),
        (3, 1, january_datetime(11), 500),
        (4, 2, january_datetime(10), 20),
        (5, 6, january_datetime(8), math.nan),
    ],
    "bank_transactions_2": [(1, 2, 30, None, january_datetime(8))],
}
EXPECTED_FEATURES = {
    "user_id": [1, 2, 3, 6],
    "advance_id": [11, 21, 31, 61],
    "label": [1, 0, 1, 0],
    "pre_app_count": [2, 0, 0, 0],
    "days_since_first_pre_app": [8, 0, 0, 0],
    "days_since_last_pre_app": [0, 0, 0, 0],
    "last_available_balance": [80, 5, 0, 9],
    "last_current_balance": [100, 0, 0, 0],
    "days_since_last_balance": [2, 0, 0, 1],
    "pre_txn_count": [3, 1, 0, 1],
    "pre_txn_net_sum": [-30, 20, 0, 0],
    "pre_txn_inflow_sum": [100, 0, 0, 0],
    "pre_txn_outflow_sum": [70, 20, 0, 0],
    "pre_txn_user_history_days": [5, 0, 0, 2],
    "pre_txn_days_since_last": [1, 0, 0, 2],
    "balance_ratio": [0.799999992, 5_000_000, 0, 0],
    "pre_txn_inflow_ratio_sum": [0.5882352907, 0, 0, 0],
    "pre_txn_avg_txns_per_day": [0.59999988, 1_000_000, 0, 0.49999975],
    "pre_txn_avg_net_flow_per_day": [-5.9999988, 20_000_000, 0, 0],
}


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("by_hand"), **INPUT_ROWS)


def test_feature_matrix_matches_expected_values(spark, by_hand):
    matrix = feature_matrix(spark, by_hand).orderBy("user_id").toArrow().to_pydict()
    assert list(matrix) == list(EXPECTED_FEATURES)
    for column, values in EXPECTED_FEATURES.items():
        assert matrix[column] == pytest.approx(values, rel=1e-9), column


def test_ignores_events_at_or_after_cutoff(spark, by_hand, tmp_path):
    timestamps = [
        DECISION_TIME,
        DECISION_TIME + timedelta(microseconds=1),
        january_datetime(30),
    ]
    write_exports(tmp_path, **INPUT_ROWS)
    extended_dir = write_exports(
        tmp_path,
        part=1,
        applications=[(user_id, ts) for user_id in (1, 3) for ts in timestamps],
        balances=[(100 + i, 3, ts, 1, 2) for i, ts in enumerate(timestamps)],
        bank_transactions=[
            (9, user_id, ts, -5) for user_id in (2, 3) for ts in timestamps
        ],
    )
    assert_same_rows(
        feature_matrix(spark, extended_dir), feature_matrix(spark, by_hand)
    )


def test_empty_histories_default_all_features_to_zero(spark, tmp_path):
    source_dir = write_exports(
        tmp_path, advances=INPUT_ROWS["advances"], loan_labels=INPUT_ROWS["loan_labels"]
    )
    rows = feature_matrix(spark, source_dir).select(*FEATURES).collect()
    assert [tuple(row) for row in rows] == [(0,) * 16] * 4


def test_missing_label_raises_and_preserves_previous_matrix(spark, by_hand, tmp_path):
    output_dir = str(tmp_path / "out")
    feature_matrix(spark, by_hand, output_dir)
    unlabelled_dir = write_exports(
        tmp_path, **INPUT_ROWS | {"loan_labels": [(11, None)]}
    )
    with pytest.raises(Exception, match="Missing label for advance 11"):
        feature_matrix(spark, unlabelled_dir, output_dir)
    assert StoredTable(spark, f"{output_dir}/feature_matrix").read().count() == 4


def test_rerun_overwrites_previous_matrix(spark, by_hand, tmp_path):
    output_dir = str(tmp_path / "out")
    feature_matrix(spark, by_hand, output_dir)
    subset_dir = write_exports(tmp_path, **INPUT_ROWS | {"loan_labels": [(12, False)]})
    assert [
        row.advance_id
        for row in feature_matrix(spark, subset_dir, output_dir).collect()
    ] == [12]


@pytest.mark.parametrize("history", HISTORIES, ids=lambda history: history.name)
def test_aggregates_past_cutoff_raise_despite_column_pruning(spark, by_hand, history):
    aggregates_df = build_labelled_aggregates(Exports(spark, by_hand))
    backdated_df = aggregates_df.withColumn(
        CUTOFF_COL, expr(f"{CUTOFF_COL} - INTERVAL 5 DAYS")
    )
    with pytest.raises(SparkRuntimeException, match=f"Leakage in {history.name}"):
        history.with_features(backdated_df).count()


def test_enforced_leakage_audit_reports_leaking_histories(spark, by_hand, tmp_path):
    with pytest.raises(LeakageError, match="applications, balances, transactions"):
        leakage_audit(spark, by_hand, enforce=True)
    clean_rows = INPUT_ROWS | {
        "applications": [],
        "balances": [],
        "bank_transactions": [],
    }
    assert (
        leakage_audit(
            spark, write_exports(tmp_path, **clean_rows), enforce=True
        ).count()
        == 3
    )
    write_exports(tmp_path, part=1, balances=[(1, 1, DECISION_TIME)])
    with pytest.raises(LeakageError, match="in balances$"):
        leakage_audit(spark, str(tmp_path), enforce=True)


def test_serving_features_equal_training_features(spark, hostile_exports):
    training_df = feature_matrix(spark, hostile_exports).select("advance_id", *FEATURES)
    serving_df = every_advance_features(spark, hostile_exports).select(
        "advance_id", *FEATURES
    )
    assert_same_rows(
        serving_df.join(training_df, "advance_id", "left_semi"), training_df
    )


def test_excluding_history_also_excludes_its_ratio_features():
    assert [len(get_features_excluding(history)) for history in HISTORIES] == [
        13,
        12,
        7,
    ]
