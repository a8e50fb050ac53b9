"""Test jobs on six synthetic borrowers against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from pitscore.plans import advances, audits, evaluation, features, profiling
from tests.made_up import write_exports

JUNE = datetime(2023, 6, 10, 12)
FEBRUARY = datetime(2024, 2, 10, 12)
DAY = timedelta(days=1)
# Keyed by user ID, which is also the advance ID. Values: decision time, amount, repaid flag,
# label delay in days, number of prior applications, and the scores from models A and B.
BORROWERS = {
    1: (JUNE, "$100", True, 35, 0, 0.9, 0.1),
    2: (JUNE, "n/a", True, 35, 0, 0.8, 0.6),
    3: (JUNE, "$1,000.50", False, 35, 2, 0.8, 0.9),
    4: (JUNE, "$40", True, None, 1, 0.5, 0.7),
    5: (FEBRUARY, "$5", False, 30, 3, 0.3, -1.0),
    6: (FEBRUARY, "$6", True, 40, 0, 0.2, None),
}
# User 1 has three additional unlabelled advances and is the only user with transactions.
UNLABELLED = [
    (7, 1, "", JUNE - 40 * DAY),
    (8, 1, "", JUNE + 35 * DAY),
    (9, 1, "", JUNE + 36 * DAY),
]
TRANSACTIONS = [
    (1, 1, datetime(2023, 6, 10), 10.0, JUNE + DAY),
    (None, 1, JUNE - 7 * DAY, -100.0, JUNE - DAY),
    (3, 1, JUNE - 7 * DAY + timedelta(seconds=1), 1.5, None),
    (4, 1, JUNE - 70 * DAY, math.nan, JUNE - DAY),
    (5, 1, JUNE, 999.0, JUNE - DAY),
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    tables = {"advances": [*UNLABELLED], "loan_labels": [], "applications": []}
    tables["score_log"] = [(10, "A", FEBRUARY, 0.85)]
    for user_id, (
        decision_time,
        amount,
        is_repaid,
        delay_days,
        num_applications,
        *scores,
    ) in BORROWERS.items():
        tables["advances"] += [(user_id, user_id, amount, decision_time)] * 2
        tables["loan_labels"] += [
            (user_id, is_repaid, delay_days and decision_time + delay_days * DAY)
        ] * 2
        tables["applications"] += [(user_id, decision_time - DAY)] * num_applications
        tables["score_log"] += [
            (user_id, model_name, decision_time, score)
            for model_name, score in zip("AB", scores)
        ] * 2
    exports_dir = write_exports(
        tmp_path_factory.mktemp("six"), bank_transactions=TRANSACTIONS, **tables
    )

    def collect_rows(job, where="true", **options) -> list:
        rows = sorted(job(spark, exports_dir, **options).filter(where).collect())
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in r)
            for r in rows
        ]

    return collect_rows


def stability_index(baseline_bins: list[int], comparison_bins: list[int]) -> float:
    p, q = (
        [(bins.count(n) + 0.5) / (len(bins) + 5) for n in range(10)]
        for bins in (baseline_bins, comparison_bins)
    )
    return sum((new - old) * math.log(new / old) for old, new in zip(p, q))


def test_class_report(rows_of):
    # Model A approves advances 1, 2 and 3; a score of exactly 0.5 is declined.
    assert rows_of(evaluation.class_report, "model_name = 'A'") == [
        ("A", "0", 1 / 3, 1 / 2, 2 / 5, 2, 0.5),
        ("A", "1", 2 / 3, 2 / 4, 4 / 7, 4, 0.5),
        ("A", "macro", 1 / 2, 1 / 2, 17 / 35, 6, 0.5),
        ("A", "weighted", 5 / 9, 1 / 2, 18 / 35, 6, 0.5),
    ]


def test_roc_separation(rows_of):
    assert rows_of(evaluation.roc_separation) == [
        ("A", 4, 2, 4.5 / 8, 0.25),
        ("B", 3, 1, 0, 1),
    ]


def test_threshold_for_precision(rows_of):
    # Model A meets the 75% precision target at threshold 0.5, even though it misses it at 0.8.
    assert rows_of(evaluation.threshold_for_precision, target_percents=(75, 80)) == [
        ("A", 75, 0.5, 4, 3),
        ("A", 80, 0.9, 1, 1),
        ("B", 75, 0.1, 4, 3),
        ("B", 80, None, 0, 0),
    ]


def test_approval_exposure(rows_of):
    predicate = "model_name = 'A' AND k_percent IN (10, 35, 50)"
    assert rows_of(evaluation.approval_exposure, predicate) == [
        ("A", 10, 0, 0, 0, 0),
        ("A", 35, 2, 100, 0, 1),
        ("A", 50, 3, 1100.5, 1000.5, 1),
    ]


def test_model_comparison(rows_of):
    ap_a = (1 + 2 / 3 + 3 / 4) / 3
    ap_b = (1 / 2 + 2 / 3 + 3 / 4) / 3
    assert rows_of(evaluation.model_comparison) == [("A", "B", 4, ap_a, ap_b, 2, 2, 1)]


def test_approval_policy_replay(rows_of):
    # Advances 1, 2 and 3 are labelled by February. Of February's three scores, only 0.85 is approved.
    assert rows_of(evaluation.approval_policy_replay, percents=(30, 35, 70)) == [
        ("A", "2024-02", 35, 3, 0.9, 1, 3, 0, 0, None),
        ("A", "2024-02", 70, 3, 0.8, 2 / 3, 3, 1, 0, None),
    ]


def test_score_drift(rows_of):
    # The bin edges are 0.5 twice, 0.8 five times and 0.9 twice.
    expected_psi = stability_index([0, 2, 2, 7], [0, 0, 7])
    assert rows_of(evaluation.score_drift) == [("A", "2024-02", 3, expected_psi)]


def test_feature_drift(rows_of):
    # The bin edges are 0 five times, 1 twice and 2 twice.
    assert rows_of(profiling.feature_drift, "feature = 'pre_app_count'") == [
        ("pre_app_count", date(2024, 1, 1), 2, stability_index([0, 0, 5, 7], [0, 9]))
    ]


def test_feature_decile_repayment(rows_of):
    deciles = rows_of(profiling.feature_decile_repayment, "feature = 'pre_app_count'")
    expected = [(1, 3, 0, 0, 1), (6, 1, 1, 1, 1), (7, 1, 2, 2, 0), (9, 1, 3, 3, 0)]
    assert [row[1:] for row in deciles] == expected


def test_feature_correlations(rows_of):
    predicate = "column_a = 'label' AND column_b IN ('pre_app_count', 'balance_ratio')"
    assert rows_of(profiling.feature_correlations, predicate) == [
        ("label", "balance_ratio", None),
        ("label", "pre_app_count", -3 / math.sqrt(8 * 4 / 3)),
    ]


def test_lookback_cash_flow(rows_of):
    assert rows_of(features.lookback_cash_flow, "user_id <= 2") == [
        (1, 7, 2, 0, 11.5, 2),
        (1, 30, 2, 100, 11.5, 2),
        (1, 90, 3, 100, 11.5, 3),
        *((2, days, 0, 0, 0, 0) for days in (7, 30, 90)),
    ]


def test_same_day_leakage(rows_of):
    assert rows_of(audits.same_day_leakage) == [(1, 1, 3, -88.5, -98.5, 6)]


def test_late_arrival_leakage(rows_of):
    assert rows_of(audits.late_arrival_leakage) == [(1, 4, 2, -88.5, -100, 0, 7)]


def test_prior_repayment_history(rows_of):
    # Advance 1 is labelled exactly at advance 8's decision time, so only advance 9 sees the label.
    assert rows_of(advances.prior_repayment_history, "user_id = 1") == [
        (1, 1, 1, 40, 0, 0),
        (7, 1, 0, None, 0, 0),
        (8, 1, 2, 35, 0, 0),
        (9, 1, 3, 1, 1, 1),
    ]


def test_outcome_coverage(rows_of):
    assert rows_of(advances.outcome_coverage) == [
        (date(2023, 5, 1), 1, 0, None, None, 0, 0),
        (date(2023, 6, 1), 4, 4, 35, 35, 4, 1),
        (date(2023, 7, 1), 2, 0, None, None, 0, 0),
        (date(2024, 2, 1), 2, 2, 35, 40, 2, 0),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_large_sums_keep_cent_precision_in_any_order(spark, tmp_path, step):
    amounts = [1e13, *[0.01] * 1000, -1e13][::step]
    exports_dir = write_exports(
        tmp_path,
        advances=[(1, 1, "", JUNE)],
        loan_labels=[(1, True)],
        bank_transactions=[(1, 1, JUNE - DAY, amount) for amount in amounts],
    )
    for job in (features.transaction_features, features.every_advance_features):
        row = job(spark, exports_dir).first()
        assert (row.pre_txn_net_sum, row.pre_txn_outflow_sum) == (10, 1e13 + 10)
    assert audits.late_arrival_leakage(spark, exports_dir).first().net_sum == 10
    assert (
        features.lookback_cash_flow(spark, exports_dir).first().outflow_sum == 1e13 + 10
    )
