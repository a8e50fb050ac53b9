"""Test every deterministic job against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitscore.plans import (
    advances,
    advances_sql,
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    upkeep,
    upkeep_sql,
)
from pitscore.streaming import bank, decisions, results_sql
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql, session_settings

SQL_BY_JOB = {
    loading.load_sources: loading_sql.LOAD_SOURCES_SQL,
    loading.transaction_shard_union: loading_sql.TRANSACTION_SHARD_UNION_SQL,
    loading.source_quality_report: loading_sql.SOURCE_QUALITY_REPORT_SQL,
    advances.first_advance_cohort: advances_sql.FIRST_ADVANCE_COHORT_SQL,
    advances.labelled_advances: advances_sql.LABELLED_ADVANCES_SQL,
    advances.clean_advance_amounts: advances_sql.CLEAN_ADVANCE_AMOUNTS_SQL,
    advances.parse_disbursement_times: advances_sql.PARSE_DISBURSEMENT_TIMES_SQL,
    advances.repayment_by_vintage: advances_sql.REPAYMENT_BY_VINTAGE_SQL,
    advances.prior_repayment_history: advances_sql.PRIOR_REPAYMENT_HISTORY_SQL,
    advances.outcome_coverage: advances_sql.OUTCOME_COVERAGE_SQL,
    features.feature_matrix: features_sql.FEATURE_MATRIX_SQL,
    features.application_features: features_sql.APPLICATION_FEATURES_SQL,
    features.balance_features: features_sql.BALANCE_FEATURES_SQL,
    features.transaction_features: features_sql.TRANSACTION_FEATURES_SQL,
    features.prior_transactions: features_sql.PRIOR_TRANSACTIONS_SQL,
    features.every_advance_features: features_sql.EVERY_ADVANCE_FEATURES_SQL,
    features.advance_balance_asof: features_sql.ADVANCE_BALANCE_ASOF_SQL,
    features.lookback_cash_flow: features_sql.LOOKBACK_CASH_FLOW_SQL,
    audits.leakage_audit: audits_sql.LEAKAGE_AUDIT_SQL,
    audits.history_coverage: audits_sql.HISTORY_COVERAGE_SQL,
    audits.same_day_leakage: audits_sql.SAME_DAY_LEAKAGE_SQL,
    audits.late_arrival_leakage: audits_sql.LATE_ARRIVAL_LEAKAGE_SQL,
    audits.repeated_transaction_impact: audits_sql.REPEATED_TRANSACTION_IMPACT_SQL,
    profiling.feature_profile: profiling_sql.FEATURE_PROFILE_SQL,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS_SQL,
    profiling.feature_decile_repayment: profiling_sql.FEATURE_DECILE_REPAYMENT_SQL,
    profiling.single_feature_precision: profiling_sql.SINGLE_FEATURE_PRECISION_SQL,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT_SQL,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION_SQL,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE_SQL,
    evaluation.class_report: evaluation_sql.CLASS_REPORT_SQL,
    evaluation.roc_separation: evaluation_sql.ROC_SEPARATION_SQL,
    evaluation.threshold_for_precision: evaluation_sql.THRESHOLD_FOR_PRECISION_SQL,
    evaluation.top_fraction: evaluation_sql.TOP_FRACTION_SQL,
    evaluation.precision_at_k: evaluation_sql.PRECISION_AT_K_SQL,
    evaluation.approval_exposure: evaluation_sql.APPROVAL_EXPOSURE_SQL,
    evaluation.approval_policy_replay: evaluation_sql.APPROVAL_POLICY_REPLAY_SQL,
    evaluation.monthly_score_quality: evaluation_sql.MONTHLY_SCORE_QUALITY_SQL,
    evaluation.score_drift: evaluation_sql.SCORE_DRIFT_SQL,
    evaluation.thin_file_score_quality: evaluation_sql.THIN_FILE_SCORE_QUALITY_SQL,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON_SQL,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION_SQL,
    upkeep.monthly_feature_backfill: upkeep_sql.MONTHLY_FEATURE_BACKFILL_SQL,
    upkeep.feature_table_refresh: upkeep_sql.FEATURE_TABLE_REFRESH_SQL,
    upkeep.cohort_upsert: upkeep_sql.COHORT_UPSERT_SQL,
    upkeep.merge_transaction_shards: upkeep_sql.MERGE_TRANSACTION_SHARDS_SQL,
    bank.stream_shard_ingest: results_sql.SHARD_INGEST_SQL,
    bank.stream_daily_cash_flow: results_sql.DAILY_CASH_FLOW_SQL,
    bank.stream_transaction_features: results_sql.CASH_FLOW_FEATURES_SQL,
    bank.stream_latest_balance: results_sql.LATEST_BALANCE_SQL,
    decisions.stream_first_advance_cohort: results_sql.LIVE_COHORT_SQL,
    decisions.stream_outcome_monitor: results_sql.OUTCOME_COUNTS_SQL,
}

# The export fixtures that every job runs against, mapped to their Spark session config.
CONF_BY_FIXTURE = {
    "sample_exports": {},
    "hostile_exports": CLUSTER_LIKE_CONF,
    "empty_exports": {},
}


@pytest.fixture(scope="module", params=CONF_BY_FIXTURE)
def situation(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, situation) -> dict:
    """Return a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    exports_dir = request.getfixturevalue(situation)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = {test.callspec.params["job"] for test in tests}
    with session_settings(spark, CONF_BY_FIXTURE[situation]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            job: pool.submit(lambda job: job(spark, exports_dir).toArrow(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, situation, results, job):
    expected = run_sql(request.getfixturevalue(situation), SQL_BY_JOB[job])
    assert len(expected) > 0 or situation == "empty_exports"
    assert_same_rows(results[job].result(), expected)
