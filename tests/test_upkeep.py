"""Test idempotency, incremental updates and failure recovery of the table maintenance jobs."""

from datetime import date, datetime

import pytest

from pitscore.errors import SourceError
from pitscore.lending import stored
from pitscore.plans import features_sql, upkeep, upkeep_sql
from pitscore.plans.features import feature_matrix
from pitscore.sources.exports import Exports, Layout
from pitscore.sources.tables import InputBatch, KeyedTable, StoredTable
from tests.made_up import (
    SKEWED_USER_ID,
    generate_adversarial_rows,
    write_exports,
    write_rows,
)
from tests.support import Stopped, assert_same_rows, run_sql, stop_at_record


def write_export_part(base_dir, name, part, rows):
    """Add a part file to an export, overwriting the file if it already exists."""
    write_rows(base_dir / f"{name}.parquet" / f"part {part}.parquet", name, rows)


@pytest.mark.parametrize(
    ("job", "statement", "record"),
    [
        (upkeep.cohort_upsert, upkeep_sql.COHORT_UPSERT_SQL, 2),
        (upkeep.feature_table_refresh, upkeep_sql.FEATURE_TABLE_REFRESH_SQL, 2),
        (upkeep.merge_transaction_shards, upkeep_sql.MERGE_TRANSACTION_SHARDS_SQL, 4),
        (upkeep.monthly_feature_backfill, upkeep_sql.MONTHLY_FEATURE_BACKFILL_SQL, 1),
    ],
    ids=["cohort", "refresh", "ledger", "backfill"],
)
def test_interrupted_job_resumes_and_rerun_is_noop(
    spark, hostile_exports, tmp_path, job, statement, record
):
    with stop_at_record(record), pytest.raises(Stopped):
        job(spark, hostile_exports, str(tmp_path))
    expected = run_sql(hostile_exports, statement)
    assert_same_rows(job(spark, hostile_exports, str(tmp_path)), expected)
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(job(spark, hostile_exports, str(tmp_path)), expected)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_refresh_is_atomic_and_writes_only_affected_users(
    spark, tiny_exports, tmp_path
):
    with stop_at_record(2), pytest.raises(Stopped):
        upkeep.feature_table_refresh(spark, tiny_exports, str(tmp_path))
    before_df = KeyedTable(spark, f"{tmp_path}/feature_table", "user_id").read()
    assert before_df.filter("refreshed").isEmpty()

    existing_versions = set(tmp_path.glob("feature_table/version=*"))
    after_df = upkeep.feature_table_refresh(spark, tiny_exports, str(tmp_path))
    (new_version_dir,) = (
        set(tmp_path.glob("feature_table/version=*")) - existing_versions
    )
    assert (
        0
        < spark.read.parquet(str(new_version_dir)).count()
        == after_df.filter("refreshed").count()
    )
    assert after_df.filter("refreshed").count() < after_df.count() == before_df.count()


def test_rows_with_null_id_are_quarantined_once(spark, hostile_exports, tmp_path):
    for _ in range(2):
        upkeep.merge_transaction_shards(spark, hostile_exports, str(tmp_path))
    null_id_count = (
        Exports(spark, hostile_exports).transactions.filter("id IS NULL").count()
    )
    assert (
        StoredTable(spark, f"{tmp_path}/ledger_quarantine").read().count()
        == null_id_count
        > 0
    )


def test_ledger_ignores_shard_redelivered_under_new_name(
    spark, hostile_exports, tmp_path
):
    before_df = upkeep.merge_transaction_shards(spark, hostile_exports, str(tmp_path))
    ledger = KeyedTable(spark, f"{tmp_path}/ledger", "id")
    first_shard_df = Exports(spark, hostile_exports).shards["bank_transactions"]
    stored.upsert_ledger(
        ledger, stored.to_ledger_rows(first_shard_df, 1), InputBatch("sent again")
    )
    assert_same_rows(ledger.read(), before_df)


def test_backfill_skips_completed_partitions_unless_redo_is_set(spark, tmp_path):
    february, march, april = (date(2024, month, 1) for month in (2, 3, 4))

    def backfill_and_get_counts(dates, **options):
        features_df = upkeep.monthly_feature_backfill(
            spark, source, f"{tmp_path}/out", dates, **options
        )
        return sorted((row.as_of, row.pre_app_count) for row in features_df.collect())

    source = write_exports(tmp_path, applications=[(1, datetime(2024, 1, 5))])
    assert backfill_and_get_counts([february, march]) == [(february, 1), (march, 1)]
    write_exports(tmp_path, part=1, applications=[(1, datetime(2024, 1, 6))])
    assert backfill_and_get_counts([february, march, april]) == [
        (february, 1),
        (march, 1),
        (april, 2),
    ]
    assert backfill_and_get_counts([february], redo=True) == [
        (february, 2),
        (march, 1),
        (april, 2),
    ]
    partitions = {path.name for path in tmp_path.glob("out/dated_features/as_of=*")}
    assert partitions == {f"as_of={day}" for day in (february, march, april)}


def test_multi_pass_backfill_resumes_after_last_completed_pass(
    spark, tiny_exports, tmp_path
):
    with stop_at_record(2), pytest.raises(Stopped):
        upkeep.monthly_feature_backfill(
            spark, tiny_exports, str(tmp_path), dates_per_pass=5
        )
    features_df = upkeep.monthly_feature_backfill(spark, tiny_exports, str(tmp_path))
    assert_same_rows(
        features_df, run_sql(tiny_exports, upkeep_sql.MONTHLY_FEATURE_BACKFILL_SQL)
    )
    write_counts = [
        len(list(path.iterdir()))
        for path in sorted(tmp_path.glob("dated_features/as_of=*"))
    ]
    assert write_counts == [1] * 5 + [2] * 5 + [1] * 2


def test_late_arriving_label_updates_cohort(spark, tmp_path):
    advances = [(1, 9, "", datetime(2023, 5, 1)), (2, 9, "", datetime(2023, 6, 1))]
    for part, advance_id in enumerate([2, 1]):
        labels = [(advance_id, True, datetime(2023, 8, 1))]
        source = write_exports(tmp_path, part, advances=advances, loan_labels=labels)
        (row,) = upkeep.cohort_upsert(spark, source, f"{tmp_path}/out").collect()
        assert (row.advance_id, row.revisions) == (advance_id, part + 1)


def test_stored_feature_table_matches_recomputed_features_and_fails_when_stale(
    spark, tmp_path
):
    source = write_exports(tmp_path, **generate_adversarial_rows())
    output = f"{tmp_path}/out"
    table_layout = Layout(source, feature_table=f"{output}/feature_table")
    upkeep.feature_table_refresh(spark, table_layout, output)
    assert_same_rows(feature_matrix(spark, table_layout), feature_matrix(spark, source))

    write_export_part(tmp_path, "advances", 1, [(9000, 9000, "", datetime(2024, 1, 1))])
    write_export_part(tmp_path, "loan_labels", 1, [(9000, True)])
    with pytest.raises(Exception, match="The cohort has changed"):
        feature_matrix(spark, table_layout)
    write_export_part(
        tmp_path, "applications", 1, [(SKEWED_USER_ID, datetime(2020, 1, 1))]
    )
    with pytest.raises(SourceError, match="not up to date with applications"):
        feature_matrix(spark, table_layout)
    upkeep.feature_table_refresh(spark, table_layout, output)
    assert_same_rows(feature_matrix(spark, table_layout), feature_matrix(spark, source))


def test_added_or_overwritten_files_in_merged_shard_are_processed(spark, tmp_path):
    txn_date = datetime(2024, 1, 1)
    output = f"{tmp_path}/out"
    source = write_exports(
        tmp_path,
        advances=[(1, 1, "", datetime(2024, 2, 1))],
        loan_labels=[(1, True)],
        bank_transactions=[(1, 1, txn_date, 10.0)],
        bank_transactions_2=[(1, 2, 20.0, None, txn_date)],
    )

    def write_and_refresh(rows):
        if rows:
            write_export_part(tmp_path, "bank_transactions_2", 1, rows)
        features_df = upkeep.feature_table_refresh(spark, source, output).drop(
            "refreshed"
        )
        assert_same_rows(features_df, run_sql(source, features_sql.FEATURE_MATRIX_SQL))
        ledger_rows = upkeep.merge_transaction_shards(spark, source, output).collect()
        quarantined_count = (
            StoredTable(spark, f"{output}/ledger_quarantine").read().count()
        )
        return (
            features_df.first().pre_txn_net_sum,
            sorted(row.id for row in ledger_rows),
            quarantined_count,
        )

    assert write_and_refresh([]) == (30, [1, 2], 0)
    assert write_and_refresh(
        [(1, 3, 40.0, None, txn_date), (1, None, 1.0, None, txn_date)]
    ) == (71, [1, 2, 3], 1)
    assert len(list(tmp_path.glob("out/feature_table/version=*"))) == 3
    assert write_and_refresh([(1, 4, 5.0, None, txn_date)]) == (35, [1, 2, 4], 0)


def test_overwritten_labels_update_cohort_regardless_of_row_count(spark, tmp_path):
    advances = [(n, 9, "", datetime(2023, n, 1)) for n in (1, 2, 3)]
    source = write_exports(tmp_path, advances=advances)
    for labels in ([(2, True), (2, True)], [(1, False), (2, True)], [(3, True)]):
        write_export_part(tmp_path, "loan_labels", 1, labels)
        (row,) = upkeep.cohort_upsert(spark, source, f"{tmp_path}/out").collect()
        assert (row.advance_id, row.repaid_full_30d) == labels[0]
