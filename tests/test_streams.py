"""Test that streaming results match batch results regardless of arrival order or interruptions."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitscore.errors import SourceError
from pitscore.lending.cohort import get_underwritten_advances
from pitscore.lending.features import load_history_events
from pitscore.model.dataset import load_dataset
from pitscore.model.serving import score_advances
from pitscore.model.trees import ModelStore, RepaymentModel, TreeSettings
from pitscore.sources.exports import Exports, Layout
from pitscore.sources.tables import BUCKET_ROWS_CONF_KEY, ClusteredTable
from pitscore.streaming import bank, decisions, results_sql
from tests.made_up import (
    generate_adversarial_rows,
    generate_learnable_rows,
    write_exports,
    write_rows,
)
from tests.support import assert_same_rows, run_sql, session_settings, stop_at_record

INPUT_ROWS = generate_adversarial_rows(seed=2)
NUM_PARTS = 3
SQL_BY_STREAM = {
    bank.stream_daily_cash_flow: results_sql.DAILY_CASH_FLOW_SQL,
    bank.stream_latest_balance: results_sql.LATEST_BALANCE_SQL,
    bank.stream_transaction_features: results_sql.CASH_FLOW_FEATURES_SQL,
    decisions.stream_first_advance_cohort: results_sql.LIVE_COHORT_SQL,
    decisions.stream_outcome_monitor: results_sql.OUTCOME_COUNTS_SQL,
}
# Sources that each stream treats as static, so they must be complete before its first run.
STATIC_SOURCES_BY_STREAM = {
    bank.stream_transaction_features: ("advances", "loan_labels"),
    decisions.stream_outcome_monitor: ("score_log",),
    decisions.stream_advance_scoring: tuple(set(INPUT_ROWS) - {"advances"}),
}


def write_input_part(base_dir, part, job) -> str:
    for name, rows in INPUT_ROWS.items():
        path = base_dir / "in" / f"{name}.parquet" / f"part-{part}.parquet"
        if name not in STATIC_SOURCES_BY_STREAM.get(job, ()):
            write_rows(path, name, rows[part::NUM_PARTS])
        elif part == 0:
            write_rows(path, name, rows)
    return str(base_dir / "in")


@pytest.mark.parametrize("job", SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_exactly_once_after_failures_before_and_after_commit(spark, tmp_path, job):
    output = str(tmp_path / "out")
    job(spark, write_input_part(tmp_path, 0, job), output)
    for part, fail_after_commit in [(1, False), (2, True)]:
        source = write_input_part(tmp_path, part, job)
        with stop_at_record(1, fail_after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, source, output, files_per_batch=1)
    expected = run_sql(source, SQL_BY_STREAM[job])
    assert_same_rows(job(spark, source, output, files_per_batch=1), expected)
    assert_same_rows(job(spark, source, output), expected)


def test_ingest_appends_exactly_once_and_records_quarantine_reasons(spark, tmp_path):
    job = bank.stream_shard_ingest
    output = tmp_path / "out"
    for part in range(NUM_PARTS):
        source = write_input_part(tmp_path, part, job)
        job(spark, source, str(output), files_per_batch=1)
        # Simulate a crash between writing the last micro-batch and committing it to the checkpoint.
        latest_commit = max(output.glob("ingest/_progress/commits/[0-9]"))
        for path in latest_commit.parent.glob(f"*{latest_commit.name}*"):
            path.unlink()
    assert_same_rows(
        job(spark, source, str(output)), run_sql(source, results_sql.SHARD_INGEST_SQL)
    )

    tables = bank.IngestedTransactions(spark, str(output))
    valid_df = tables.good()
    quarantined_df = tables.quarantined()
    input_df = Exports(spark, source).transactions.drop("shard")
    assert_same_rows(
        valid_df.drop("month"), input_df.dropna(subset=["user_id", "txn_date"])
    )
    assert_same_rows(
        quarantined_df.drop("reason"),
        input_df.filter("user_id IS NULL OR txn_date IS NULL"),
    )
    assert {(row.user_id is None, row.reason) for row in quarantined_df.collect()} == {
        (True, "no_user"),
        (False, "no_date"),
    }
    assert len(list(output.glob("ingest/table=transactions/month=*"))) > 12


def test_stream_discovers_new_shard_on_restart(spark, tmp_path):
    rows = [row for row in INPUT_ROWS["bank_transactions"] if row[2]][:10]
    source = write_exports(tmp_path / "in", bank_transactions=rows)
    output = str(tmp_path / "out")
    bank.stream_daily_cash_flow(spark, source, output)
    write_rows(
        tmp_path / "in" / "bank_transactions_3.parquet", "bank_transactions", rows[:4]
    )
    daily_rows = bank.stream_daily_cash_flow(spark, source, output).collect()
    assert sum(row.txn_rows for row in daily_rows) == 14


def test_scoring_pins_model_version_and_scores_each_advance_once(
    spark, tiny_exports, tmp_path
):
    job = decisions.stream_advance_scoring
    output = str(tmp_path / "out")
    dataset = load_dataset(Exports(spark, tiny_exports))
    model_store = ModelStore(spark, output)
    first_model, second_model = (
        RepaymentModel.fit(
            dataset.train, dataset.features, TreeSettings(n_estimators=num_trees)
        )
        for num_trees in (3, 1)
    )
    model_store.save(first_model)
    job(spark, write_input_part(tmp_path, 0, job), output)
    model_store.save(second_model)
    with stop_at_record(1, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, write_input_part(tmp_path, 1, job), output)
    source = write_input_part(tmp_path, 2, job)

    exports = Exports(spark, source)
    batch_df = score_advances(
        first_model,
        load_history_events(exports),
        get_underwritten_advances(exports.advances),
    )
    assert_same_rows(job(spark, source, output), batch_df)


@pytest.mark.parametrize(
    "job", [*SQL_BY_STREAM, bank.stream_shard_ingest], ids=lambda job: job.__name__
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    for name, rows in INPUT_ROWS.items():
        (tmp_path / f"{name}.parquet").mkdir()
        if name in STATIC_SOURCES_BY_STREAM.get(job, ()):
            write_rows(tmp_path / f"{name}.parquet" / "all.parquet", name, rows)
    assert job(spark, str(tmp_path)).collect() == []


def test_rejects_files_missing_required_columns(spark, tmp_path):
    write_rows(tmp_path / "balances.parquet", "applications", [(1, None)])
    with pytest.raises(
        SourceError, match="balances lacks the columns updated_at, available"
    ):
        bank.stream_latest_balance(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (bank.stream_transaction_features, "bank_transactions"),
        (decisions.stream_first_advance_cohort, "loan_labels"),
        (decisions.stream_outcome_monitor, "loan_labels"),
        (decisions.stream_advance_scoring, "advances"),
    ],
)
def test_small_batch_scans_only_one_bucket(spark, tmp_path, monkeypatch, job, streamed):
    rows = generate_learnable_rows(users=300)
    output = str(tmp_path / "out")
    late_row = rows[streamed].pop()
    bucket_counts = []
    original_scan = ClusteredTable._scan

    def spy_scan(table, schema, folders):
        df = original_scan(table, schema, folders)
        scanned_dirs = {Path(file).parent for file in df.inputFiles()}
        bucket_counts.append(
            (len(scanned_dirs), len(list(Path(table.path).glob("version=*/bucket=*"))))
        )
        return df

    with session_settings(spark, {BUCKET_ROWS_CONF_KEY: "50"}):
        job(spark, write_exports(tmp_path / "in", **rows), output)
        source = str(tmp_path / "in")
        write_rows(
            tmp_path / "in" / f"{streamed}.parquet" / "late.parquet",
            streamed,
            [late_row],
        )
        with monkeypatch.context() as patch, stop_at_record(1, after=True):
            patch.setattr(ClusteredTable, "_scan", spy_scan)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, source, output)
    assert bucket_counts and all(
        scanned == 1 and total >= 8 for scanned, total in bucket_counts
    )
    if job in SQL_BY_STREAM:
        assert_same_rows(
            job(spark, source, output), run_sql(source, SQL_BY_STREAM[job])
        )
    else:
        scored_df = job(spark, source, output).filter(f"advance_id = {late_row[0]}")
        assert scored_df.first().pre_txn_count == 6


def test_stream_compares_string_timestamps_in_utc_using_source_column_name(
    spark, tmp_path
):
    advances = [(1, 1, "", datetime(2024, 1, 10, 12))]
    labels = [(1, True)]
    source = write_exports(
        tmp_path, advances=advances, loan_labels=labels, applications=[(1,)]
    )
    dates_by_shard = {
        "west": ["2024-01-10T10:00:00-05:00", "2024-01-10T06:59:00-05:00", ""],
        "local": ["10.01.2024 11:00", "10.01.2024 12:00", "09.01.2024 01:00"],
    }
    for name, dates in dates_by_shard.items():
        columns = {
            "id": [*"abc"],
            "user_id": [1] * 3,
            "date": dates,
            "amount": [1.0] * 3,
        }
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    layout = Layout(
        source, shards=tuple(dates_by_shard), time_formats={"local": "dd.MM.yyyy HH:mm"}
    )
    timing_df = bank.stream_history_timing(spark, layout).drop(
        "user_id", "underwritten_at"
    )
    assert sorted(timing_df.collect()) == [
        ("applications", 1, 0, None, None),
        ("local", 3, 2, datetime(2024, 1, 9, 1), datetime(2024, 1, 10, 11)),
        ("west", 3, 1, datetime(2024, 1, 10, 11, 59), datetime(2024, 1, 10, 11, 59)),
    ]
    missing_shard_layout = replace(layout, shards=("west", "absent"))
    assert (
        bank.stream_transaction_features(spark, missing_shard_layout)
        .first()
        .pre_txn_count
        == 1
    )
    with pytest.raises(StreamingQueryException, match="Malformed time"):
        bank.stream_history_timing(spark, Layout(source, shards=("local",)))
