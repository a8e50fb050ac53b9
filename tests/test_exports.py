"""Test export discovery, schema validation and type conversion."""

from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from pitscore.errors import SourceError
from pitscore.plans.advances import clean_advance_amounts, parse_disbursement_times
from pitscore.plans.features import feature_matrix
from pitscore.plans.loading import load_sources
from pitscore.sources.exports import Exports, ExportStreams, Layout


def write_columns(base_dir, name, **columns):
    pq.write_table(pa.table(columns), base_dir / f"{name}.parquet")


@pytest.mark.parametrize("role", ["advances", "labels", "applications", "balances"])
def test_error_names_missing_required_source(spark, empty_exports, role):
    with pytest.raises(SourceError, match="Required source elsewhere is missing"):
        load_sources(spark, Layout(empty_exports, **{role: "elsewhere"}))


def test_warns_once_per_missing_shard(spark, empty_exports, caplog):
    load_sources(spark, empty_exports)
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [
        ("bank_transactions_3",),
        ("bank_transactions_4",),
    ]


@pytest.mark.parametrize("reader", [Exports, ExportStreams])
def test_raises_when_all_shards_are_missing(spark, empty_exports, reader):
    with pytest.raises(SourceError, match="No transaction shard"):
        reader(
            spark, Layout(empty_exports, shards=("a", "b"))
        ).transactions.printSchema()


def test_labels_select_only_key_and_outcome_columns(spark, empty_exports):
    assert Exports(spark, empty_exports).labels.columns == [
        "advance_id",
        "repaid_full_30d",
    ]


def test_errors_name_missing_columns_and_type_mismatches(spark, tmp_path):
    write_columns(tmp_path, "applications", user_id=[1])
    write_columns(tmp_path, "loan_labels", advance_id=[1], repaid_full_30d=["yes"])
    exports = Exports(spark, str(tmp_path))
    with pytest.raises(SourceError, match="applications lacks the columns created_at"):
        exports.applications.count()
    with pytest.raises(
        SourceError, match="repaid_full_30d of source loan_labels .* not string"
    ):
        exports.labels.count()


def test_blank_timestamp_is_null_and_malformed_timestamp_raises(spark, tmp_path):
    write_columns(
        tmp_path, "applications", user_id=[1, 2, 3], created_at=["2024-01-01", " ", "?"]
    )
    applications_df = Exports(spark, str(tmp_path)).applications
    assert applications_df.where("user_id < 3").collect() == [
        (1, datetime(2024, 1, 1)),
        (2, None),
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed time"):
        applications_df.collect()


@pytest.mark.parametrize(
    ("time_format", "texts"),
    [
        (
            None,
            [
                "2024-03-10 02:30",
                "2024-03-10T02:30:00Z",
                " 2024-03-09T21:30:00.0-05:00 ",
            ],
        ),
        (
            None,
            [
                "2024-03-10T08:00+05:30",
                "2024-03-10T02:30Z",
                "2024-03-10 03:30:00 Europe/Paris",
            ],
        ),
        ("MM/dd/yyyy HH:mm", ["03/10/2024 02:30"]),
        (
            "d.M.yyyy H:mm[XXX]",
            ["10.3.2024 2:30", "10.3.2024 2:30Z", "10.3.2024 8:00+05:30"],
        ),
    ],
)
def test_parses_timestamps_to_utc_regardless_of_session_time_zone(
    spark, tmp_path, time_format, texts
):
    write_columns(tmp_path, "applications", user_id=[1] * len(texts), created_at=texts)
    layout = Layout(
        str(tmp_path), time_formats={"applications.created_at": time_format}
    )
    # This time falls in the session time zone's daylight saving gap.
    expected = [(1, datetime(2024, 3, 10, 2, 30))] * len(texts)
    assert Exports(spark, layout).applications.collect() == expected


def test_reads_exports_with_pandas_style_types(spark, tmp_path):
    noon = datetime(2024, 1, 10, 12)
    write_columns(
        tmp_path,
        "advances",
        request_id=["a-1", "a-2"],
        user_id=[1.0, float("nan")],
        amount=[1e7, 5.0],
        underwritten_at=pa.array([noon, noon], pa.timestamp("ns")),
        disbursed_at=pa.array([noon, None], pa.timestamp("ns")),
    )
    write_columns(
        tmp_path, "outcomes", advance_id=["a-1", "a-2"], repaid_full_30d=[1, 0]
    )
    write_columns(
        tmp_path,
        "applications",
        user_id=pa.array([1], pa.int32()),
        created_at=["2024-01-01 13:00"],
    )
    write_columns(
        tmp_path,
        "balances",
        user_id=[1, 1],
        updated_at=[datetime(2024, 1, day, 13, tzinfo=timezone.utc) for day in (8, 10)],
        available_balance=[80, 1],
        current_balance=[100, 1],
    )
    write_columns(
        tmp_path, "feed", id=["t"], user_id=[1], date=[date(2024, 1, 5)], amount=[-7.5]
    )
    layout = Layout(str(tmp_path), labels="outcomes", shards=("feed",))

    (row,) = feature_matrix(spark, layout).collect()
    assert row[:15] == (1, "a-1", 1, 1, 8, 8, 80, 100, 1, 1, -7.5, 7.5, 0, 5, 5)
    assert {r.amount for r in clean_advance_amounts(spark, layout).collect()} == {
        1e7,
        5.0,
    }
    assert {r.wait_days for r in parse_disbursement_times(spark, layout).collect()} == {
        0,
        None,
    }
