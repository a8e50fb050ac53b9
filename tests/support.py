"""Result comparison helpers and single-node reference implementations of the metrics."""

import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitscore.operators.skew import SKEWED_KEY_SETTING
from pitscore.sources.journal import Journal
from pitscore.sources.tables import BUCKET_ROWS_CONF_KEY
from tests.made_up import SCHEMAS

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SKEWED_KEY_SETTING: "50",
    BUCKET_ROWS_CONF_KEY: "50",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_record(number: int, after: bool = False):
    """Simulate a crash just before, or just after, the job commits its nth journal record."""
    original_add = Journal.add
    call_counter = itertools.count(1)

    def add_or_stop(journal, record):
        should_stop = next(call_counter) == number
        if after or not should_stop:
            original_add(journal, record)
        if should_stop:
            raise Stopped

    with mock.patch.object(Journal, "add", add_or_stop):
        yield


def run_sql(exports_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(exports_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return conn.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    float_mask = [pa.types.is_floating(column.type) for column in table.schema]

    def sort_key(row):
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded_values = [
            f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
        ]
        return exact_values, rounded_values

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def reference_average_precision(labels, scores) -> float:
    """Return the mean precision, using each positive's score as an inclusive threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = np.sort(scores[labels == 1])
    if not len(positive_scores):
        return 0.0
    approved_counts = len(scores) - np.searchsorted(np.sort(scores), positive_scores)
    return float(
        np.mean(
            (len(positive_scores) - np.searchsorted(positive_scores, positive_scores))
            / approved_counts
        )
    )
