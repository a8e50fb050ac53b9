"""Test parsing of free-text amounts and disbursement times. All inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from pitscore.plans.advances import clean_advance_amounts, parse_disbursement_times
from tests.made_up import write_exports

AMOUNT_CASES = {
    "$1,250.50": 1250.5,
    "-$25": 25,
    "USD 40": 40,
    "5.": 5,
    ".5": 0.5,
    "1e3": 13,
    "$ 75.00\n": 75,
    "0" * 500 + "7": 7,
    "$20.00.": None,
    "n/a": None,
    "NaN": None,
    "＄５０": None,
    ".": None,
    "9" * 400: None,
    "": None,
    None: None,
}

DECISION_TIME = datetime(2024, 1, 10, 12)
MALFORMED = ("malformed", None, None)
DISBURSEMENT_CASES = {
    "2024-01-10 12:00:00": ("ok", DECISION_TIME, 0),
    "2024-01-10 11:00:00": ("ok", datetime(2024, 1, 10, 11), -1),
    "2024-01-09 12:00:00": ("ok", datetime(2024, 1, 9, 12), -1),
    " 2024-01-11T11:59:59.999999 ": (
        "ok",
        datetime(2024, 1, 11, 11, 59, 59, 999999),
        0,
    ),
    "2024-01-11T12:00:00.5": ("ok", datetime(2024, 1, 11, 12, 0, 0, 500000), 1),
    "2024-02-29": ("ok", datetime(2024, 2, 29), 49),
    "2024-03-10 02:30:00": ("ok", datetime(2024, 3, 10, 2, 30), 59),
    "0001-01-01": ("ok", datetime.min, (datetime.min - DECISION_TIME).days),
    "1582-10-10": (
        "ok",
        datetime(1582, 10, 10),
        (datetime(1582, 10, 10) - DECISION_TIME).days,
    ),
    "0000-01-01": MALFORMED,
    "2023-02-29": MALFORMED,
    "2024-1-10": MALFORMED,
    "2024-01-10 12:00": MALFORMED,
    "2024-01-10 24:00:00": MALFORMED,
    "2024-01-10 12:00:60": MALFORMED,
    "2024-01-10 12:00:00.": MALFORMED,
    "2024-01-10 12:00:00.1234567": MALFORMED,
    "2024-01-10T12:00:00Z": MALFORMED,
    "2024-01-10\n": MALFORMED,
    "\t2024-01-10": MALFORMED,
    "２０２４-01-10": MALFORMED,
    "pending": MALFORMED,
    "  ": ("missing", None, None),
    "": ("missing", None, None),
    None: ("missing", None, None),
}


def test_cleans_advance_amounts(spark, tmp_path):
    source = write_exports(
        tmp_path, advances=[(n, 1, text) for n, text in enumerate(AMOUNT_CASES)]
    )
    cleaned_rows = clean_advance_amounts(spark, source).collect()
    assert {row.amount_text: row.amount for row in cleaned_rows} == AMOUNT_CASES


def write_disbursement_exports(base_dir, raw_times):
    return write_exports(
        base_dir,
        advances=[(n, 1, "", DECISION_TIME, t) for n, t in enumerate(raw_times)],
    )


def test_parses_disbursement_times(spark, tmp_path):
    parsed_df = parse_disbursement_times(
        spark, write_disbursement_exports(tmp_path, DISBURSEMENT_CASES)
    )
    rows = parsed_df.orderBy("request_id").drop("request_id").toArrow().to_pylist()
    assert (
        dict(zip(DISBURSEMENT_CASES, (tuple(row.values()) for row in rows)))
        == DISBURSEMENT_CASES
    )


def test_strict_mode_fails_on_malformed_but_not_on_missing_text(spark, tmp_path):
    valid_source = write_disbursement_exports(
        tmp_path / "fine", ["2024-01-10", "", None]
    )
    assert parse_disbursement_times(spark, valid_source, strict=True).count() == 3
    malformed_source = write_disbursement_exports(
        tmp_path / "broken", ["2024-01-10", "pending"]
    )
    with pytest.raises(SparkRuntimeException, match="advance 1: pending"):
        parse_disbursement_times(spark, malformed_source, strict=True).count()
