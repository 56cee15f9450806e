"""Reporting windows and the refinement rules."""

import datetime as dt
from decimal import Decimal

import pytest

from mixlens import schemas
from mixlens.functions.periods import month_keys, reporting_window
from mixlens.functions.taxonomy import REPORT_RULES, refine_code


@pytest.mark.parametrize(
    "as_of, start, end",
    [
        ("2023-03-23", "2023-03-01", "2023-03-23"),
        ("2023-03-02", "2023-03-01", "2023-03-02"),
        ("2024-03-01", "2024-02-01", "2024-03-01"),
        ("2024-01-01", "2023-12-01", "2024-01-01"),
    ],
)
def test_reporting_window(as_of, start, end):
    assert reporting_window(as_of) == (dt.date.fromisoformat(start), dt.date.fromisoformat(end))


def test_month_keys_cross_a_year():
    assert month_keys("202311", "202402") == ["202311", "202312", "202401", "202402"]


# feature_type, remittance, transfer direction, card subtype, offline flag -> expected code
CASES = [
    (7, 1, None, None, None, "7.10"),
    (7, 0, None, None, None, "7.20"),
    (32, 1, None, None, None, "32.10"),
    (32, 0, None, None, None, "32.20"),
    (1, None, 0, None, None, "1.00"),
    (1, None, 1, None, None, "1.10"),
    (2, None, None, 0, None, "2.00"),
    (2, None, None, 1, True, "2.11"),
    (2, None, None, 1, False, "2.12"),
] + [(2, None, None, k, None, f"2.{k}0") for k in range(2, 10)] + [
    (2, None, None, 1, None, "2.00"),  # unknown offline flag falls back to the raw type
    (1, None, None, None, None, "1.00"),  # no transfer direction
    (7, None, None, None, None, "7.00"),
    (2, None, None, 11, None, "2.00"),  # a subtype outside the rules
    (14, 1, 1, 1, True, "14.00"),  # subtypes on other types are ignored
    (None, 1, 1, 1, True, None),
]


def test_every_rule(spark):
    rows = [(i, *case[:5]) for i, case in enumerate(CASES)]
    df = spark.createDataFrame(
        rows,
        "i int, feature_type int, remittance_type int, bank_transfer_type int, card_tx_type int, is_offline boolean",
    )
    got = {r["i"]: r["code"] for r in df.select("i", refine_code(REPORT_RULES).alias("code")).collect()}
    for i, case in enumerate(CASES):
        expected = None if case[5] is None else Decimal(case[5])
        assert got[i] == expected, case
    assert df.select(refine_code(REPORT_RULES).alias("c")).schema["c"].dataType == schemas.CODE
