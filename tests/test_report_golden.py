"""The combination report on hand-built March 2023 tables, against values derived by hand."""

from decimal import Decimal

import pytest

from mixlens.plans.report import full_report
from tests import fixtures

WINDOW = ("2023-03-01", "2023-03-23")

# Expected rows, keyed by combination (two decimals, numeric code order).
EXPECTED = {
    "1.00/2.12/15.00": dict(
        feature_count=3, avg_age="25.00", user_count=2, tx_count=7, abs_volume="405.01", net_volume="205.01",
        rank_users=1, rank_tx=1, rank_volume=1, composite_rank="1.000",
        user_share="0.400000000", tx_share="0.583333333", volume_share="0.818185491", composite_share="0.600506275",
        avg_ticket="57.86", avg_balance="122.14", tx_per_user="3.50", volume_per_user="202.51",
        tx_count_list="2/3/2", net_volume_list="300.00/-100.00/5.01", abs_volume_list="300.00/100.00/5.01",
        avg_balance_list="150.00/116.67/102.51", volume_per_user_list="150.00/50.00/2.51",
        tx_per_user_list="1.00/1.50/1.00", avg_ticket_list="150.00/33.33/2.51",
        tx_rate_list="0.29/0.43/0.29", volume_rate_list="0.74/0.25/0.01",
        combination_names="Bank Transfer (Deposit)/Card (POS|Online Tx.)/Cashback Reward",
    ),
    "1.00": dict(
        feature_count=1, avg_age=None, user_count=1, tx_count=2, abs_volume="50.00", net_volume="30.00",
        rank_users=2, rank_tx=2, rank_volume=2, composite_rank="2.000",
        user_share="0.200000000", tx_share="0.166666667", volume_share="0.101008060", composite_share="0.155891576",
        avg_ticket="25.00", avg_balance="35.00", tx_per_user="2.00", volume_per_user="50.00",
        tx_count_list="2", net_volume_list="30.00", abs_volume_list="50.00", avg_balance_list="35.00",
        volume_per_user_list="50.00", tx_per_user_list="2.00", avg_ticket_list="25.00",
        tx_rate_list="1.00", volume_rate_list="1.00", combination_names="Bank Transfer (Deposit)",
    ),
    "2.00/18.00": dict(
        feature_count=2, avg_age=None, user_count=1, tx_count=2, abs_volume="40.00", net_volume="-40.00",
        rank_users=2, rank_tx=2, rank_volume=3, composite_rank="2.333",
        user_share="0.200000000", tx_share="0.166666667", volume_share="0.080806448", composite_share="0.149157705",
        avg_ticket="20.00", avg_balance="5.00", tx_per_user="2.00", volume_per_user="40.00",
        tx_count_list="1/1", net_volume_list="-25.00/-15.00", abs_volume_list="25.00/15.00", avg_balance_list="5.00",
        volume_per_user_list="25.00/15.00", tx_per_user_list="1.00/1.00", avg_ticket_list="25.00/15.00",
        tx_rate_list="0.50/0.50", volume_rate_list="0.63/0.38",
        combination_names="Card (ATM Withdraw)/CityRingTravelCard Topup",
    ),
    "14.00": dict(
        feature_count=1, avg_age="40.00", user_count=1, tx_count=1, abs_volume="0.00", net_volume="0.00",
        rank_users=2, rank_tx=4, rank_volume=4, composite_rank="3.333",
        user_share="0.200000000", tx_share="0.083333333", volume_share="0.000000000", composite_share="0.094444444",
        avg_ticket="0.00", avg_balance=None, tx_per_user="1.00", volume_per_user="0.00",
        tx_count_list="1", net_volume_list="0.00", abs_volume_list="0.00", avg_balance_list=None,
        volume_per_user_list="0.00", tx_per_user_list="1.00", avg_ticket_list="0.00",
        tx_rate_list="1.00", volume_rate_list="0.00", combination_names="Bill Payment",
    ),
}


@pytest.fixture(scope="module")
def report(spark):
    rows = full_report(fixtures.tables(spark), *WINDOW).collect()
    return {row["combination"]: row.asDict() for row in rows}


def test_one_row_per_combination(report):
    assert sorted(report) == sorted(EXPECTED)
    assert {row["month_key"] for row in report.values()} == {"202303"}


@pytest.mark.parametrize("combination", sorted(EXPECTED))
def test_golden_values(report, combination):
    actual = report[combination]
    for column, expected in EXPECTED[combination].items():
        value = actual[column]
        if isinstance(value, Decimal):
            value = format(value, "f")
        assert value == expected, f"{combination} {column}: {value!r} != {expected!r}"


def test_user_counts_add_up_to_active_known_users(report):
    assert sum(r["user_count"] for r in report.values()) == 5


def test_volume_dominates_net(report):
    for row in report.values():
        assert row["abs_volume"] >= abs(row["net_volume"])
