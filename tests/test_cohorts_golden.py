"""Cohort checks on the hand-built tables, against values derived by hand."""

from decimal import Decimal

from mixlens.functions.periods import in_window, month_window
from mixlens.functions.taxonomy import LEDGER_CHECK_RULES
from mixlens.operators import cohorts
from mixlens.operators.population import code_ledger
from tests import fixtures

MARCH = ("2023-03-01", "2023-03-23")
AUGUST_2016 = month_window("201608")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_exact_set_on_raw_types(spark):
    ledger = fixtures.ledger_df(spark).where(in_window("created_at", *MARCH))
    got = one(cohorts.exact_set_cohort(ledger, "1/2/15"))
    assert got == dict(user_count=2, tx_count=7, net_volume=Decimal("205.0100"), abs_volume=Decimal("405.0100"))


def test_only_feature_18(spark):
    ledger = fixtures.ledger_df(spark).where(in_window("created_at", *MARCH))
    rows = {r["variant"]: r["user_count"] for r in cohorts.exclusive_user_counts(ledger, {"only_18": (18,), "only_9_21": (9, 21)}).collect()}
    assert rows == {"only_18": 2, "only_9_21": 0}


def test_single_feature_day(spark):
    t = fixtures.tables(spark)
    day = t.ledger.where(in_window("created_at", "2023-03-22", "2023-03-23"))
    got = one(cohorts.single_feature_day_cohort(code_ledger(day, t.requests, LEDGER_CHECK_RULES)))
    assert got == dict(user_count=1, net_volume=Decimal("30.0000"), tx_count=2, abs_net_volume=Decimal("30.0000"))


def test_exact_multiset(spark):
    t = fixtures.tables(spark)
    coded = code_ledger(t.ledger.where(in_window("created_at", *MARCH)), t.requests, LEDGER_CHECK_RULES)
    got = one(cohorts.exact_multiset_cohort(coded, "1.00/2.12/15.00"))
    assert got == dict(user_count=1, net_volume=Decimal("73.0000"), tx_count=3)


def test_archive_exact_sets(spark):
    archive = fixtures.archive_df(spark).where(in_window("created_at", *AUGUST_2016))
    assert one(cohorts.exact_set_cohort(archive, "3.00/8.00")) == dict(
        user_count=3, tx_count=6, net_volume=Decimal("44.0000"), abs_volume=Decimal("76.0000")
    )
    assert one(cohorts.exact_set_cohort(archive, "0.00/3.00/8.00")) == dict(
        user_count=1, tx_count=3, net_volume=Decimal("33.0000"), abs_volume=Decimal("49.0000")
    )


def test_archive_lifetime_scope(spark):
    archive = fixtures.archive_df(spark)
    assert one(cohorts.lifetime_exclusive_cohort(archive, *AUGUST_2016)) == dict(
        user_count=2, tx_count=3, net_volume=Decimal("0.0000"), abs_volume=Decimal("20.0000")
    )


def test_archive_mixed_scope(spark):
    archive = fixtures.archive_df(spark)
    assert one(cohorts.mixed_scope_cohort(archive, *AUGUST_2016)) == dict(
        user_count=2, tx_count=5, net_volume=Decimal("56.0000"), abs_volume=Decimal("86.0000")
    )


def test_empty_cohort_has_zero_counts_and_null_sums(spark):
    archive = fixtures.archive_df(spark).where(in_window("created_at", *AUGUST_2016))
    assert one(cohorts.exact_set_cohort(archive, "5.00/6.00")) == dict(
        user_count=0, tx_count=0, net_volume=None, abs_volume=None
    )


def test_users_by_feature_count(spark):
    archive = fixtures.archive_df(spark).where(in_window("created_at", *AUGUST_2016))
    assert [r["user_key"] for r in cohorts.users_by_feature_count(archive, 3).collect()] == [14]
