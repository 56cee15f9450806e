"""Anonymising stored feeds, on the small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

from mixlens.plans import closed_accounts
from mixlens.plans.report import full_report
from mixlens.sources.tables import Tables
from tests import fixtures


def stored_tables(spark, target, tables):
    feeds = {source: closed_accounts.read_stored(spark, target, source).drop("month_key") for source in closed_accounts.STORED}
    return Tables(**feeds, users=tables.users, requests=tables.requests, catalog=tables.catalog)


def test_closed_accounts_leave_no_key_and_reports_stay_the_same(spark, scratch):
    tables = fixtures.tables(spark)
    target = f"{scratch}/feeds"
    closed_accounts.store_feeds(tables, target)
    before = sorted(map(str, full_report(tables, "2023-03-01", "2023-03-23").collect()))
    assert closed_accounts.anonymise(spark, target, tables.users)["ledger"] == ["202303"]  # of user 99 alone
    rows = closed_accounts.stored_rows(spark, target)
    assert rows.where("source = 'ledger'").count() == tables.ledger.count()
    assert rows.where("source = 'ledger' and user_key is null").select("tx_id").collect() == [(13,)]
    assert sorted(map(str, full_report(stored_tables(spark, target, tables), "2023-03-01", "2023-03-23").collect())) == before
    assert not any(closed_accounts.anonymise(spark, target, tables.users).values())


def test_a_run_after_an_interrupted_one_finishes_it(spark, scratch, monkeypatch):
    tables = fixtures.tables(spark)
    users = tables.users.where("user_key not in (1, 4)")  # their rows lie in both feeds
    target = f"{scratch}/feeds"
    closed_accounts.store_feeds(tables, target)
    replace, calls = closed_accounts.replace_partitions, []

    def stop_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(closed_accounts, "replace_partitions", stop_at_the_second)
    with pytest.raises(RuntimeError):
        closed_accounts.anonymise(spark, target, users)
    monkeypatch.undo()
    assert not closed_accounts.anonymise(spark, target, users)["ledger"]
    rows = closed_accounts.stored_rows(spark, target)
    assert rows.where(F.col("user_key").isin(1, 4, 99)).isEmpty()
    assert rows.count() == tables.ledger.count() + tables.external.count() + tables.archive.count()
