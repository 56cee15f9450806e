"""Month windows in any machine time zone, repeated codes, text labels, and churn, on small tables."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mixlens.functions.periods import in_window
from mixlens.operators.cohorts import users_with_all
from mixlens.operators.labels import with_substring_names
from mixlens.plans import queries as q


def test_window_bounds_ignore_the_machine_time_zone(spark):
    old = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        rows = spark.sql("SELECT timestamp_ntz'2024-01-01 00:00:00' AS t UNION ALL SELECT timestamp_ntz'2023-12-31 23:59:59'")
        kept = rows.where(in_window("t", "2024-01-01", "2024-02-01")).select(F.col("t").cast("string")).collect()
    finally:
        os.environ.pop("TZ") if old is None else os.environ.update(TZ=old)
        time.tzset()
    assert [r[0] for r in kept] == ["2024-01-01 00:00:00"]


def test_a_repeated_code_counts_once(spark):
    rows = spark.createDataFrame([(1, Decimal("1.00")), (1, Decimal("2.12")), (2, Decimal("1.00"))], "user_key long, code decimal(16,2)")
    assert [r[0] for r in users_with_all(rows, "1/1.00/2.12").collect()] == [1]


def test_text_labels_replace_codes_in_order_over_a_large_catalog(spark):
    catalog = spark.range(100, 12_000).select((F.col("id") / 1).cast("decimal(16,2)").alias("code"), F.lit("x").alias("label"))
    small = spark.createDataFrame([(Decimal("2.10"), "b"), (Decimal("1.00"), "a")], "code decimal(16,2), label string")
    names = spark.createDataFrame([("1.00/2.10/31.00",)], "combination string")
    labelled = with_substring_names(names, catalog.union(small), "names")
    assert labelled.first()["names"] == "a/b/3a"


def test_churn_compares_each_month_with_the_next(spark, monkeypatch):
    days = [dt.date(2023, 9, 1), dt.date(2023, 10, 1), dt.date(2024, 1, 1)]
    used = [(days[0], 1, 7), (days[1], 1, 7), (days[0], 1, 8), (days[1], 2, 8), (days[2], 1, 9)]
    usage = spark.createDataFrame(used, "period_start date, code int, user_key long")
    monkeypatch.setattr(q, "_tables", lambda *a: None)
    monkeypatch.setattr(q, "report_usage", lambda *a, **k: usage)
    found = {(r[0], r[1]): (r[2], r[3], r[4]) for r in q.feature_churn(spark, "").collect()}
    assert found == {("202309", 1): (2, 1, 0.5), ("202310", 1): (1, 1, 1.0), ("202310", 2): (1, 1, 1.0)}


def test_the_monthly_report_holds_each_month_s_own_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every, one = q.monthly_combination_report(spark, folder), q.combination_report(spark, folder)
    january = {tuple(r) for r in every.where("month_key = '202401'").select(one.columns).collect()}
    assert january == {tuple(r) for r in one.collect()}
    assert every.select("month_key").distinct().count() == 5


@pytest.mark.parametrize("codes", ["1.00/2.12", "1/1.00/2.12"])
def test_cohort_totals_accept_repeated_codes(spark, data_root, codes):
    assert q.cohort_totals(spark, f"{data_root}/sf0.01", codes).first()["user_count"] == 17
