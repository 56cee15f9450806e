"""Physical plans: pushed filters, pruned columns, no Python in the hot path."""

import os

import pytest
from mixlens.plans import queries as q


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, data_root):
    # Print whole pushed-filter lists instead of the first 100 characters.
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_window_reaches_every_fact_scan(spark, folder):
    plan = physical(q.combination_breakdowns(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    fact_scans = [s for s in scans if "ledger_entries" in s or "external_entries" in s]
    assert fact_scans
    for scan in fact_scans:
        pushed = scan[scan.index("PushedFilters"):]
        assert "GreaterThanOrEqual(created_at,2024-01-01T00:00)" in pushed
        assert "LessThan(created_at,2024-02-01T00:00)" in pushed


def test_scans_read_only_needed_columns(spark, folder):
    plan = physical(q.combination_breakdowns(spark, folder))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "external_entries" in line:
            assert "memo" not in line and "loaded_at" not in line


@pytest.mark.parametrize(
    "name",
    ["combination_breakdowns", "user_month_combinations", "feature_pair_lift", "exact_set_cohort", "unknown_user_audit"],
)
def test_no_python_evaluation(spark, folder, name):
    plan = physical(getattr(q, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_request_lookup_only_for_transfer_rows(spark, folder):
    plan = physical(q.report_transactions(spark, folder))
    lookups = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_entries" in line]
    assert any("EqualTo(feature_type,1)" in line or "In(feature_type, [1])" in line for line in lookups)


@pytest.mark.parametrize("name", ["combination_breakdowns", "user_month_combinations", "month_close_restatement", "feature_first_use_lag"])
def test_each_feed_is_read_once_and_summed_before_any_join(spark, folder, name):
    lines = physical(getattr(q, name)(spark, folder)).splitlines()
    for feed in ("ledger_entries", "external_entries"):
        assert sum("FileScan parquet" in line and feed in line for line in lines) == 1
    feed = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "ledger_entries" in line)
    above = [line for line in lines[:feed] if "Join" in line or "HashAggregate" in line or "SortAggregate" in line]
    assert "Aggregate" in above[-1] and "partial" in above[-1]
