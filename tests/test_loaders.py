"""Loading raw files with declared schemas."""

import os

import pytest
from pyspark.sql import functions as F

from mixlens.sources.loaders import load_external_feed, load_ledger_files
from mixlens.sources.tables import SchemaMismatch


def test_ledger_load_keeps_every_row_and_reruns_cleanly(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "ledger_entries.parquet")
    target = f"{scratch}/ledger"
    first = load_ledger_files(spark, source, target)
    raw = spark.read.parquet(source)
    assert first.count() == raw.count()
    again = load_ledger_files(spark, source, target)
    assert again.count() == raw.count()
    assert sorted(map(str, again.drop("month_key").collect())) == sorted(map(str, raw.collect()))
    assert again.where(F.col("month_key") != F.date_format("created_at", "yyyyMM")).count() == 0


def test_external_memo_is_kept_exactly(spark, data_root, scratch):
    source = os.path.join(data_root, "odd", "external_entries.parquet")
    loaded = load_external_feed(spark, source, f"{scratch}/external")
    raw = spark.read.parquet(source)
    assert sorted(r["memo"] or "" for r in loaded.collect()) == sorted(r["memo"] or "" for r in raw.collect())
    assert loaded.where("resulting_balance is not null or is_offline is not null").count() == 0


def test_a_file_that_lacks_a_column_fails(spark, data_root, scratch):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "ledger_entries.parquet"))
    source = f"{scratch}/two files"
    rows.coalesce(1).write.parquet(source)
    assert load_ledger_files(spark, source, f"{scratch}/whole").count() == rows.count()
    rows.drop("amount").coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(SchemaMismatch, match="amount"):
        load_ledger_files(spark, source, f"{scratch}/out")


def test_wrong_schema_fails(spark, scratch):
    bad = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "tx_id long, created_at string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        load_ledger_files(spark, bad, f"{scratch}/out")
