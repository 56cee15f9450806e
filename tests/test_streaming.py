"""Streaming jobs against their batch equivalents, across a stop and restart.

The test splits each feed into several files by load time, so the stream
sees them arrive one per trigger, including rows for months that closed
earlier.
"""

import os

import pytest
from pyspark.sql import functions as F

from mixlens import schemas
from mixlens.operators.audits import feed_rows, late_arrival_audit
from mixlens.plans.report import full_report
from mixlens.sources.tables import Tables
from mixlens.streaming import jobs as streams

PARTS = 4


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    """Odd tables (NULLs, repeats, late rows), each feed split into load-time slices."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="mixlens-stream-")
    tables = Tables.in_folder(spark, os.path.join(data_root, "odd"))
    for name, df in (("ledger", tables.ledger), ("external", tables.external)):
        loaded = F.unix_micros(F.col("loaded_at").cast("timestamp"))
        bounds = df.select(F.percentile_approx(loaded, [0.25, 0.5, 0.75]).alias("q")).first()["q"]
        edges = [float("-inf"), *bounds, float("inf")]
        for i in range(PARTS):
            lo, hi = edges[i], edges[i + 1]
            part = df.where((loaded > lo) & (loaded <= hi))
            part.coalesce(1).write.parquet(f"{folder}/{name}/slice={i}")
    return tables, folder


def _slices(folder, name, upto):
    return [f"{folder}/{name}/slice={i}" for i in range(upto)]


def _feed(spark, folder, landing, upto):
    """Expose the first ``upto`` slices to the stream as files in a landing folder."""
    for name in ("ledger", "external"):
        os.makedirs(f"{landing}/{name}", exist_ok=True)
        for i in range(upto):
            for file in os.listdir(f"{folder}/{name}/slice={i}"):
                if file.endswith(".parquet"):
                    link = f"{landing}/{name}/{i}-{file}"
                    if not os.path.exists(link):
                        os.symlink(f"{folder}/{name}/slice={i}/{file}", link)
    return streams.feed_stream(spark, f"{landing}/ledger", f"{landing}/external", max_files=1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_month_report_survives_restart(spark, feeds, scratch):
    tables, folder = feeds
    run = streams.StreamFolders(f"{scratch}/run")
    landing = f"{scratch}/landing"
    streams.stream_month_report(spark, _feed(spark, folder, landing, 2), tables.requests, tables.users, tables.catalog, run)
    streams.stream_month_report(spark, _feed(spark, folder, landing, PARTS), tables.requests, tables.users, tables.catalog, run)
    streamed = streams.read_month_report(spark, run).select(*schemas.REPORT_COLUMNS)
    batch = full_report(tables).select(*schemas.REPORT_COLUMNS)
    assert rows(streamed) == rows(batch)


def test_daily_totals_survive_restart(spark, feeds, scratch):
    tables, folder = feeds
    run = streams.StreamFolders(f"{scratch}/run")
    landing = f"{scratch}/landing"
    streams.stream_daily_feature_totals(spark, _feed(spark, folder, landing, 1), tables.requests, run)
    streams.stream_daily_feature_totals(spark, _feed(spark, folder, landing, PARTS), tables.requests, run)
    streamed = spark.read.schema(streams.DAILY_TOTALS).parquet(run.output).drop("month_key")
    from mixlens.operators.population import classify_features

    coded = classify_features(tables.ledger, tables.external, tables.requests).where(F.col("code").isNotNull())
    batch = coded.groupBy(F.to_date("created_at").alias("day"), "code").agg(
        F.count(F.lit(1)).cast("long").alias("tx_count"),
        F.sum("amount").cast("decimal(38,4)").alias("net_volume"),
        F.sum(F.abs("amount")).cast("decimal(38,4)").alias("abs_volume"),
    )
    assert rows(streamed) == rows(batch)


def test_late_row_monitor(spark, feeds, scratch):
    tables, folder = feeds
    run = streams.StreamFolders(f"{scratch}/run")
    landing = f"{scratch}/landing"
    streams.stream_late_rows(spark, _feed(spark, folder, landing, 3), run)
    streams.stream_late_rows(spark, _feed(spark, folder, landing, PARTS), run)
    streamed = spark.read.parquet(run.output)
    audit = late_arrival_audit(feed_rows(tables.ledger, tables.external)).where("late_rows > 0")
    assert rows(streamed) == rows(audit.select("month_key", "late_rows", "late_abs_volume"))


def test_ledger_dedupe_keeps_first_delivery(spark, feeds, scratch):
    tables, folder = feeds
    run = streams.StreamFolders(f"{scratch}/run")
    landing = f"{scratch}/landing"
    for upto in (2, PARTS):
        _feed(spark, folder, landing, upto)
        streams.stream_ledger_dedupe(spark, streams.ledger_stream(spark, f"{landing}/ledger", max_files=1), run)
    stored = streams.first_deliveries(spark, run).read()
    assert stored.count() == stored.select("tx_id").distinct().count() == tables.ledger.select("tx_id").distinct().count()
    first = tables.ledger.groupBy("tx_id").agg(F.min("loaded_at").alias("loaded_at"))
    assert rows(stored.select("tx_id", "loaded_at")) == rows(first)
