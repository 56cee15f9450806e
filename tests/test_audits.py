"""Validation of ledger rows, on small rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from mixlens.operators.audits import validation_failures


@pytest.mark.parametrize("busiest", [1, 1000])
def test_rows_of_a_busy_user_are_checked_in_many_tasks(spark, busiest):
    columns = "tx_id long, loaded_at timestamp_ntz, user_key long, feature_type int, amount decimal(18,4)"
    ledger = spark.range(4000).select(
        F.col("id").alias("tx_id"),
        F.expr("timestamp_ntz'2024-01-01 10:00:00'").alias("loaded_at"),
        F.expr("case when id = 7 then null when id % 100 = 0 then 900 + id else 5 end").alias("user_key"),
        F.lit(1).alias("feature_type"),
        F.lit(1).cast("decimal(18,4)").alias("amount"),
    ).to(spark.createDataFrame([], columns).schema)
    users = spark.createDataFrame([(5,), (900,), (1000,)], "user_key long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = validation_failures(ledger, users, busiest=busiest).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    unknown = {i for i in range(0, 4000, 100)} - {0, 100}
    assert len(rows) == 4000
    assert {r["tx_id"]: r["rules"] for r in rows if r["rules"]} == {7: ["null_user"]} | {i: ["unknown_user"] for i in unknown}
    tasks = [r["task"] for r in rows]
    assert max(map(tasks.count, set(tasks))) < 2000
