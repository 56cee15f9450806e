"""Stored feeds in which the transactions of closed accounts can no longer be traced to a person.

The three feeds are stored as tables partitioned by month.  An account is closed when no account row has its key.  Its
transactions stay for the books, without the user and without the partner's free text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mixlens.functions.periods import month_key
from mixlens.sources.sinks import replace_partitions
from mixlens.sources.tables import DECLARED, Tables

STORED = {"ledger": "ledger_entries", "external": "external_entries", "archive": "ledger_archive"}


def store_feeds(tables: Tables, target: str) -> None:
    """Write the three feeds below ``target`` as they are; the folder must not hold them yet."""
    for source, name in STORED.items():
        getattr(tables, source).withColumn("month_key", month_key("created_at")).write.partitionBy("month_key").parquet(f"{target}/{name}.parquet")


def read_stored(spark: SparkSession, target: str, source: str) -> DataFrame:
    schema = StructType([*DECLARED[STORED[source]].fields, StructField("month_key", StringType())])
    return spark.read.schema(schema).parquet(f"{target}/{STORED[source]}.parquet")


def anonymise(spark: SparkSession, target: str, users: DataFrame) -> dict[str, list[str]]:
    """Take closed accounts' keys and memos out of the stored feeds; returns the months replaced in each.

    Only months that hold such rows are computed anew, and each is replaced as a whole.  So a second run finds nothing to do,
    and a run after an interrupted one does the months that are left.  Copies made on the way hold cleared rows only.
    """
    replaced = {}
    for source in STORED:
        rows = read_stored(spark, target, source)
        # A busy user is one row per month here, before the accounts are joined.
        owners = rows.where("user_key is not null").groupBy("user_key", "month_key").agg(F.lit(True).alias("is_closed"))
        closed = owners.join(users.select("user_key"), "user_key", "left_anti")
        months = sorted(row[0] for row in closed.select("month_key").distinct().collect())
        if months:
            marked = rows.where(F.col("month_key").isin(months)).join(closed, ["user_key", "month_key"], "left")
            cleared = {name: F.when(F.col("is_closed").isNull(), F.col(name)) for name in ("user_key", "memo") if name in rows.columns}
            replace_partitions(marked.withColumns(cleared).select(rows.columns), f"{target}/{STORED[source]}.parquet", "month_key", months)
        replaced[source] = months
    return replaced


def stored_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all three stored feeds; columns that a feed lacks are null."""
    feeds = [read_stored(spark, target, source).drop("month_key").withColumn("source", F.lit(source)) for source in STORED]
    rows = feeds[0].unionByName(feeds[1], allowMissingColumns=True).unionByName(feeds[2], allowMissingColumns=True)
    return rows.select(
        "source", "tx_id", "created_at", "user_key", "feature_type", "amount", "resulting_balance", "starting_request_id",
        "remittance_type", "card_tx_type", "is_offline", "memo", "loaded_at",
    )
