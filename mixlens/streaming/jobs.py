"""Streaming jobs over the ledger and partner feeds.

Feeds are read as file streams with their declared schemas; files are
picked up in arrival order.  Progress (which files are done) lives in each
query's checkpoint folder.

The month report and the daily totals use ``foreachBatch``: each micro-batch
is reduced to partial sums that are stored under its number, so a replayed
batch overwrites its own sums instead of adding to them.  Sums of several
batches are merged as they pile up.  The months a batch touched are then
added up again and replaced in the output table, which is how late rows
update a closed month.  The late-row monitor keeps its per-month counts in
Spark's state store, and the deduplication adds each batch to a table keyed
by entry id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens import schemas
from mixlens.functions.periods import month_key
from mixlens.operators.audits import is_late
from mixlens.operators.population import align_external, code_external, code_ledger, with_period
from mixlens.operators.usage import MEASURES, usage_by_user, with_user_attributes
from mixlens.plans.jobs import keyed_table, read_report
from mixlens.plans.report import report_from_usage
from mixlens.sources.batch_log import BatchLog
from mixlens.sources.sinks import replace_partitions

LEDGER_STREAM_COLUMNS = [f.name for f in schemas.LEDGER.fields]


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint, its partials and its output table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a directory or a glob pattern.  A single ``.parquet``
    file is turned into a pattern that matches exactly that file (its last
    letter as a one-letter character class).
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _file_stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def ledger_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The ledger feed as a stream: a folder that receives files, or one file."""
    return _file_stream(spark, schemas.LEDGER, path, max_files)


def external_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The partner feed as a stream: a folder that receives files, or one file."""
    return _file_stream(spark, schemas.EXTERNAL, path, max_files)


def feed_stream(spark: SparkSession, ledger_path: str, external_path: str, max_files: int | None = None) -> DataFrame:
    """Both feeds as one stream with the ledger's columns and a ``source`` column."""
    ledger = ledger_stream(spark, ledger_path, max_files).select(F.lit("ledger").alias("source"), *LEDGER_STREAM_COLUMNS)
    external = align_external(external_stream(spark, external_path, max_files), keep=("loaded_at",)).select(
        F.lit("external").alias("source"), *LEDGER_STREAM_COLUMNS
    )
    return ledger.unionByName(external)


def code_batch(batch: DataFrame, requests: DataFrame) -> DataFrame:
    """Refined codes for a micro-batch of both feeds."""
    ledger = code_ledger(batch.where(F.col("source") == "ledger").drop("source"), requests)
    external = code_external(batch.where(F.col("source") == "external").drop("source"))
    return ledger.unionByName(external)


def _add_sums(spark: SparkSession, rows: DataFrame, folder: str, schema, batch_id: int) -> tuple[list[str], DataFrame | None]:
    """Store a batch's sums; returns the months that it touched and their sums over all batches so far."""
    measures = [f.name for f in schema.fields if f.name in MEASURES]
    keys = [name for name in schema.names if name not in measures]
    log = BatchLog(spark, folder, schema, lambda sums: sums.groupBy(keys).agg(*[F.sum(m).alias(m) for m in measures]), "month_key")
    rows = rows.persist()
    try:
        months = sorted(row[0] for row in rows.select("month_key").distinct().collect())
        log.add(rows, batch_id + 1)
    finally:
        rows.unpersist()
    return months, log.read(batch_id + 1, F.col("month_key").isin(months)) if months else None


def _run(query_builder, folders: StreamFolders, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", folders.checkpoint)
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_month_report(spark: SparkSession, feed: DataFrame, requests: DataFrame, users: DataFrame, catalog: DataFrame, folders: StreamFolders, trigger_once: bool = True):
    """Keep the month-partitioned combination report current as rows stream in.

    Each batch stores its (month, user, code) sums; every month it touched
    is rebuilt from the month's stored sums and replaced.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        coded = with_period(code_batch(batch, requests), "month")
        sums = usage_by_user(coded).withColumn("month_key", month_key("period_start"))
        months, usage = _add_sums(spark, sums, folders.partials, USAGE_SUMS, batch_id)
        if not months:
            return
        report = report_from_usage(with_user_attributes(usage.drop("month_key"), users), catalog)
        replace_partitions(report, folders.output, "month_key", months)

    return _run(feed.writeStream.foreachBatch(process), folders, trigger_once)


def stream_daily_feature_totals(spark: SparkSession, feed: DataFrame, requests: DataFrame, folders: StreamFolders, trigger_once: bool = True):
    """Per (day, code) rows and volumes, updated as rows stream in; late rows update their day."""

    def process(batch: DataFrame, batch_id: int) -> None:
        coded = code_batch(batch, requests).where(F.col("code").isNotNull())
        sums = coded.groupBy(F.to_date("created_at").alias("day"), "code").agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount").alias("net_volume"),
            F.sum(F.abs("amount")).alias("abs_volume"),
        ).withColumn("month_key", month_key("day"))
        months, totals = _add_sums(spark, sums, folders.partials, DAILY_TOTALS, batch_id)
        if not months:
            return
        replace_partitions(totals, folders.output, "month_key", months)

    return _run(feed.writeStream.foreachBatch(process), folders, trigger_once)


def stream_late_rows(spark: SparkSession, feed: DataFrame, folders: StreamFolders, trigger_once: bool = True):
    """Running count and volume of rows that arrive after their month closed, per month.

    The counts live in the state store (one row per month); each batch
    rewrites the small result table, which lists every month that needs a
    backfill.
    """
    late = (
        feed.where(is_late())
        .groupBy(month_key("created_at").alias("month_key"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("late_rows"),
            F.sum(F.abs("amount")).cast("decimal(38,4)").alias("late_abs_volume"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folders.output)

    return _run(late.writeStream.outputMode("complete").foreachBatch(publish), folders, trigger_once)


def stream_ledger_dedupe(spark: SparkSession, ledger: DataFrame, folders: StreamFolders, trigger_once: bool = True):
    """One row per entry id, the first delivery (smallest ``loaded_at``) winning.

    Each batch is added to the keyed table; ids already stored stay unless
    the batch brings an earlier delivery.  Re-running a batch replaces what
    it stored.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        first_deliveries(spark, folders).add(batch, batch_id + 1)

    return _run(ledger.writeStream.foreachBatch(process), folders, trigger_once)


def first_deliveries(spark: SparkSession, folders: StreamFolders) -> BatchLog:
    """The table that ``stream_ledger_dedupe`` keeps."""
    return keyed_table(spark, folders.output, schemas.LEDGER, keep="earliest")


def read_month_report(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_report(spark, folders.output)


DAILY_TOTALS = schemas.StructType(
    [
        schemas.StructField("day", schemas.DateType()),
        schemas.StructField("code", schemas.CODE),
        schemas.StructField("tx_count", schemas.LongType()),
        schemas.StructField("net_volume", schemas.DecimalType(38, 4)),
        schemas.StructField("abs_volume", schemas.DecimalType(38, 4)),
        schemas.StructField("month_key", schemas.StringType()),
    ]
)

USAGE_SUMS = schemas.StructType(
    [
        schemas.StructField("period_start", schemas.DateType()),
        schemas.StructField("user_key", schemas.LongType()),
        schemas.StructField("code", schemas.CODE),
        schemas.StructField("tx_count", schemas.LongType()),
        schemas.StructField("net_volume", schemas.DecimalType(38, 4)),
        schemas.StructField("abs_volume", schemas.DecimalType(38, 4)),
        schemas.StructField("balance_sum", schemas.DecimalType(38, 4)),
        schemas.StructField("balance_count", schemas.LongType()),
        schemas.StructField("month_key", schemas.StringType()),
    ]
)
