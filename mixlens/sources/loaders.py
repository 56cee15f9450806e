"""Loading raw feed files into month-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixlens import schemas
from mixlens.functions.periods import month_key
from mixlens.operators.population import align_external
from mixlens.sources.tables import read_table

LEDGER_TABLE = schemas.StructType(list(schemas.LEDGER.fields) + [schemas.StructField("month_key", schemas.StringType())])
EXTERNAL_TABLE = schemas.StructType(
    [f for f in schemas.LEDGER.fields if f.name != "loaded_at"]
    + [
        schemas.StructField("memo", schemas.StringType()),
        schemas.StructField("loaded_at", schemas.TimestampNTZType()),
        schemas.StructField("month_key", schemas.StringType()),
    ]
)


def _write_by_month(df: DataFrame, target: str) -> None:
    # The whole table is rewritten: a rerun replaces the stored rows instead of adding to them.
    df.write.mode("overwrite").partitionBy("month_key").parquet(target)


def load_ledger_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read ledger files with the declared schema (checked per file) into a month-partitioned table."""
    ledger = read_table(spark, source, schemas.LEDGER, verify=True)
    _write_by_month(ledger.withColumn("month_key", month_key("created_at")), target)
    return spark.read.schema(LEDGER_TABLE).parquet(target)


def load_external_feed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the partner feed, align it to the ledger's columns, keep ``memo``, store by month."""
    external = read_table(spark, source, schemas.EXTERNAL, verify=True)
    aligned = align_external(external, keep=("memo", "loaded_at"))
    _write_by_month(aligned.withColumn("month_key", month_key("created_at")), target)
    return spark.read.schema(EXTERNAL_TABLE).parquet(target)
