"""The month-partitioned report table and keyed upserts.

Results are computed completely and checkpointed to the shared folder before
the target is touched, so a failed computation leaves the stored months as
they were.  Replacing a month uses Spark's partition overwrite; a requested
month without rows is overwritten with an empty partition, so it ends up
empty rather than keeping stale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.session import shared_path


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared checkpoint root and read it back.

    This cuts the lineage (a lost executor does not recompute the upstream)
    and gives later joins the table's real size.  Once the table is written,
    nothing reads the shuffles behind it, so Spark deletes their files at once
    instead of keeping those of a whole job.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    return spark.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, target: str, column: str, values, schema=None) -> None:
    """Replace the ``column=value`` partitions of ``target`` with the rows of ``df``.

    Partitions present in ``df`` are overwritten in one dynamic-overwrite
    job; requested values absent from ``df`` are overwritten with no rows.
    Other partitions are never touched.
    """
    values = [str(v) for v in values]
    staged = materialize(df.where(F.col(column).isin(values)))
    present = {str(row[0]) for row in staged.select(column).distinct().collect()}
    if present:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(target)
        )
    empty = staged.drop(column).limit(0)
    for value in sorted(set(values) - present):
        empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={value}")


def read_partitioned(spark: SparkSession, target: str, schema, column: str | None = None, values=None) -> DataFrame:
    """Read a partitioned table with its declared schema, pruned to ``values`` when given."""
    df = spark.read.schema(schema).parquet(target)
    if column is not None and values is not None:
        df = df.where(F.col(column).isin([str(v) for v in values]))
    return df


def merge_latest(existing: DataFrame | None, updates: DataFrame, key: str, order: str, keep: str = "latest") -> DataFrame:
    """Rows of ``existing`` and ``updates`` reduced to one per ``key``.

    ``keep='latest'`` keeps a row with the greatest ``order`` value,
    ``'earliest'`` one with the smallest.  Re-applying the same updates
    gives the same result.
    """
    rows = updates if existing is None else existing.unionByName(updates)
    direction = F.col(order).desc_nulls_last() if keep == "latest" else F.col(order).asc_nulls_last()
    ranked = rows.withColumn("_pick", F.row_number().over(Window.partitionBy(key).orderBy(direction)))
    return ranked.where(F.col("_pick") == 1).drop("_pick")
