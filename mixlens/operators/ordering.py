"""Positions in a total order without gathering all rows into one task.

Rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed so that its partitions are fixed, the rows per partition are
counted (one small row per partition), and each row's position is its
partition's offset plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list, name: str = "position", keys=()) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``keys`` group.

    ``order`` must be total within a group.  Group offsets come from one
    count per group, a frame as small as the number of groups.
    """
    keys = list(keys)
    ensure_checkpoint_dir(df.sparkSession)
    # Persist first so the checkpoint is written from one sort, not a second one.
    sorted_rows = df.orderBy(*[F.col(k) for k in keys], *order).persist()
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    position = F.col("_offset") + F.expr(f"_id & {_LOW_BITS}") + 1
    placed = tagged.join(F.broadcast(offsets), "_part").withColumn("_global", position)
    if keys:
        groups = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        group_offsets = groups.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_group_offset"))
        placed = placed.join(F.broadcast(group_offsets), keys).withColumn("_global", F.col("_global") - F.col("_group_offset"))
        placed = placed.drop("_group_offset")
    return placed.withColumn(name, F.col("_global").cast("long")).drop("_part", "_id", "_offset", "_global")
