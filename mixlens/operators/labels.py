"""Display names of combinations.

Whole-code labelling joins the catalog per code (see the report plan).  The
text-replacement mode reproduces the original report's behaviour: every
catalog code's two-decimal text is replaced wherever it occurs in the
combination text, parts of longer codes included, in ascending code order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_substring_names(rows: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Fold the catalog over each combination's text; the catalog stays in the plan as one sorted array."""
    entry = F.struct(F.col("code").cast("decimal(16,2)").alias("code"), F.col("label").alias("label"))
    entries = catalog.agg(F.array_sort(F.collect_list(entry)).alias("entries")).scalar()
    names = F.aggregate("_entries", F.col("combination"), lambda text, e: F.replace(text, e.code.cast("string"), e.label))
    return rows.withColumn("_entries", entries).withColumn(name, names).drop("_entries")
