"""From user-level usage to combinations and their per-feature breakdowns.

A user's *combination* is the exact, sorted set of codes they used in a
period.  Users with the same set form one segment; a user of {A, B} does not
count towards {A}.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.text import join_codes

PERIOD = "period_start"


def attach_combination(usage: DataFrame, keys=(PERIOD,)) -> DataFrame:
    """Tag each (period, user, code) row with the user's combination and its size.

    A window over the user's rows replaces a self-join; a user has at most one
    row per code, so every window partition is small.
    """
    user = Window.partitionBy(*keys, "user_key")
    codes = F.array_sort(F.collect_set("code").over(user))
    return usage.withColumn("codes", codes).select(
        *usage.columns,
        join_codes("codes").alias("combination"),
        F.size("codes").cast("long").alias("feature_count"),
    )


def combination_feature_metrics(tagged: DataFrame, keys=(PERIOD,)) -> DataFrame:
    """Per (period, combination, code): users and the additive measures.

    Each user has one row per code, so counting rows counts distinct users.
    Ages repeat identically under every code of a combination.
    """
    aggregates = [
        F.count(F.lit(1)).alias("user_count"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("net_volume").alias("net_volume"),
        F.sum("abs_volume").alias("abs_volume"),
        F.sum("balance_sum").alias("balance_sum"),
        F.sum("balance_count").alias("balance_count"),
    ]
    if "age_days" in tagged.columns:
        aggregates += [
            F.sum("age_days").alias("age_days_sum"),
            F.sum("eligible").alias("age_users"),
        ]
    return tagged.groupBy(*keys, "combination", "feature_count", "code").agg(*aggregates)


def with_labels(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog label of each code (NULL when the code has none).

    Codes are matched whole.  The catalog is a small dimension; Spark sees
    its size and broadcasts it when that is cheaper.
    """
    return metrics.join(catalog.select("code", "label"), "code", "left")


def combination_totals(metrics: DataFrame, keys=(PERIOD,)) -> DataFrame:
    """One row per (period, combination) with totals and a code-ordered item array.

    The item array holds one struct per code, so it is bounded by the
    number of features, never by the number of transactions.
    """
    item_fields = ["code", "tx_count", "net_volume", "abs_volume", "balance_sum", "balance_count"]
    if "label" in metrics.columns:
        item_fields.append("label")
    aggregates = [
        F.max("feature_count").alias("feature_count"),
        F.max("user_count").alias("user_count"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("net_volume").alias("net_volume"),
        F.sum("abs_volume").alias("abs_volume"),
        F.sum("balance_sum").alias("balance_sum"),
        F.sum("balance_count").alias("balance_count"),
        F.array_sort(F.collect_list(F.struct(*item_fields))).alias("items"),
    ]
    if "age_days_sum" in metrics.columns:
        aggregates += [F.max("age_days_sum").alias("age_days_sum"), F.max("age_users").alias("age_users")]
    return metrics.groupBy(*keys, "combination").agg(*aggregates)
