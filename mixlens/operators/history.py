"""How users and combinations evolve across calendar months.

Everything starts from one user-level table: per (month, user) the exact
combination and the user's totals.  Month-over-month questions are then
equi-joins on (user, next month) or (combination, previous month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.periods import month_key
from mixlens.functions.text import join_codes
from mixlens.operators.scoring import shares


def user_month_combinations(usage: DataFrame) -> DataFrame:
    """Per (month, user): combination text, its size, rows, net and absolute volume.

    ``usage`` is (period_start, user_key, code, measures) of known users; a
    user's item list is bounded by the number of codes.
    """
    return usage.groupBy("period_start", "user_key").agg(
        join_codes(F.array_sort(F.collect_list("code"))).alias("combination"),
        F.count(F.lit(1)).cast("long").alias("feature_count"),
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.sum("net_volume").cast("decimal(38,4)").alias("net_volume"),
        F.sum("abs_volume").cast("decimal(38,4)").alias("abs_volume"),
    ).withColumn("month_key", month_key("period_start"))


def combination_size_distribution(umc: DataFrame) -> DataFrame:
    """Users per (month, number of distinct codes) and their share of the month's users."""
    counts = umc.groupBy("month_key", "feature_count").agg(F.count(F.lit(1)).cast("long").alias("user_count"))
    shared = shares(counts, ["month_key"], {"user_count": "_share"})
    return shared.select(
        "month_key", "feature_count", "user_count", F.col("_share").cast("decimal(10,9)").alias("user_share")
    )


def feature_reach(usage: DataFrame) -> DataFrame:
    """Per (month, code): users who used it at all, their share of the month's users, rows and volume."""
    per_code = usage.groupBy("period_start", "code").agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.sum("abs_volume").cast("decimal(15,2)").alias("abs_volume"),
    )
    active = usage.groupBy("period_start").agg(F.count_distinct("user_key").cast("long").alias("_active"))
    joined = per_code.join(F.broadcast(active), "period_start")
    return joined.select(
        month_key("period_start").alias("month_key"),
        "code",
        "user_count",
        F.try_divide(F.col("user_count").cast("decimal(20,0)"), F.col("_active").cast("decimal(20,0)"))
        .cast("decimal(10,9)")
        .alias("user_share"),
        "tx_count",
        "abs_volume",
    )


def _next_month(key: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(key, "yyyyMM"), 1), "yyyyMM")


def combination_counts(umc: DataFrame) -> DataFrame:
    return umc.groupBy("month_key", "combination").agg(F.count(F.lit(1)).cast("long").alias("user_count"))


def combination_trend(umc: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Users per combination and month against the previous month, for months after ``first_month``."""
    counts = combination_counts(umc)
    own = Window.partitionBy("combination").orderBy("month_key")
    previous = F.when(_next_month(F.lag("month_key").over(own)) == F.col("month_key"), F.lag("user_count").over(own))
    joined = counts.withColumn("prev_user_count", previous).where((F.col("month_key") > first_month) & (F.col("month_key") <= last_month))
    change = F.try_divide(
        (F.col("user_count") - F.col("prev_user_count")).cast("double"), F.col("prev_user_count").cast("double")
    )
    return joined.select("month_key", "combination", "user_count", "prev_user_count", change.alias("change"))


def _followed(umc: DataFrame, last_month: str) -> DataFrame:
    """Each user-month before ``last_month`` with the user's combination in the next month, if any.

    A user's months are a few rows, and the next month is the following one of them, so nothing is joined.
    """
    own = Window.partitionBy("user_key").orderBy("month_key")
    follows = F.lead("month_key").over(own) == _next_month(F.col("month_key"))
    rows = umc.select("month_key", "user_key", "combination", F.when(follows, F.lead("combination").over(own)).alias("next_combination"))
    return rows.where(F.col("month_key") < last_month)


def combination_transitions(umc: DataFrame, last_month: str) -> DataFrame:
    """Users per (month, combination, next month's combination or 'inactive')."""
    followed = _followed(umc, last_month)
    return followed.groupBy(
        F.col("month_key").alias("from_month"),
        F.col("combination").alias("from_combination"),
        F.coalesce("next_combination", F.lit("inactive")).alias("to_combination"),
    ).agg(F.count(F.lit(1)).cast("long").alias("user_count"))


def combination_retention(umc: DataFrame, last_month: str) -> DataFrame:
    """Share of a month's combination users who are active in the following month."""
    followed = _followed(umc, last_month)
    counts = followed.groupBy("month_key", "combination").agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.count("next_combination").cast("long").alias("retained"),
    )
    return counts.withColumn("retention_rate", F.col("retained") / F.col("user_count"))


def first_month_combinations(umc: DataFrame, users: DataFrame) -> DataFrame:
    """Combinations taken up by users in their sign-up month."""
    signups = users.select("user_key", F.date_format("registered_at", "yyyyMM").alias("month_key"))
    return (
        umc.join(signups, ["user_key", "month_key"], "inner")
        .groupBy("month_key", "combination")
        .agg(F.count(F.lit(1)).cast("long").alias("new_users"))
    )


def user_concentration(umc: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users by absolute volume per month and their share of the month's volume.

    The rank filter lets Spark keep only each partition's leaders before the
    shuffle (a per-group limit), so the full user list never meets in one task.
    """
    totals = umc.groupBy("month_key").agg(F.sum("abs_volume").alias("_total"))
    order = Window.partitionBy("month_key").orderBy(F.col("abs_volume").desc_nulls_last(), F.col("user_key").asc())
    leaders = umc.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return leaders.join(F.broadcast(totals), "month_key").select(
        "month_key",
        F.col("position").cast("int"),
        "user_key",
        "abs_volume",
        F.try_divide(F.col("abs_volume").cast("double"), F.col("_total").cast("double")).alias("share"),
    )
