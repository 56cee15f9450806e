"""Approximate aggregates for dashboards: HyperLogLog distinct counts and
Greenwald-Khanna quantiles, both mergeable partial aggregates in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.periods import month_key


def daily_user_sketches(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """A sketch of the distinct users of each (day, code), which can be stored and merged into longer periods.

    A sketch has at most ``2**lg_k`` bytes, and its estimate a standard error of about ``0.83 / 2**(lg_k / 2)``.
    """
    rows = rows.where("user_key is not null and code is not null")
    return rows.groupBy(F.to_date("created_at").alias("day"), "code").agg(F.hll_sketch_agg("user_key", F.lit(lg_k)).alias("users"))


def approx_feature_reach(sketches: DataFrame) -> DataFrame:
    """Approximate distinct users per (month, code), merged from the days' sketches."""
    return sketches.groupBy(month_key("day").alias("month_key"), "code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("long").alias("user_count_approx")
    )


def approx_daily_active_users(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per day of ``created_at``."""
    return (
        rows.where(F.col("user_key").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.approx_count_distinct("user_key", rsd).cast("long").alias("active_users_approx"))
    )


def approx_amount_quantiles(rows: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |amount| per code; each is an observed value within n/accuracy ranks."""
    ticket = F.abs("amount")
    values = F.percentile_approx(ticket, list(quantiles), accuracy)
    named = ["p50", "p90", "p99"] if tuple(quantiles) == (0.5, 0.9, 0.99) else [f"q{q}" for q in quantiles]
    summary = (
        rows.where(F.col("amount").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), values.alias("_q"))
    )
    return summary.select("code", "n_rows", *[F.col("_q")[i].alias(name) for i, name in enumerate(named)])
