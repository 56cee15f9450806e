"""The combination report.

For one period (a calendar month, a month to date, or a day) users are
grouped by the exact set of codes they used.  Each combination gets its size,
users, transactions, volumes, mean age and balance, per-capita figures,
ranks and shares within the period, per-code breakdown lists and display
names.

Plan, with its shuffles::

    ledger (window) ∪ partner feed (window)
      → group by (period, user, raw types)   partial aggregation, shuffle
      → join requests                        on these sums; gives transfers their direction
      → group by (period, user, code)        partial aggregation, shuffle
      → join users                           on (user × code) rows
      → user's code set                      window per user, no shuffle
      → group by (period, combination, code) partial aggregation, shuffle
      → group by (period, combination)       one code-ordered item array
      → ranks (via value histograms) and shares (broadcast period totals)
      → render text and labels
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.decimals import count, money, ratio, round2, text2
from mixlens.functions.periods import month_key
from mixlens.functions.taxonomy import REPORT_RULES
from mixlens.functions.text import join_items
from mixlens.operators.combinations import (
    PERIOD,
    attach_combination,
    combination_feature_metrics,
    combination_totals,
    with_labels,
)
from mixlens.operators.population import window_filter, with_period
from mixlens.operators.scoring import competition_ranks, shares
from mixlens.operators.usage import usage_by_user, usage_of_feeds, with_user_attributes
from mixlens.schemas import REPORT_COLUMNS
from mixlens.sources.sinks import materialize

LIST_COLUMNS = [
    "tx_count_list",
    "net_volume_list",
    "abs_volume_list",
    "avg_balance_list",
    "volume_per_user_list",
    "tx_per_user_list",
    "avg_ticket_list",
]


def report_usage(tables, start=None, end=None, grain: str = "month", rules=REPORT_RULES, windows=None) -> DataFrame:
    """(period, user, code) usage of the report population, with user ages at the period start."""
    return with_user_attributes(windowed_usage(tables, start, end, grain, rules, windows), tables.users)


def windowed_usage(tables, start=None, end=None, grain: str = "month", rules=REPORT_RULES, windows=None, **settings) -> DataFrame:
    """Usage of all users, known or not, in ``[start, end)`` or in any of ``windows``; the window reaches both scans."""
    condition = window_filter(windows if windows is not None else ((start, end) if start is not None else None))
    ledger, external = (feed if condition is None else feed.where(condition) for feed in (tables.ledger, tables.external))
    return usage_of_feeds(ledger, external, tables.requests, grain, rules, **settings)


def usage_from_coded(coded: DataFrame, users: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate coded rows per (period, user, code), then keep known users and add ages."""
    usage = usage_by_user(with_period(coded, grain))
    return with_user_attributes(usage, users)


def combination_metrics(usage: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Per (period, combination, code) measures, optionally with catalog labels."""
    metrics = combination_feature_metrics(attach_combination(usage))
    return with_labels(metrics, catalog) if catalog is not None else metrics


def summary_columns(df: DataFrame) -> dict:
    """Combination-level columns 3 to 8 and 17 to 20 of the report, by name."""
    users = F.col("user_count")
    columns = {
        "feature_count": F.col("feature_count"),
        "user_count": users,
        "tx_count": F.col("tx_count"),
        "abs_volume": round2("abs_volume"),
        "net_volume": round2("net_volume"),
        "avg_ticket": ratio(money("abs_volume"), count("tx_count"), "decimal(15,2)"),
        "avg_balance": ratio(money("balance_sum"), count("balance_count"), "decimal(15,2)"),
        "tx_per_user": ratio(count("tx_count"), count(users), "decimal(15,2)"),
        "volume_per_user": ratio(money("abs_volume"), count(users), "decimal(15,2)"),
    }
    if "age_days_sum" in df.columns:
        # Mean of (days / 365.25) over eligible users, divided once.
        years = count("age_users") * F.lit(Decimal("365.25"))
        columns["avg_age"] = ratio(count("age_days_sum"), years, "decimal(15,2)")
    return columns


def _per_code(render) -> F.Column:
    return join_items(F.col("items"), render)


def breakdown_lists() -> dict:
    """The seven per-code lists, in the combination's code order."""
    users = F.col("user_count")
    return {
        "tx_count_list": _per_code(lambda x: x["tx_count"].cast("string")),
        "net_volume_list": _per_code(lambda x: text2(x["net_volume"])),
        "abs_volume_list": _per_code(lambda x: text2(x["abs_volume"])),
        "avg_balance_list": _per_code(lambda x: text2(ratio(money(x["balance_sum"]), count(x["balance_count"])))),
        "volume_per_user_list": _per_code(lambda x: text2(ratio(money(x["abs_volume"]), count(users)))),
        "tx_per_user_list": _per_code(lambda x: text2(ratio(count(x["tx_count"]), count(users)))),
        "avg_ticket_list": _per_code(lambda x: text2(ratio(money(x["abs_volume"]), count(x["tx_count"])))),
    }


def rate_lists() -> dict:
    """Each code's share of the combination's rows and of its rounded absolute volume; 0 when undefined."""
    rounded_volume = round2("abs_volume")
    return {
        "tx_rate_list": _per_code(
            lambda x: text2(F.coalesce(ratio(count(x["tx_count"]), count("tx_count")), F.lit(0)))
        ),
        "volume_rate_list": _per_code(
            lambda x: text2(F.coalesce(ratio(money(x["abs_volume"]), rounded_volume), F.lit(0)))
        ),
    }


def token_names() -> F.Column:
    """Codes replaced by their labels, whole codes only; unknown codes stay numeric."""
    return join_items(F.col("items"), lambda x: F.coalesce(x["label"], x["code"].cast("string")))


def scored(totals: DataFrame, keys=(PERIOD,)) -> DataFrame:
    """Totals with the three ranks, their mean, the three shares and their mean.

    The combination rows are materialized once (they are few next to the
    transactions), so the rank histograms and period totals that join back
    to them do not recompute the aggregation below.
    """
    df = materialize(totals.withColumn("_volume", round2("abs_volume")))
    df = competition_ranks(df, keys, {"user_count": "rank_users", "tx_count": "rank_tx", "_volume": "rank_volume"})
    df = shares(df, keys, {"user_count": "_user_share", "tx_count": "_tx_share", "_volume": "_volume_share"})
    rank_sum = F.col("rank_users") + F.col("rank_tx") + F.col("rank_volume")
    three = F.lit(3).cast("decimal(20,0)")
    return df.select(
        "*",
        ratio(count(rank_sum), three, "decimal(10,3)").alias("composite_rank"),
        F.col("_user_share").cast("decimal(10,9)").alias("user_share"),
        F.col("_tx_share").cast("decimal(10,9)").alias("tx_share"),
        F.col("_volume_share").cast("decimal(10,9)").alias("volume_share"),
        ratio(F.col("_user_share") + F.col("_tx_share") + F.col("_volume_share"), three, "decimal(10,9)").alias(
            "composite_share"
        ),
    )


def render_report(df: DataFrame, names=None) -> DataFrame:
    """The 30 stored columns, ``month_key`` first."""
    columns = {"month_key": month_key(PERIOD), "combination": F.col("combination")}
    columns.update(summary_columns(df))
    columns.update(breakdown_lists())
    columns.update(rate_lists())
    for name in ("rank_users", "rank_tx", "rank_volume", "composite_rank", "user_share", "tx_share", "volume_share", "composite_share"):
        columns[name] = F.col(name)
    columns["combination_names"] = token_names() if names is None else names
    return df.select(*[columns[c].alias(c) for c in REPORT_COLUMNS])


def report_from_usage(usage: DataFrame, catalog: DataFrame | None, names=None) -> DataFrame:
    """The 30 report columns from (period, user, code) usage of known users."""
    totals = combination_totals(combination_metrics(usage, catalog))
    return render_report(scored(totals), names)


def full_report(tables, start=None, end=None, grain: str = "month", rules=REPORT_RULES, windows=None, names=None) -> DataFrame:
    """All 30 report columns for ``[start, end)`` (or ``windows``), one row per (period, combination)."""
    return report_from_usage(report_usage(tables, start, end, grain, rules, windows), tables.catalog, names)
