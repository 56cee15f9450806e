"""User-level usage: one row per (period, user, code), plus user ages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions.periods import period_start
from mixlens.functions.taxonomy import REPORT_RULES, refine_code
from mixlens.operators.population import align_external, lookup_types

# Additive measures carried from transactions up to combinations.
MEASURES = ("tx_count", "net_volume", "abs_volume", "balance_sum", "balance_count")


def usage_by_user(coded: DataFrame, keys=("period_start",)) -> DataFrame:
    """Per key × user × code: rows, net and absolute volume, balance sum and count.

    Rows without a code or a user are left out.  The aggregate runs partially
    on the map side, so a user holding a large share of all rows (a payout
    account) reaches the shuffle as a handful of partial rows.
    """
    return (
        coded.where(F.col("code").isNotNull() & F.col("user_key").isNotNull())
        .groupBy(*keys, "user_key", "code")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount").alias("net_volume"),
            F.sum(F.abs("amount")).alias("abs_volume"),
            F.sum("resulting_balance").alias("balance_sum"),
            F.count("resulting_balance").alias("balance_count"),
        )
    )


def usage_of_feeds(
    ledger: DataFrame,
    external: DataFrame | None,
    requests: DataFrame,
    grain: str = "month",
    rules=REPORT_RULES,
    keys: dict[str, Column] | None = None,
    measures: dict[str, tuple[Column, Callable]] | None = None,
) -> DataFrame:
    """Usage per period × user × code straight from the feeds, each of which is read once.

    Rows are first summed up under their raw type and subtypes, and transfers also under the request that started
    them.  Only these sums meet the requests, which give transfers their direction.  Then the codes are known, and
    the sums of each code are added.  ``keys`` are further columns to group by, made from a feed's row and
    ``period_start``.  ``measures`` replaces the usual sums; each has an aggregate of rows and one that merges its values.
    """
    keys = keys or {}
    measures = measures or {
        "tx_count": (F.count(F.lit(1)), F.sum),
        "net_volume": (F.sum("amount"), F.sum),
        "abs_volume": (F.sum(F.abs("amount")), F.sum),
        "balance_sum": (F.sum("resulting_balance"), F.sum),
        "balance_count": (F.count("resulting_balance"), F.sum),
    }
    rows = ledger if external is None else ledger.unionByName(align_external(external, keep=("loaded_at",)))
    rows = rows.where("user_key is not null and feature_type is not null").withColumn("period_start", period_start("created_at", grain))
    request = F.when(F.col("feature_type").isin(lookup_types(rules)), F.col("starting_request_id"))
    rows = rows.select("*", *[column.alias(name) for name, column in keys.items()], request.alias("request"))
    raw = rows.groupBy(
        "period_start", "user_key", *keys, "feature_type", "remittance_type", "card_tx_type", "is_offline", "request"
    ).agg(*[first.alias(name) for name, (first, _) in measures.items()])
    # Rows without a request get keys of their own, so that they don't all meet in one task.
    place = F.coalesce("request", F.xxhash64("user_key", "feature_type"))
    found = raw.join(
        requests.select("request_id", "bank_transfer_type"), (place == F.col("request_id")) & F.col("request").isNotNull(), "left"
    )
    coded = found.withColumn("code", refine_code(rules))
    return coded.groupBy("period_start", "user_key", *keys, "code").agg(
        *[merge(name).cast(raw.schema[name].dataType).alias(name) for name, (_, merge) in measures.items()]
    )


def age_eligible(user_type: Column, birth: Column, at: Column) -> Column:
    """A personal account with a known birth date before ``at`` counts toward age."""
    return F.coalesce(user_type.isNotNull() & (user_type != 0) & birth.isNotNull() & (birth < at), F.lit(False))


def age_days(user_type: Column, birth: Column, at: Column) -> Column:
    return F.when(age_eligible(user_type, birth, at), F.datediff(at, birth))


def with_user_attributes(usage: DataFrame, users: DataFrame, at: str = "period_start", keep: dict[str, Column] | None = None) -> DataFrame:
    """Keep rows of known users and add ``age_days`` and ``eligible`` measured at ``at``, and ``keep`` from the account.

    The join runs after aggregation, on (user × code) rows rather than
    transactions; Spark picks the join strategy from the sizes it sees.
    """
    attributes = users.select("user_key", "user_type", "date_of_birth")
    joined = usage.join(attributes, "user_key", "inner")
    at_col = F.col(at)
    return joined.select(
        *usage.columns,
        *[column.alias(name) for name, column in (keep or {}).items()],
        age_days(F.col("user_type"), F.col("date_of_birth"), at_col).alias("age_days"),
        age_eligible(F.col("user_type"), F.col("date_of_birth"), at_col).cast("int").alias("eligible"),
    )


def user_ages(users: DataFrame, at) -> DataFrame:
    """Each account's age in days and years at ``at`` and whether it counts toward average age."""
    at_col = F.lit(at).cast("date")
    days = age_days(F.col("user_type"), F.col("date_of_birth"), at_col)
    return users.select(
        "user_key",
        age_eligible(F.col("user_type"), F.col("date_of_birth"), at_col).cast("int").alias("eligible"),
        days.alias("age_days"),
        (days / F.lit(365.25)).cast("double").alias("age_years"),
    )
