"""Cohort checks: users selected by the features they used, and their totals.

Each check is one grouped pass per user with conditional aggregates, instead
of chains of self-joins: flags such as "used 8 in the window" or "used
anything outside {3, 8} ever" are ``max`` of a condition, and the window
totals are conditional sums computed in the same pass.  Members are then
totalled with a global aggregate.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions.periods import in_window
from mixlens.functions.taxonomy import parse_codes
from mixlens.schemas import CODE


def flag(condition: Column) -> Column:
    """1 when any row of the group satisfies ``condition``, else 0."""
    return F.coalesce(F.max(F.when(condition, F.lit(1))), F.lit(0))


def cohort_totals(rows: DataFrame) -> DataFrame:
    """One row: distinct users, rows, net and absolute volume (exact, NULL over no amounts)."""
    return rows.agg(
        F.count_distinct("user_key").cast("long").alias("user_count"),
        F.count(F.lit(1)).cast("long").alias("tx_count"),
        F.sum("amount").cast("decimal(38,4)").alias("net_volume"),
        F.sum(F.abs("amount")).cast("decimal(38,4)").alias("abs_volume"),
    )


def member_totals(per_user: DataFrame, members: Column) -> DataFrame:
    """Totals over members from per-user partial sums ``tx``, ``net`` and ``abs``."""
    return per_user.where(members).agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("long").alias("tx_count"),
        F.sum("net").cast("decimal(38,4)").alias("net_volume"),
        F.sum("abs").cast("decimal(38,4)").alias("abs_volume"),
    )


def _window_sums(scope: Column) -> list:
    return [
        F.count(F.when(scope, F.lit(1))).alias("tx"),
        F.sum(F.when(scope, F.col("amount"))).alias("net"),
        F.sum(F.when(scope, F.abs("amount"))).alias("abs"),
    ]


def users_with_all(rows: DataFrame, codes, code: str = "code") -> DataFrame:
    """Users with at least one row of every listed code; other codes are allowed.

    Codes are compared as numbers, and a repeated code counts once.
    """
    wanted = [F.lit(c).cast(CODE) for c in sorted(set(parse_codes(codes)))]
    return (
        rows.where(F.col(code).isin(wanted) & F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.count_distinct(code).alias("_codes"))
        .where(F.col("_codes") == len(wanted))
        .select("user_key")
    )


def users_without_others(rows: DataFrame, allowed, code: str = "code") -> DataFrame:
    """Active users none of whose rows carries a (non-NULL) code outside ``allowed``."""
    allowed_codes = [F.lit(c).cast(CODE) for c in parse_codes(allowed)]
    outside = F.col(code).isNotNull() & ~F.col(code).isin(allowed_codes)
    return (
        rows.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(flag(outside).alias("_outside"))
        .where(F.col("_outside") == 0)
        .select("user_key")
    )


def users_by_feature_count(rows: DataFrame, n: int, feature: str = "feature_type") -> DataFrame:
    """Users with exactly ``n`` distinct non-NULL features."""
    return (
        rows.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.count_distinct(feature).cast("long").alias("feature_count"))
        .where(F.col("feature_count") == n)
    )


def exact_set_cohort(rows: DataFrame, codes, feature: str = "feature_type") -> DataFrame:
    """Totals over users whose set of distinct non-NULL features equals ``codes``.

    Totals count the members' rows whose feature is listed; a NULL-feature
    row neither disqualifies a user nor counts.
    """
    wanted = parse_codes(codes)
    listed = F.col(feature).cast(CODE).isin([F.lit(c).cast(CODE) for c in wanted])
    per_user = (
        rows.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.array_sort(F.collect_set(F.col(feature).cast(CODE))).alias("_set"), *_window_sums(listed))
    )
    expected = F.array(*[F.lit(c).cast(CODE) for c in sorted(set(wanted))])
    return member_totals(per_user, F.col("_set") == expected)


def lifetime_exclusive_cohort(history: DataFrame, start, end, in_window_feature=8, ever_feature=3, allowed=(3, 8)) -> DataFrame:
    """Window totals of users who used ``in_window_feature`` in the window, ``ever_feature``
    at any time, and no feature outside ``allowed`` at any time.

    ``history`` is the whole table: the "ever" conditions look beyond the window.
    """
    ft = F.col("feature_type")
    window = in_window("created_at", start, end)
    per_user = (
        history.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            flag(window & (ft == in_window_feature)).alias("_in_window"),
            flag(ft == ever_feature).alias("_ever"),
            flag(ft.isNotNull() & ~ft.isin(list(allowed))).alias("_other"),
            *_window_sums(window),
        )
    )
    members = (F.col("_in_window") == 1) & (F.col("_ever") == 1) & (F.col("_other") == 0)
    return member_totals(per_user, members)


def mixed_scope_cohort(history: DataFrame, start, end, in_window_features=(3, 8), ever_feature=0, allowed=(0, 3, 8)) -> DataFrame:
    """Window totals of users who used every ``in_window_features`` in the window,
    ``ever_feature`` at any time, and nothing outside ``allowed`` in the window."""
    ft = F.col("feature_type")
    window = in_window("created_at", start, end)
    needed = [flag(window & (ft == f)).alias(f"_in_window_{f}") for f in in_window_features]
    per_user = (
        history.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            *needed,
            flag(ft == ever_feature).alias("_ever"),
            flag(window & ft.isNotNull() & ~ft.isin(list(allowed))).alias("_other"),
            *_window_sums(window),
        )
    )
    members = (F.col("_ever") == 1) & (F.col("_other") == 0)
    for f in in_window_features:
        members = members & (F.col(f"_in_window_{f}") == 1)
    return member_totals(per_user, members)


def exclusive_user_counts(rows: DataFrame, variants: dict) -> DataFrame:
    """Per variant name: users who used every feature of its set and no other non-NULL feature.

    ``variants`` maps a name to a set of raw features, e.g. ``{"only_18": (18,)}``.
    """
    ft = F.col("feature_type")
    flags = []
    for name, features in variants.items():
        for f in features:
            flags.append(flag(ft == f).alias(f"_{name}_{f}"))
        flags.append(flag(ft.isNotNull() & ~ft.isin(list(features))).alias(f"_{name}_other"))
    per_user = rows.where(F.col("user_key").isNotNull()).groupBy("user_key").agg(*flags)
    counts = []
    for name, features in variants.items():
        member = F.col(f"_{name}_other") == 0
        for f in features:
            member = member & (F.col(f"_{name}_{f}") == 1)
        counts.append(F.count(F.when(member, F.lit(1))).cast("long").alias(name))
    totals = per_user.agg(*counts)
    stacked = ", ".join(f"'{name}', `{name}`" for name in variants)
    return totals.selectExpr(f"stack({len(variants)}, {stacked}) as (variant, user_count)")


def single_feature_day_cohort(coded_day: DataFrame, raw_type: int = 1) -> DataFrame:
    """Users whose rows that day carry exactly one distinct code and include raw ``raw_type``.

    ``abs_net_volume`` takes the absolute value after netting per user.
    """
    per_user = (
        coded_day.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            F.count_distinct("code").alias("_codes"),
            flag(F.col("feature_type") == raw_type).alias("_typed"),
            F.sum("amount").alias("net"),
            F.count(F.lit(1)).alias("tx"),
        )
        .where((F.col("_codes") == 1) & (F.col("_typed") == 1))
    )
    return per_user.agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.sum("net").cast("decimal(38,4)").alias("net_volume"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("long").alias("tx_count"),
        F.sum(F.abs("net")).cast("decimal(38,4)").alias("abs_net_volume"),
    )


def exact_multiset_cohort(coded: DataFrame, codes) -> DataFrame:
    """Users whose non-NULL codes, repeats kept, are exactly the listed multiset.

    Rows are counted per (user, code) first, so the per-user list is bounded
    by the number of codes however many rows a user has.
    """
    expected_counts = Counter(parse_codes(codes))
    expected = F.array(
        *[
            F.struct(F.lit(c).cast(CODE).alias("code"), F.lit(n).cast("long").alias("n"))
            for c, n in sorted(expected_counts.items())
        ]
    )
    per_code = (
        coded.where(F.col("user_key").isNotNull())
        .groupBy("user_key", "code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"))
    )
    per_user = per_code.groupBy("user_key").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("code").isNotNull(), F.struct(F.col("code").cast(CODE).alias("code"), F.col("n").cast("long").alias("n"))))
        ).alias("_items"),
        F.sum("n").alias("tx"),
        F.sum("net").alias("net"),
    )
    return per_user.where(F.col("_items") == expected).agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.sum("net").cast("decimal(38,4)").alias("net_volume"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("long").alias("tx_count"),
    )


def filter_features(coded: DataFrame, codes) -> DataFrame:
    """Totals of rows kept by the code list and of rows it drops (NULL codes are in neither)."""
    listed = F.col("code").isin([F.lit(c).cast(CODE) for c in parse_codes(codes)])
    keep = F.coalesce(listed, F.lit(False))
    drop = F.col("code").isNotNull() & ~listed
    totals = coded.agg(
        F.count(F.when(keep, F.lit(1))).alias("keep_tx"),
        F.count_distinct(F.when(keep, F.col("user_key"))).alias("keep_users"),
        F.sum(F.when(keep, F.abs("amount"))).alias("keep_abs"),
        F.count(F.when(drop, F.lit(1))).alias("drop_tx"),
        F.count_distinct(F.when(drop, F.col("user_key"))).alias("drop_users"),
        F.sum(F.when(drop, F.abs("amount"))).alias("drop_abs"),
    )
    return totals.selectExpr(
        "stack(2, 'keep', keep_tx, keep_users, keep_abs, 'drop', drop_tx, drop_users, drop_abs) "
        "as (mode, tx_count, user_count, abs_volume)"
    ).select(
        "mode",
        F.col("tx_count").cast("long"),
        F.col("user_count").cast("long"),
        F.col("abs_volume").cast("decimal(38,4)"),
    )
