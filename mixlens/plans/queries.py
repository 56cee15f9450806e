"""Ready-to-run jobs over one data folder.

Each function takes ``(spark, data_dir)``: the folder holding the six
Parquet tables (``ledger_entries``, ``external_entries``, ``ledger_archive``,
``app_users``, ``transfer_requests``, ``feature_catalog``).  Parameters such
as the reporting month are keyword arguments whose defaults are the
everyday example (January 2024); pass others to run another period.

Jobs that store tables (report refreshes, loaders, validation, upserts)
write below a fresh folder of the shared checkpoint root and return what
they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens import schemas
from mixlens.functions.decimals import count, money, ratio, round2
from mixlens.functions.periods import add_months, as_date, in_window, month_key, month_keys, month_window
from mixlens.functions.taxonomy import LEDGER_CHECK_RULES
from mixlens.operators import audits, cohorts, feature_sets, history, lifecycle, movements, sketches
from mixlens.operators.combinations import PERIOD, attach_combination, combination_totals
from mixlens.operators.combinations import combination_feature_metrics as feature_metrics
from mixlens.operators.labels import with_substring_names
from mixlens.operators.ordering import global_positions
from mixlens.operators.population import classify_features, code_ledger, known_user_rows, known_user_sums
from mixlens.operators.usage import usage_by_user, user_ages as account_ages, with_user_attributes
from mixlens.plans import closed_accounts
from mixlens.plans.report import (
    breakdown_lists,
    combination_metrics,
    full_report,
    rate_lists,
    report_usage,
    scored,
    summary_columns,
    token_names,
    usage_from_coded,
    windowed_usage,
)
from mixlens.session import shared_path
from mixlens.sources import loaders
from mixlens.sources.sinks import materialize, replace_partitions
from mixlens.sources.tables import Tables

JANUARY = ("2024-01-01", "2024-02-01")
LEDGER_SPAN = ("2023-09-01", "2024-02-20")
# Adjustments, fees and rewards that the app books itself.
APP_BOOKED = ["0.00", "2.30", "2.60", "2.70", "2.80", "10.00", "15.00", "29.00"]

REPORT_SUMMARY = [
    "month_key", "combination", "feature_count", "avg_age", "user_count", "tx_count", "abs_volume",
    "net_volume", "rank_users", "rank_tx", "rank_volume", "composite_rank", "user_share", "tx_share",
    "volume_share", "composite_share", "avg_ticket", "avg_balance", "tx_per_user", "volume_per_user",
]
STORED_HEADLINE = [
    "month_key", "combination", "user_count", "tx_count", "abs_volume", "net_volume",
    "composite_rank", "composite_share", "combination_names",
]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.in_folder(spark, data_dir)


def _totals(tables: Tables, start, end, labels: bool = False) -> DataFrame:
    usage = report_usage(tables, start, end)
    return combination_totals(combination_metrics(usage, tables.catalog if labels else None))


def _january_rows(tables: Tables, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    coded = classify_features(tables.ledger, tables.external, tables.requests, start, end)
    return known_user_rows(coded, tables.users)


def _all_month_usage(tables: Tables) -> DataFrame:
    return report_usage(tables, grain="month")


def _user_months(tables: Tables, first=None, last=None) -> DataFrame:
    if first is None:
        return history.user_month_combinations(_all_month_usage(tables))
    # The months' dates reach the scans, so other months are not read.
    usage = report_usage(tables, month_window(first)[0], month_window(last)[1], grain="month")
    return history.user_month_combinations(usage)


# ---------------------------------------------------------------- the report


def combination_report(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Users grouped by their exact feature set in ``[start, end)``, measured, ranked and shared."""
    return full_report(_tables(spark, data_dir), start, end).select(*REPORT_SUMMARY)


def combination_breakdowns(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """The per-code breakdown lists of every combination, in code order."""
    totals = _totals(_tables(spark, data_dir), start, end)
    lists = breakdown_lists()
    return totals.select(month_key(PERIOD).alias("month_key"), "combination", *[c.alias(n) for n, c in lists.items()])


def combination_rate_lists(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Each code's share of its combination's rows and absolute volume, as ordered lists."""
    totals = _totals(_tables(spark, data_dir), start, end)
    return totals.select(
        month_key(PERIOD).alias("month_key"), "combination", *[c.alias(n) for n, c in rate_lists().items()]
    )


def label_combinations(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Combinations as catalog display names, whole codes matched, code order kept."""
    totals = _totals(_tables(spark, data_dir), start, end, labels=True)
    return totals.select(
        month_key(PERIOD).alias("month_key"), "combination", token_names().alias("combination_names")
    )


def label_combinations_substring(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Combinations labelled by literal text replacement of every catalog code, in code order."""
    tables = _tables(spark, data_dir)
    totals = _totals(tables, start, end)
    rows = totals.select(month_key(PERIOD).alias("month_key"), "combination")
    return with_substring_names(rows, tables.catalog, "combination_names_substring")


def combination_feature_metrics(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Per combination and code: users, rows, volumes and per-user, per-ticket and balance means."""
    metrics = combination_metrics(report_usage(_tables(spark, data_dir), start, end))
    users = F.col("user_count")
    return metrics.select(
        month_key(PERIOD).alias("month_key"),
        "combination",
        "code",
        users.cast("long").alias("user_count"),
        F.col("tx_count").cast("long"),
        F.col("net_volume").cast("decimal(38,4)"),
        F.col("abs_volume").cast("decimal(38,4)"),
        ratio(money("balance_sum"), count("balance_count"), "decimal(15,2)").alias("avg_balance"),
        ratio(money("abs_volume"), count(users), "decimal(15,2)").alias("volume_per_user"),
        ratio(count("tx_count"), count(users), "decimal(15,2)").alias("tx_per_user"),
        ratio(money("abs_volume"), count("tx_count"), "decimal(15,2)").alias("avg_ticket"),
    )


def ordered_report(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """The report in delivered order: most users first, ties by combination text."""
    totals = _totals(_tables(spark, data_dir), start, end).select(
        month_key(PERIOD).alias("month_key"), "combination", "user_count"
    )
    return global_positions(
        totals, [F.col("user_count").desc(), F.col("combination").asc()], "row_order", keys=["month_key"]
    )


def top_combinations(spark: SparkSession, data_dir: str, k: int = 100, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """The ``k`` best combinations by composite rank (ties: more users, then text)."""
    report = full_report(_tables(spark, data_dir), start, end)
    order = [F.col("composite_rank").asc(), F.col("user_count").desc(), F.col("combination").asc()]
    best = report.orderBy(*order).limit(k).select("month_key", "combination", "composite_rank", "user_count")
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


# ------------------------------------------------------- stored report jobs


def _stored_january(spark: SparkSession, tables: Tables) -> str:
    target = shared_path(spark, "report")
    replace_partitions(full_report(tables, *JANUARY), target, "month_key", ["202401"])
    return target


# ------------------------------------------------------------ population


def coded_transactions(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Every ledger and partner row of the window with its refined code."""
    tables = _tables(spark, data_dir)
    coded = classify_features(tables.ledger, tables.external, tables.requests, start, end)
    return coded.select("source", "tx_id", "created_at", "user_key", "feature_type", "amount", "code")


def report_transactions(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """The rows the report counts: coded, known users, known codes, repeats kept."""
    rows = _january_rows(_tables(spark, data_dir), start, end)
    return rows.select("source", "tx_id", "created_at", "user_key", "code", "amount", "resulting_balance")


def user_ages(spark: SparkSession, data_dir: str, at: str = JANUARY[0]) -> DataFrame:
    """Each account's age at ``at`` and whether it counts toward average age."""
    return account_ages(_tables(spark, data_dir).users, at)


def user_feature_usage(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Per user and code: rows, net and absolute volume, balance sum and count (exact)."""
    tables = _tables(spark, data_dir)
    coded = classify_features(tables.ledger, tables.external, tables.requests, start, end)
    usage = known_user_sums(usage_by_user(coded, keys=()), tables.users)
    return usage.select(
        "user_key",
        "code",
        F.col("tx_count").cast("long"),
        F.col("net_volume").cast("decimal(38,4)"),
        F.col("abs_volume").cast("decimal(38,4)"),
        F.col("balance_sum").cast("decimal(38,4)"),
        F.col("balance_count").cast("long"),
    )


def user_month_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's combination per calendar month over the whole span."""
    return _user_months(_tables(spark, data_dir)).select(
        "month_key", "user_key", "combination", "feature_count", "tx_count", "net_volume", "abs_volume"
    )


def user_feature_proportion(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Each (user, code) row count as a share of all report rows (a scalar subquery total)."""
    usage = report_usage(_tables(spark, data_dir), start, end)
    total = usage.agg(F.sum("tx_count")).scalar()
    return usage.select(
        "user_key",
        "code",
        F.col("tx_count").cast("long"),
        (F.col("tx_count").cast("double") / total.cast("double")).alias("proportion"),
    )


# ------------------------------------------------------- per-feature ratios


def _metrics_with_totals(tables: Tables, start, end) -> DataFrame:
    metrics = combination_metrics(report_usage(tables, start, end))
    combination = Window.partitionBy(PERIOD, "combination")
    for measure in ("tx_count", "net_volume", "abs_volume", "balance_sum", "balance_count"):
        metrics = metrics.withColumn(f"c_{measure}", F.sum(measure).over(combination))
    return metrics


def signed_volume_rates(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Each code's share of its combination's signed net volume; 0 when undefined."""
    metrics = _metrics_with_totals(_tables(spark, data_dir), start, end)
    rate = F.coalesce(ratio(money("net_volume"), money("c_net_volume")), F.lit(0))
    return metrics.select(month_key(PERIOD).alias("month_key"), "combination", "code", rate.cast("double").alias("signed_rate"))


def feature_deviations(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Relative deviation of each code's means from its combination's means (ticket size reversed)."""
    m = _metrics_with_totals(_tables(spark, data_dir), start, end)
    users = count("user_count")

    def dev(value, base):
        # Decimals hold the means exactly enough, but a quotient of them would be cut to a few places.
        value, base = value.cast("double"), base.cast("double")
        return (value - base) / F.nullif(base, F.lit(0.0))

    balance_f = ratio(money("balance_sum"), count("balance_count"))
    balance_c = ratio(money("c_balance_sum"), count("c_balance_count"))
    volume_f, volume_c = ratio(money("abs_volume"), users), ratio(money("c_abs_volume"), users)
    tx_f, tx_c = ratio(count("tx_count"), users), ratio(count("c_tx_count"), users)
    ticket_f = ratio(money("abs_volume"), count("tx_count"))
    ticket_c = ratio(money("c_abs_volume"), count("c_tx_count"))
    return m.select(
        month_key(PERIOD).alias("month_key"),
        "combination",
        "code",
        dev(balance_f, balance_c).alias("balance_dev"),
        dev(volume_f, volume_c).alias("volume_per_user_dev"),
        dev(tx_f, tx_c).alias("tx_per_user_dev"),
        dev(ticket_c, ticket_f).alias("ticket_dev"),
    )


def flag_rare_combinations(spark: SparkSession, data_dir: str, threshold: float = 0.01, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Combinations held by at most ``threshold`` of the month's active users (exact comparison)."""
    totals = _totals(_tables(spark, data_dir), start, end).select(PERIOD, "combination", "user_count")
    month_users = totals.groupBy(PERIOD).agg(F.sum("user_count").alias("_users"))
    joined = totals.join(F.broadcast(month_users), PERIOD)
    rare = count("user_count") <= count("_users") * F.lit(Decimal(str(threshold)))
    return joined.select(
        month_key(PERIOD).alias("month_key"), "combination", "user_count", rare.cast("int").alias("is_rare")
    )


def flag_low_quartile(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Combinations at or below the month's first quartile of combination user counts.

    ``percentile`` keeps a count per distinct value, so its state is bounded
    by the distinct user counts, not by the combinations.
    """
    totals = _totals(_tables(spark, data_dir), start, end).select(PERIOD, "combination", "user_count")
    quartile = totals.groupBy(PERIOD).agg(F.percentile("user_count", 0.25).alias("q1"))
    joined = totals.join(F.broadcast(quartile), PERIOD)
    return joined.select(
        month_key(PERIOD).alias("month_key"),
        "combination",
        "user_count",
        F.col("q1").cast("double"),
        (F.col("user_count") <= F.col("q1")).cast("int").alias("is_low"),
    )


# ---------------------------------------------------------------- cohorts


def users_with_all(spark: SparkSession, data_dir: str, codes: str = "1.00/2.12") -> DataFrame:
    """Users who used every listed code in January 2024."""
    return cohorts.users_with_all(report_usage(_tables(spark, data_dir), *JANUARY), codes)


def users_without_others(spark: SparkSession, data_dir: str, allowed: str = "1.00/2.12/15.00") -> DataFrame:
    """Users whose every code in January 2024 is in the allowed list."""
    return cohorts.users_without_others(report_usage(_tables(spark, data_dir), *JANUARY), allowed)


def cohort_totals(spark: SparkSession, data_dir: str, codes: str = "1.00/2.12") -> DataFrame:
    """Totals of all January 2024 report rows of the users who used every listed code."""
    tables = _tables(spark, data_dir)
    members = cohorts.users_with_all(report_usage(tables, *JANUARY), codes)
    rows = classify_features(tables.ledger, tables.external, tables.requests, *JANUARY).where("code is not null")
    # One row per user meets the members, so a user with very many rows is no burden to the join.
    per_user = rows.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("tx"), F.sum("amount").alias("net"), F.sum(F.abs("amount")).alias("abs")
    )
    return cohorts.member_totals(known_user_sums(per_user, members), F.lit(True))


def daily_feature_users(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Distinct users and rows per day and code."""
    tables = _tables(spark, data_dir)
    rows = classify_features(tables.ledger, tables.external, tables.requests, start, end)
    per_user = rows.groupBy(F.to_date("created_at").alias("day"), "code", "user_key").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_user.where("code is not null")
    return known_user_sums(per_user, tables.users).groupBy("day", "code").agg(
        F.count(F.lit(1)).cast("long").alias("user_count"), F.sum("n").cast("long").alias("tx_count")
    )


def filter_features(spark: SparkSession, data_dir: str, codes: str = "1.00/2.12/15.00") -> DataFrame:
    """Totals of the January 2024 rows a code list keeps and of those it drops."""
    tables = _tables(spark, data_dir)
    coded = classify_features(tables.ledger, tables.external, tables.requests, *JANUARY)
    return cohorts.filter_features(coded, codes)


def _archive_month(tables: Tables, month: str) -> DataFrame:
    start, end = month_window(month)
    return tables.archive.where(in_window("created_at", start, end))


def users_by_feature_count(spark: SparkSession, data_dir: str, n: int = 3, month: str = "201608") -> DataFrame:
    """Archive users with exactly ``n`` distinct raw features in the month."""
    return cohorts.users_by_feature_count(_archive_month(_tables(spark, data_dir), month), n)


def exact_set_cohort(spark: SparkSession, data_dir: str, codes: str = "0.00/3.00/8.00", month: str = "201608") -> DataFrame:
    """Totals of archive users whose raw feature set in the month equals the list."""
    totals = cohorts.exact_set_cohort(_archive_month(_tables(spark, data_dir), month), codes)
    return totals.select(F.lit(month).alias("month_key"), "*")


def lifetime_exclusive_cohort(spark: SparkSession, data_dir: str, month: str = "201608") -> DataFrame:
    """Month totals of archive users of 8 that month, 3 ever and nothing else ever."""
    return cohorts.lifetime_exclusive_cohort(_tables(spark, data_dir).archive, *month_window(month))


def mixed_scope_cohort(spark: SparkSession, data_dir: str, month: str = "201608") -> DataFrame:
    """Month totals of archive users of 3 and 8 that month, 0 ever, nothing outside {0, 3, 8} that month."""
    return cohorts.mixed_scope_cohort(_tables(spark, data_dir).archive, *month_window(month))


def exclusive_user_count(spark: SparkSession, data_dir: str, start=LEDGER_SPAN[0], end=LEDGER_SPAN[1]) -> DataFrame:
    """Ledger users of only feature 18, and of exactly features 9 and 21."""
    ledger = _tables(spark, data_dir).ledger.where(in_window("created_at", start, end))
    return cohorts.exclusive_user_counts(ledger, {"only_18": (18,), "only_9_21": (9, 21)})


def single_feature_day_cohort(spark: SparkSession, data_dir: str, day: str = "2024-01-22") -> DataFrame:
    """Ledger users whose only code on ``day`` was a bank-transfer code."""
    tables = _tables(spark, data_dir)
    first = as_date(day)
    ledger = tables.ledger.where(in_window("created_at", first, first + dt.timedelta(days=1)))
    coded = code_ledger(ledger, tables.requests, LEDGER_CHECK_RULES)
    return cohorts.single_feature_day_cohort(coded)


def exact_multiset_cohort(spark: SparkSession, data_dir: str, codes: str = "1.00/2.12/15.00", start: str = "2024-02-01", end: str = "2024-02-20") -> DataFrame:
    """Ledger users whose coded rows are exactly one of each listed code."""
    tables = _tables(spark, data_dir)
    coded = code_ledger(tables.ledger.where(in_window("created_at", start, end)), tables.requests, LEDGER_CHECK_RULES)
    return cohorts.exact_multiset_cohort(coded, codes)


def monthly_history_totals(spark: SparkSession, data_dir: str, cutover: str = "2020-01-01") -> DataFrame:
    """Monthly totals over the archive before ``cutover`` and the ledger from it on."""
    tables = _tables(spark, data_dir)
    columns = ["created_at", "user_key", "amount"]
    boundary = F.lit(cutover).cast("timestamp_ntz")
    rows = tables.archive.where(F.col("created_at") < boundary).select(*columns).unionByName(
        tables.ledger.where(F.col("created_at") >= boundary).select(*columns)
    )
    return rows.groupBy(month_key("created_at").alias("month_key")).agg(
        F.count_distinct("user_key").cast("long").alias("user_count"),
        F.count(F.lit(1)).cast("long").alias("tx_count"),
        F.sum("amount").cast("decimal(38,4)").alias("net_volume"),
        F.sum(F.abs("amount")).cast("decimal(38,4)").alias("abs_volume"),
    )


# ------------------------------------------------------------ feature sets


def feature_pair_lift(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Pairs of codes used together: users of both, support and lift."""
    return feature_sets.feature_pair_lift(report_usage(_tables(spark, data_dir), start, end))


def frequent_feature_sets(spark: SparkSession, data_dir: str, min_support: float = 0.01, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Sets of up to three codes used together by at least ``min_support`` of active users."""
    return feature_sets.frequent_feature_sets(report_usage(_tables(spark, data_dir), start, end), min_support)


def combination_parents(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Each combination linked to the present combinations with one code fewer."""
    combos = _totals(_tables(spark, data_dir), start, end).select(month_key(PERIOD).alias("month_key"), "combination")
    return feature_sets.combination_parents(combos)


# --------------------------------------------------------------- history


def combination_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per month by how many distinct codes they used."""
    return history.combination_size_distribution(_user_months(_tables(spark, data_dir)))


def feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and code: users who used it at all and their share of active users."""
    return history.feature_reach(_all_month_usage(_tables(spark, data_dir)))


def combination_trend(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Month-over-month change in users per combination."""
    return history.combination_trend(_user_months(_tables(spark, data_dir), first, last), first, last)


def combination_transitions(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Users moving from each combination to next month's combination (or 'inactive')."""
    return history.combination_transitions(_user_months(_tables(spark, data_dir), first, last), last)


def combination_retention(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Share of each month's combination users active in the next month."""
    return history.combination_retention(_user_months(_tables(spark, data_dir), first, last), last)


def first_month_combinations(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Combinations new users take up in their sign-up month."""
    tables = _tables(spark, data_dir)
    return history.first_month_combinations(_user_months(tables, first, last), tables.users)


def user_concentration(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401", top: int = 10) -> DataFrame:
    """The largest users by absolute volume per month and their share of it."""
    return history.user_concentration(_user_months(_tables(spark, data_dir), first, last), top)


# ------------------------------------------------------------- sketches


def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per month and code, merged from stored sketches of each day."""
    tables = _tables(spark, data_dir)
    rows = known_user_rows(classify_features(tables.ledger, tables.external, tables.requests), tables.users)
    return sketches.approx_feature_reach(materialize(sketches.daily_user_sketches(rows), "daily-user-sketches"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Approximate median, 90th and 99th percentile of |amount| per code."""
    return sketches.approx_amount_quantiles(_january_rows(_tables(spark, data_dir), start, end))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day, ledger and partner rows together."""
    tables = _tables(spark, data_dir)
    return sketches.approx_daily_active_users(audits.feed_rows(tables.ledger, tables.external))


def approx_top_combinations(spark: SparkSession, data_dir: str, min_share: float = 0.01, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Heavy-hitter combinations: those held by at least ``min_share`` of active users.

    A user's combination needs all of the user's rows, so the per-user
    grouping is the whole cost; counting users per combination on top of it
    is a cheap partial aggregate and is kept exact.
    """
    totals = _totals(_tables(spark, data_dir), start, end).select(PERIOD, "combination", "user_count")
    month_users = totals.groupBy(PERIOD).agg(F.sum("user_count").alias("_users"))
    heavy = count("user_count") >= count("_users") * F.lit(Decimal(str(min_share)))
    return totals.join(F.broadcast(month_users), PERIOD).where(heavy).select(
        month_key(PERIOD).alias("month_key"), "combination", F.col("user_count").alias("user_count_approx")
    )


# ---------------------------------------------------------------- audits


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months that received rows after they closed."""
    tables = _tables(spark, data_dir)
    return audits.late_arrival_audit(audits.feed_rows(tables.ledger, tables.external))


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and re-sent entries per source and month."""
    tables = _tables(spark, data_dir)
    return audits.duplicate_delivery_audit(tables.ledger, tables.external)


def unknown_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the report drops for a NULL or unknown user, per source and month."""
    tables = _tables(spark, data_dir)
    return audits.unknown_user_audit(audits.feed_rows(tables.ledger, tables.external), tables.users)


def orphan_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank-transfer rows whose direction is unknown, per month."""
    tables = _tables(spark, data_dir)
    return audits.orphan_request_audit(tables.ledger, tables.requests)


def unlabelled_codes(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1]) -> DataFrame:
    """Codes used in the window that have no catalog label."""
    tables = _tables(spark, data_dir)
    usage = report_usage(tables, start, end)
    per_code = usage.groupBy("code").agg(
        F.sum("tx_count").cast("long").alias("tx_count"), F.count(F.lit(1)).cast("long").alias("user_count")
    )
    return per_code.join(tables.catalog.select("code"), "code", "left_anti")


def cross_source_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry ids present in both the ledger and the partner feed."""
    tables = _tables(spark, data_dir)
    return audits.cross_source_id_collisions(tables.ledger, tables.external)


def user_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by why they do or do not count toward average age."""
    return audits.user_profile_audit(_tables(spark, data_dir).users)


def load_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger files loaded into a month-partitioned table, read back."""
    return loaders.load_ledger_files(spark, f"{data_dir.rstrip('/')}/ledger_entries.parquet", shared_path(spark, "ledger"))


def load_external_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner feed aligned to the ledger's columns in a month-partitioned table, read back."""
    return loaders.load_external_feed(
        spark, f"{data_dir.rstrip('/')}/external_entries.parquet", shared_path(spark, "external")
    )


# ---------------------------------------------------------------- models


# ------------------------------------------------------------- streaming


def _stream_folders(spark: SparkSession, name: str):
    from mixlens.streaming.jobs import StreamFolders

    return StreamFolders(shared_path(spark, name))


def streaming_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the month-partitioned report; returns the report after all rows."""
    from mixlens.streaming import jobs as streams

    tables = _tables(spark, data_dir)
    folders = _stream_folders(spark, "stream-report")
    feed = streams.feed_stream(spark, f"{data_dir}/ledger_entries.parquet", f"{data_dir}/external_entries.parquet")
    streams.stream_month_report(spark, feed, tables.requests, tables.users, tables.catalog, folders)
    return streams.read_month_report(spark, folders).select(
        "month_key", "combination", "feature_count", "user_count", "tx_count", "abs_volume", "net_volume"
    )


def streaming_daily_feature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into per-day, per-code totals; returns the totals after all rows."""
    from mixlens.streaming import jobs as streams

    tables = _tables(spark, data_dir)
    folders = _stream_folders(spark, "stream-daily")
    feed = streams.feed_stream(spark, f"{data_dir}/ledger_entries.parquet", f"{data_dir}/external_entries.parquet")
    streams.stream_daily_feature_totals(spark, feed, tables.requests, folders)
    return spark.read.schema(streams.DAILY_TOTALS).parquet(folders.output).drop("month_key")


def streaming_ledger_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into a table with one row per id, first delivery kept."""
    from mixlens.streaming import jobs as streams

    folders = _stream_folders(spark, "stream-dedupe")
    streams.stream_ledger_dedupe(spark, streams.ledger_stream(spark, f"{data_dir}/ledger_entries.parquet"), folders)
    return streams.first_deliveries(spark, folders).read().select(
        "tx_id", "created_at", "user_key", "feature_type", "amount", "loaded_at"
    )


def streaming_late_row_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and keep a running count of late rows per month."""
    from mixlens.streaming import jobs as streams

    folders = _stream_folders(spark, "stream-late")
    feed = streams.feed_stream(spark, f"{data_dir}/ledger_entries.parquet", f"{data_dir}/external_entries.parquet")
    streams.stream_late_rows(spark, feed, folders)
    return spark.read.parquet(folders.output)


def monthly_combination_report(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """The combination report of every month from ``first`` to ``last``, side by side."""
    window = month_window(first)[0], month_window(last)[1]
    return full_report(_tables(spark, data_dir), *window).select(*REPORT_SUMMARY)


def feature_churn(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202312") -> DataFrame:
    """Users of each feature in a month, and those of them who don't use it in the next month."""
    start, end = month_window(first)[0], month_window(last)[1]
    after = month_window(end.strftime("%Y%m"))[1]
    used = report_usage(_tables(spark, data_dir), start, after, grain="month").select("period_start", "code", "user_key")
    # A use marks its own month, and is the "next month" of the one before.
    marks = F.array(
        F.struct(F.col("period_start").alias("month"), F.lit(1).alias("now"), F.lit(0).alias("later")),
        F.struct(F.add_months("period_start", -1).alias("month"), F.lit(0).alias("now"), F.lit(1).alias("later")),
    )
    per_user = (
        used.select("code", "user_key", F.explode(marks).alias("mark"))
        .groupBy(F.col("mark.month").alias("month"), "code", "user_key")
        .agg(F.max("mark.now").alias("now"), F.max("mark.later").alias("later"))
        .where((F.col("now") == 1) & (F.col("month") < F.lit(end.isoformat()).cast("date")))
    )
    churned = F.sum(1 - F.col("later")).cast("long")
    return per_user.groupBy(month_key("month").alias("month_key"), "code").agg(
        F.count("*").alias("user_count"), churned.alias("churned_users"), (churned / F.count("*")).alias("churn_rate")
    )


def combination_report_by_user_type(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """The monthly report computed separately for retail, corporate and unknown account types."""
    tables = _tables(spark, data_dir)
    kind = F.when(F.col("user_type") == 0, "corporate").when(F.col("user_type").isNull(), "unknown").otherwise("retail")
    usage = with_user_attributes(
        windowed_usage(tables, month_window(first)[0], month_window(last)[1]), tables.users, keep={"account_type": kind}
    )
    keys = (PERIOD, "account_type")
    report = scored(combination_totals(feature_metrics(attach_combination(usage, keys), keys), keys), keys)
    summary = summary_columns(report)
    columns = [summary[name].alias(name) if name in summary else F.col(name) for name in REPORT_SUMMARY[1:]]
    return report.select(month_key(PERIOD).alias("month_key"), "account_type", *columns)


def month_close_restatement(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Every combination of each month as it was when the month closed, and as late rows have made it since."""
    tables = _tables(spark, data_dir)
    late = F.col("loaded_at") >= F.add_months("period_start", 1).cast("timestamp_ntz")
    usage = windowed_usage(tables, month_window(first)[0], month_window(last)[1], keys={"late": late})
    return lifecycle.month_close_restatement(usage, tables.users)


def signup_cohort_retention(spark: SparkSession, data_dir: str, first: str = "202309", last: str = "202401") -> DataFrame:
    """Users who registered in the same month: how many are active in each later month, and their volume."""
    tables = _tables(spark, data_dir)
    usage = windowed_usage(tables, month_window(first)[0], month_window(last)[1])
    return lifecycle.signup_cohort_retention(usage, tables.users, month_keys(first, last))


def feature_first_use_lag(spark: SparkSession, data_dir: str, start=LEDGER_SPAN[0], end=LEDGER_SPAN[1]) -> DataFrame:
    """Per code, how many days after their registration new users first used it."""
    tables = _tables(spark, data_dir)
    days = windowed_usage(tables, start, end, grain="day", measures={"last_at": (F.max("created_at"), F.max)})
    return lifecycle.feature_first_use_lag(days, tables.users.where(in_window("registered_at", start, end)))


def inflow_to_spending(spark: SparkSession, data_dir: str, start=LEDGER_SPAN[0], end=LEDGER_SPAN[1]) -> DataFrame:
    """Where incoming money goes next: the code of the user's next payment out, and how soon it follows."""
    tables = _tables(spark, data_dir)
    return lifecycle.inflow_to_spending(classify_features(tables.ledger, tables.external, tables.requests, start, end), tables.users)


def daily_funds_held(spark: SparkSession, data_dir: str, start=LEDGER_SPAN[0], end=LEDGER_SPAN[1]) -> DataFrame:
    """How much customer money the app holds at the end of each day, and how much users owe it."""
    tables = _tables(spark, data_dir)
    return movements.daily_funds_held(tables.ledger.where(in_window("created_at", start, end)), tables.users, start, end)


def feature_volume_bridge(spark: SparkSession, data_dir: str, first: str = "202310", last: str = "202401") -> DataFrame:
    """Why each feature's volume changed since the month before: users won or lost, or the same users moving more or less."""
    tables = _tables(spark, data_dir)
    usage = windowed_usage(tables, add_months(month_window(first)[0], -1), month_window(last)[1])
    return movements.feature_volume_bridge(usage, tables.users, month_keys(first, last))


def feature_uptake_effect(spark: SparkSession, data_dir: str, first: str = "202310", last: str = "202312") -> DataFrame:
    """Whether users who take up a feature then use the rest of the app on more days than those who don't."""
    tables = _tables(spark, data_dir)
    start, end = add_months(month_window(first)[0], -1), add_months(month_window(last)[1], 1)
    days = windowed_usage(tables, start, end, grain="day", measures={"tx_count": (F.count(F.lit(1)), F.sum)})
    return movements.feature_uptake_effect(days, tables.users, month_keys(first, last))


def next_best_feature(spark: SparkSession, data_dir: str, start=JANUARY[0], end=JANUARY[1], never=APP_BOOKED) -> DataFrame:
    """For each active user, the three features they don't use yet that go best with the ones they do."""
    tables = _tables(spark, data_dir)
    usage = windowed_usage(tables, start, end, measures={"tx_count": (F.count(F.lit(1)), F.sum)})
    return feature_sets.next_best_features(known_user_sums(usage, tables.users), never)


def anonymise_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three feeds, take the keys and memos of closed accounts out of them, and return all stored rows."""
    tables = _tables(spark, data_dir)
    target = shared_path(spark, "stored-feeds")
    closed_accounts.store_feeds(tables, target)
    closed_accounts.anonymise(spark, target, tables.users)
    return closed_accounts.stored_rows(spark, target)
