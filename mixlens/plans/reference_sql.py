"""Plain SQL statements of what the main queries return.

Each statement reads the source tables by name (``ledger_entries``,
``app_users``, ...) and states a query's result a second way, without the
staging and partial aggregation of the Spark plans.  They are written for
DuckDB, so a small copy of the tables can be checked on one machine; the
statements live in the ``sql`` folder beside this module.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

JANUARY = ("2024-01-01", "2024-02-01")
# Bounds that hold every created_at, for the queries that read the whole history.
ALL_TIME = ("0001-01-01", "9999-12-31")


def _month_bounds(month: str) -> tuple[str, str]:
    year, mon = int(month[:4]), int(month[4:])
    return f"{year:04d}-{mon:02d}-01", f"{year + mon // 12:04d}-{mon % 12 + 1:02d}-01"


def _text(name: str) -> str:
    return (resources.files("mixlens.plans") / "sql" / f"{name}.sql").read_text()


def coded_rows(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("coded_rows").format(start=start, end=end)


def report_population(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("report_population").format(coded_rows=coded_rows(start, end))


def classified_rows(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return (
        "SELECT source, tx_id, created_at, user_key, feature_type, amount, code "
        f"FROM ({coded_rows(start, end)})"
    )


def report_rows(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return f"SELECT * FROM ({report_population(start, end)})"


def user_ages(at: str = JANUARY[0]) -> str:
    return _text("user_ages").format(at=at)


def user_code_usage(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("user_code_usage").format(report_population=report_population(start, end))


def daily_code_users(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("daily_code_users").format(report_population=report_population(start, end))


def combination_report(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    month_key = start[:4] + start[5:7]
    return _text("combination_report").format(
        report_population=report_population(start, end), start=start, month_key=month_key
    )


def monthly_history_totals(cutover: str = "2020-01-01") -> str:
    return _text("monthly_history_totals").format(cutover=cutover)


def cross_source_id_collisions() -> str:
    return _text("cross_source_id_collisions")


def exact_set_cohort(types=(0, 3, 8), month: str = "201608") -> str:
    start, end = _month_bounds(month)
    return _text("exact_set_cohort").format(
        start=start, end=end, month_key=month, types=", ".join(str(t) for t in types), type_count=len(set(types))
    )


def user_month_combinations() -> str:
    return _text("user_month_combinations").format(report_population=report_population(*ALL_TIME))


def combination_size_distribution() -> str:
    return _text("combination_size_distribution").format(user_month_combinations=user_month_combinations())


def feature_reach() -> str:
    return _text("feature_reach").format(report_population=report_population(*ALL_TIME))


def _code_list(codes: str) -> str:
    return ", ".join(codes.split("/"))


def users_with_all(codes: str = "1.00/2.12") -> str:
    return _text("users_with_all").format(
        report_population=report_population(), codes=_code_list(codes), code_count=len(set(codes.split("/")))
    )


def users_without_others(codes: str = "1.00/2.12/15.00") -> str:
    return _text("users_without_others").format(report_population=report_population(), codes=_code_list(codes))


def cohort_totals(codes: str = "1.00/2.12") -> str:
    return _text("cohort_totals").format(
        report_population=report_population(), codes=_code_list(codes), code_count=len(set(codes.split("/")))
    )


def lifetime_exclusive_cohort(start: str = "2016-08-01", end: str = "2016-09-01") -> str:
    return _text("lifetime_exclusive_cohort").format(start=start, end=end)


def mixed_scope_cohort(start: str = "2016-08-01", end: str = "2016-09-01") -> str:
    return _text("mixed_scope_cohort").format(start=start, end=end)


def exclusive_user_count(start: str = "2023-09-01", end: str = "2024-02-20") -> str:
    return _text("exclusive_user_count").format(start=start, end=end)


def unknown_user_audit() -> str:
    return _text("unknown_user_audit")


def ledger_check_codes(start: str, end: str) -> str:
    return _text("ledger_check_codes").format(start=start, end=end)


def users_by_feature_count(n: int = 3, month: str = "201608") -> str:
    start, end = _month_bounds(month)
    return _text("users_by_feature_count").format(n=n, start=start, end=end)


def single_feature_day_cohort(day: str = "2024-01-22") -> str:
    following = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    return _text("single_feature_day_cohort").format(ledger_check_codes=ledger_check_codes(day, following))


def exact_multiset_cohort(codes: str = "1.00/2.12/15.00", start: str = "2024-02-01", end: str = "2024-02-20") -> str:
    return _text("exact_multiset_cohort").format(
        ledger_check_codes=ledger_check_codes(start, end), codes=codes, start=start, end=end
    )


def duplicate_delivery_audit() -> str:
    return _text("duplicate_delivery_audit")


def late_arrival_audit() -> str:
    return _text("late_arrival_audit")


def combination_transitions(first: str = "202309", last: str = "202401") -> str:
    return _text("combination_transitions").format(
        user_month_combinations=user_month_combinations(), first=first, last=last
    )


def combination_retention(first: str = "202309", last: str = "202401") -> str:
    return _text("combination_retention").format(
        user_month_combinations=user_month_combinations(), first=first, last=last
    )


def orphan_request_audit() -> str:
    return _text("orphan_request_audit")


def unlabelled_codes() -> str:
    return _text("unlabelled_codes").format(report_population=report_population())


def user_profile_audit() -> str:
    return _text("user_profile_audit")


def first_month_combinations(first: str = "202309", last: str = "202401") -> str:
    return _text("first_month_combinations").format(
        user_month_combinations=user_month_combinations(), first=first, last=last
    )


def combination_trend(first: str = "202309", last: str = "202401") -> str:
    return _text("combination_trend").format(
        user_month_combinations=user_month_combinations(), first=first, last=last
    )


def filter_features(codes: str = "1.00/2.12/15.00") -> str:
    return _text("filter_features").format(coded_rows=coded_rows(), codes=_code_list(codes))


def user_feature_proportion() -> str:
    return _text("user_feature_proportion").format(report_population=report_population())


def _month_key(start: str) -> str:
    return start[:4] + start[5:7]


def combination_feature_metrics(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_feature_metrics").format(
        report_population=report_population(start, end), month_key=_month_key(start)
    )


def signed_volume_rates(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("signed_volume_rates").format(
        report_population=report_population(start, end), month_key=_month_key(start)
    )


def combination_user_counts(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_user_counts").format(report_population=report_population(start, end))


def flag_rare_combinations(threshold: str = "0.01", start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("flag_rare_combinations").format(
        combination_user_counts=combination_user_counts(start, end), threshold=threshold, month_key=_month_key(start)
    )


def flag_low_quartile(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("flag_low_quartile").format(
        combination_user_counts=combination_user_counts(start, end), month_key=_month_key(start)
    )


def user_concentration(top: int = 10, first: str = "202309", last: str = "202401") -> str:
    return _text("user_concentration").format(
        user_month_combinations=user_month_combinations(), top=top, first=first, last=last
    )


def feature_pair_lift(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("feature_pair_lift").format(report_population=report_population(start, end))


def archive_combination_report(month: str = "201608") -> str:
    start, end = _month_bounds(month)
    return _text("archive_combination_report").format(start=start, end=end, month_key=month)


def daily_combination_report(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("daily_combination_report").format(report_population=report_population(start, end))


def ordered_report(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("ordered_report").format(
        combination_user_counts=combination_user_counts(start, end), month_key=_month_key(start)
    )


def top_combinations(k: int = 100, start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("top_combinations").format(combination_report=combination_report(start, end), k=k)


def combination_codes(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_codes").format(report_population=report_population(start, end))


def label_combinations(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("label_combinations").format(
        combination_codes=combination_codes(start, end), month_key=_month_key(start)
    )


def combination_parents(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_parents").format(
        combination_codes=combination_codes(start, end), month_key=_month_key(start)
    )


def frequent_feature_sets(min_support: str = "0.01", start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("frequent_feature_sets").format(
        report_population=report_population(start, end), min_support=min_support
    )


def combination_breakdowns(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_breakdowns").format(
        report_population=report_population(start, end), month_key=_month_key(start)
    )


def combination_rate_lists(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("combination_rate_lists").format(
        report_population=report_population(start, end), month_key=_month_key(start)
    )


def load_ledger_files() -> str:
    return _text("load_ledger_files")


def load_external_feed() -> str:
    return _text("load_external_feed")


def lookup_combination(month_key: str = "202401", combination: str = "1.00/2.12") -> str:
    start, end = _month_bounds(month_key)
    return _text("lookup_combination").format(
        combination_report=combination_report(start, end), month_key=month_key, combination=combination
    )


def feature_deviations(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("feature_deviations").format(
        report_population=report_population(start, end), month_key=_month_key(start)
    )


def validate_ledger() -> str:
    return _text("validate_ledger")


def stored_report(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("stored_report").format(
        combination_report=combination_report(start, end),
        combination_breakdowns=combination_breakdowns(start, end),
        combination_rate_lists=combination_rate_lists(start, end),
        label_combinations=label_combinations(start, end),
    )


def refresh_month_to_date(as_of: str = "2024-02-20") -> str:
    """The stored month of a run on ``as_of``: the month to date, or the whole previous month on the 1st."""
    day_before = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    return stored_report(day_before.replace(day=1).isoformat(), as_of)


def close_previous_month(as_of: str = "2024-02-01") -> str:
    return (
        "SELECT month_key, combination, user_count, tx_count, abs_volume, net_volume, composite_rank, "
        f"composite_share, combination_names FROM ({refresh_month_to_date(as_of)})"
    )


def _month_range(first: str, last: str) -> list[str]:
    keys, month = [], first
    while month <= last:
        keys.append(month)
        _, following = _month_bounds(month)
        month = following[:4] + following[5:7]
    return keys


def backfill_months(first: str = "202309", last: str = "202401") -> str:
    """Every stored row of the months ``first`` to ``last``, each month reported on its own."""
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({stored_report(*_month_bounds(month))})" for month in _month_range(first, last)
    )


def backfill_late_months(first: str = "202309", last: str = "202401") -> str:
    """The stored headline columns of the months in range that received late rows."""
    return (
        "SELECT month_key, combination, user_count, tx_count, abs_volume, net_volume, composite_rank, "
        f"composite_share, combination_names FROM ({backfill_months(first, last)}) "
        f"WHERE month_key IN (SELECT month_key FROM ({late_arrival_audit()}) WHERE needs_backfill)"
    )


def reconcile_report(start: str = JANUARY[0], end: str = JANUARY[1]) -> str:
    return _text("reconcile_report").format(
        combination_report=combination_report(start, end),
        report_population=report_population(start, end),
        month_key=_month_key(start),
    )


def month_close_restatement(first: str = "202309", last: str = "202401") -> str:
    start, end = _month_bounds(first)[0], _month_bounds(last)[1]
    rows = report_population(start, end)
    in_time = "(SELECT * FROM {} WHERE loaded_at < date_trunc('month', created_at) + INTERVAL 1 MONTH)"
    closed = rows.replace("FROM ledger_entries", f"FROM {in_time.format('ledger_entries')}").replace("FROM external_entries", f"FROM {in_time.format('external_entries')}")
    return _text("month_close_restatement").format(closed_rows=closed, all_rows=rows)


def combination_report_by_user_type(months=("202309", "202310", "202311", "202312", "202401")) -> str:
    kinds = {"corporate": "user_type = 0", "retail": "user_type <> 0", "unknown": "user_type IS NULL"}
    parts = []
    for month in months:
        for kind, condition in kinds.items():
            report = combination_report(*_month_bounds(month)).replace("SELECT user_key FROM app_users", f"SELECT user_key FROM app_users WHERE {condition}")
            parts.append(f"SELECT month_key, '{kind}' AS account_type, * EXCLUDE (month_key) FROM ({report})")
    return " UNION ALL ".join(parts)


def signup_cohort_retention(first: str = "202309", last: str = "202401") -> str:
    start, end = _month_bounds(first)[0], _month_bounds(last)[1]
    return _text("signup_cohort_retention").format(report_population=report_population(start, end), start=start, end=end)


def feature_first_use_lag(start: str = "2023-09-01", end: str = "2024-02-20") -> str:
    return _text("feature_first_use_lag").format(report_population=report_population(start, end), start=start, end=end)


def inflow_to_spending(start: str = "2023-09-01", end: str = "2024-02-20") -> str:
    return _text("inflow_to_spending").format(report_population=report_population(start, end))


def daily_funds_held(start: str = "2023-09-01", end: str = "2024-02-20") -> str:
    return _text("daily_funds_held").format(start=start, end=end)


def feature_volume_bridge(start: str = "2023-09-01", end: str = "2024-02-01") -> str:
    return _text("feature_volume_bridge").format(report_population=report_population(start, end), start=start, end=end)


def feature_uptake_effect(start: str = "2023-09-01", end: str = "2024-02-01") -> str:
    return _text("feature_uptake_effect").format(report_population=report_population(start, end), end=end)


def next_best_feature(never: str = "0.00, 2.30, 2.60, 2.70, 2.80, 10.00, 15.00, 29.00") -> str:
    return _text("next_best_feature").format(report_population=report_population(), never=never)


def anonymise_closed_accounts() -> str:
    return _text("anonymise_closed_accounts")


def statements() -> dict[str, str]:
    """Each checked query's name and its statement at the queries' default parameters."""
    return {
        "classify_features": classified_rows(),
        "report_transactions": report_rows(),
        "user_ages": user_ages(),
        "user_feature_usage": user_code_usage(),
        "daily_feature_users": daily_code_users(),
        "combination_report": combination_report(),
        "monthly_history_totals": monthly_history_totals(),
        "cross_source_id_collisions": cross_source_id_collisions(),
        "exact_set_cohort": exact_set_cohort(),
        "user_month_combinations": user_month_combinations(),
        "combination_size_distribution": combination_size_distribution(),
        "feature_reach": feature_reach(),
        "users_with_all": users_with_all(),
        "users_without_others": users_without_others(),
        "cohort_totals": cohort_totals(),
        "lifetime_exclusive_cohort": lifetime_exclusive_cohort(),
        "mixed_scope_cohort": mixed_scope_cohort(),
        "exclusive_user_count": exclusive_user_count(),
        "unknown_user_audit": unknown_user_audit(),
        "users_by_feature_count": users_by_feature_count(),
        "single_feature_day_cohort": single_feature_day_cohort(),
        "exact_multiset_cohort": exact_multiset_cohort(),
        "duplicate_delivery_audit": duplicate_delivery_audit(),
        "late_arrival_audit": late_arrival_audit(),
        "combination_transitions": combination_transitions(),
        "combination_retention": combination_retention(),
        "orphan_request_audit": orphan_request_audit(),
        "unlabelled_codes": unlabelled_codes(),
        "user_profile_audit": user_profile_audit(),
        "first_month_combinations": first_month_combinations(),
        "combination_trend": combination_trend(),
        "filter_features": filter_features(),
        "user_feature_proportion": user_feature_proportion(),
        "combination_feature_metrics": combination_feature_metrics(),
        "signed_volume_rates": signed_volume_rates(),
        "flag_rare_combinations": flag_rare_combinations(),
        "flag_low_quartile": flag_low_quartile(),
        "user_concentration": user_concentration(),
        "feature_pair_lift": feature_pair_lift(),
        "archive_combination_report": archive_combination_report(),
        "daily_combination_report": daily_combination_report(),
        "ordered_report": ordered_report(),
        "top_combinations": top_combinations(),
        "label_combinations": label_combinations(),
        "combination_parents": combination_parents(),
        "frequent_feature_sets": frequent_feature_sets(),
        "combination_breakdowns": combination_breakdowns(),
        "combination_rate_lists": combination_rate_lists(),
        "load_ledger_files": load_ledger_files(),
        "load_external_feed": load_external_feed(),
        "lookup_combination": lookup_combination(),
        "feature_deviations": feature_deviations(),
        "validate_ledger": validate_ledger(),
        "refresh_month_to_date": refresh_month_to_date(),
        "close_previous_month": close_previous_month(),
        "backfill_months": backfill_months(),
        "backfill_late_months": backfill_late_months(),
        "reconcile_report": reconcile_report(),
        "combination_report_by_user_type": combination_report_by_user_type(),
        "month_close_restatement": month_close_restatement(),
        "signup_cohort_retention": signup_cohort_retention(),
        "feature_first_use_lag": feature_first_use_lag(),
        "inflow_to_spending": inflow_to_spending(),
        "daily_funds_held": daily_funds_held(),
        "feature_volume_bridge": feature_volume_bridge(),
        "feature_uptake_effect": feature_uptake_effect(),
        "next_best_feature": next_best_feature(),
        "anonymise_closed_accounts": anonymise_closed_accounts(),
    }
