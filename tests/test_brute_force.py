"""Set-based and ordering queries against brute-force pandas versions on small tables."""

import itertools
import os
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from mixlens.plans import queries as q
from mixlens.plans.report import report_usage
from mixlens.sources.tables import Tables

JANUARY = ("2024-01-01", "2024-02-01")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def user_sets(spark, folder):
    """Each active known user's set of codes in January 2024, computed on the driver for checking."""
    usage = report_usage(Tables.in_folder(spark, folder), *JANUARY).select("user_key", "code").toPandas()
    return {user: frozenset(group["code"]) for user, group in usage.groupby("user_key")}


def test_pair_lift(spark, folder, user_sets):
    total = len(user_sets)
    singles = Counter(c for s in user_sets.values() for c in s)
    pairs = Counter(p for s in user_sets.values() for p in itertools.combinations(sorted(s), 2))
    got = {(r["code_a"], r["code_b"]): r for r in q.feature_pair_lift(spark, folder).collect()}
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        row = got[(a, b)]
        assert row["both_users"] == n
        assert row["support"] == pytest.approx(n / total)
        assert row["lift"] == pytest.approx(n * total / (singles[a] * singles[b]))


def test_frequent_sets(spark, folder, user_sets):
    total = len(user_sets)
    support = Counter()
    for s in user_sets.values():
        ordered = sorted(s)
        for size in (1, 2, 3):
            support.update(itertools.combinations(ordered, size))
    expected = {
        "/".join(f"{c:.2f}" for c in items): n for items, n in support.items() if n / total >= 0.01
    }
    got = {r["itemset"]: r["support_users"] for r in q.frequent_feature_sets(spark, folder).collect()}
    assert got == expected


def test_parents(spark, folder, user_sets):
    present = {"/".join(f"{c:.2f}" for c in sorted(s)) for s in user_sets.values()}
    expected = set()
    for text in present:
        codes = text.split("/")
        if len(codes) < 2:
            continue
        for i, dropped in enumerate(codes):
            parent = "/".join(codes[:i] + codes[i + 1:])
            if parent in present:
                expected.add((text, parent, Decimal(dropped)))
    got = {(r["combination"], r["parent"], r["dropped_code"]) for r in q.combination_parents(spark, folder).collect()}
    assert got == expected


def _counts(user_sets):
    return Counter("/".join(f"{c:.2f}" for c in sorted(s)) for s in user_sets.values())


def test_ordered_positions(spark, folder, user_sets):
    counts = _counts(user_sets)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = sorted((r["row_order"], r["combination"], r["user_count"]) for r in q.ordered_report(spark, folder).collect())
    assert [(c, n) for _, c, n in got] == expected
    assert [p for p, _, _ in got] == list(range(1, len(expected) + 1))


def test_low_quartile_and_rare_flags(spark, folder, user_sets):
    counts = _counts(user_sets)
    q1 = float(np.percentile(list(counts.values()), 25))  # linear interpolation
    low = {r["combination"]: (r["q1"], r["is_low"]) for r in q.flag_low_quartile(spark, folder).collect()}
    total = sum(counts.values())
    rare = {r["combination"]: r["is_rare"] for r in q.flag_rare_combinations(spark, folder).collect()}
    for combination, n in counts.items():
        assert low[combination] == (pytest.approx(q1), int(n <= q1))
        assert rare[combination] == int(n * 100 <= total)


def test_top_combinations_follow_composite_rank(spark, folder):
    report = q.combination_report(spark, folder).toPandas()
    report = report.sort_values(["composite_rank", "user_count", "combination"], ascending=[True, False, True])
    expected = list(report["combination"][:100])
    got = [r["combination"] for r in sorted(q.top_combinations(spark, folder).collect(), key=lambda r: r["position"])]
    assert got == expected


def test_heavy_hitters(spark, folder, user_sets):
    counts = _counts(user_sets)
    total = sum(counts.values())
    got = {r["combination"]: r["user_count_approx"] for r in q.approx_top_combinations(spark, folder).collect()}
    for combination, n in counts.items():
        if n / total >= 0.011:
            assert combination in got
        if n / total < 0.009:
            assert combination not in got
    for combination, approx in got.items():
        assert abs(approx - counts[combination]) <= 0.01 * counts[combination]


def test_approximate_reach_is_close(spark, folder):
    exact = {(r["month_key"], r["code"]): r["user_count"] for r in q.feature_reach(spark, folder).collect()}
    approx = {(r["month_key"], r["code"]): r["user_count_approx"] for r in q.approx_feature_reach(spark, folder).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_amount_quantiles_are_observed_values_near_rank(spark, folder):
    tables = Tables.in_folder(spark, folder)
    from mixlens.plans.queries import _january_rows

    rows = _january_rows(tables).where("amount is not null").select("code", "amount").toPandas()
    got = {r["code"]: r for r in q.approx_amount_quantiles(spark, folder).collect()}
    for code, group in rows.groupby("code"):
        values = sorted(abs(v) for v in group["amount"])
        n = len(values)
        assert got[code]["n_rows"] == n
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[code][name]
            rank = int(np.ceil(quantile * n))
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (code, name)
            assert min(abs(p - rank) for p in positions) <= max(1, 0.01 * n)
