"""Feature sets beyond exact combinations: pairs, frequent sets and parents.

Users with the same exact combination behave identically here, so work is
done once per combination weighted by its user count, never per user.
Subsets are generated from a combination's code array, whose size is
bounded by the number of codes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.decimals import count, ratio
from mixlens.functions.text import join_codes
from mixlens.sources.sinks import materialize


def users_per_code_set(usage: DataFrame) -> DataFrame:
    """(codes array, users) for a single period's (user, code) usage rows."""
    per_user = usage.groupBy("user_key").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    return per_user.groupBy("codes").agg(F.count(F.lit(1)).cast("long").alias("users"))


def _pairs(codes: F.Column) -> F.Column:
    n = F.size(codes)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                lambda j: F.when(j < n, F.struct(codes[i].alias("a"), codes[j].alias("b"))),
            ),
        )
    )


def _subsets_up_to_three(codes: F.Column) -> F.Column:
    """All non-empty subsets of size 1 to 3 of a sorted array, each as a sorted array."""
    n = F.size(codes)
    singles = F.transform(codes, lambda c: F.array(c))
    pairs = F.transform(F.filter(_pairs(codes), lambda p: p.isNotNull()), lambda p: F.array(p["a"], p["b"]))
    triples = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.flatten(
                F.transform(
                    F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                    lambda j: F.transform(
                        F.sequence(j + 1, F.greatest(n - 1, j + 1)),
                        lambda k: F.when(k < n, F.array(codes[i], codes[j], codes[k])),
                    ),
                )
            ),
        )
    )
    return F.concat(singles, pairs, F.filter(triples, lambda t: t.isNotNull()))


def feature_pair_lift(usage: DataFrame) -> DataFrame:
    """Per pair of codes used together: users of both, support and lift."""
    sets = users_per_code_set(usage)
    total = sets.agg(F.sum("users")).scalar()
    pairs = (
        sets.select(F.explode(F.filter(_pairs(F.col("codes")), lambda p: p.isNotNull())).alias("p"), "users")
        .groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b"))
        .agg(F.sum("users").cast("long").alias("both_users"))
    )
    singles = sets.select(F.explode("codes").alias("code"), "users").groupBy("code").agg(F.sum("users").alias("n"))
    a = singles.select(F.col("code").alias("code_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("code").alias("code_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, "code_a").join(b, "code_b")
    both = F.col("both_users").cast("double")
    return joined.select(
        "code_a",
        "code_b",
        "both_users",
        (both / total.cast("double")).alias("support"),
        (both * total.cast("double") / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
    )


def frequent_feature_sets(usage: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of 1 to 3 codes used together by at least ``min_support`` of active users.

    Codes that are not frequent on their own cannot be in a frequent set, so
    they are removed from every combination before subsets are generated,
    and combinations that become equal are merged first.
    """
    sets = users_per_code_set(usage)
    total = sets.agg(F.sum("users")).scalar()
    # Exact decimals: as doubles, 0.07 of 100 users is more than 7.
    threshold = F.lit(str(min_support)).cast("decimal(12,10)") * total.cast("decimal(20,0)")
    frequent_codes = (
        sets.select(F.explode("codes").alias("code"), "users")
        .groupBy("code")
        .agg(F.sum("users").alias("n"))
        .where(F.col("n") >= threshold)
        .select("code")
    )
    reduced = (
        sets.select("codes", "users", F.explode("codes").alias("code"))
        .join(frequent_codes, "code", "left_semi")
        .groupBy("codes", "users")
        .agg(F.array_sort(F.collect_list("code")).alias("kept"))
        .groupBy("kept")
        .agg(F.sum("users").alias("users"))
    )
    counted = (
        reduced.select(F.explode(_subsets_up_to_three(F.col("kept"))).alias("itemset"), "users")
        .groupBy("itemset")
        .agg(F.sum("users").cast("long").alias("support_users"))
        .where(F.col("support_users") >= threshold)
    )
    return counted.select(
        join_codes(F.array_sort("itemset")).alias("itemset"),
        F.size("itemset").cast("int").alias("size"),
        "support_users",
        (F.col("support_users").cast("double") / total.cast("double")).alias("support"),
    )


def combination_parents(combinations: DataFrame, keys=("month_key",)) -> DataFrame:
    """Each combination linked to present combinations with exactly one code fewer.

    Every combination proposes its own one-smaller subsets (one per code)
    and an equi-join keeps those that exist.
    """
    keys = list(keys)
    codes = F.split("combination", "/")
    candidates = combinations.select(
        *keys,
        "combination",
        F.explode(
            F.transform(
                codes,
                lambda c: F.struct(
                    F.array_join(F.filter(codes, lambda other: other != c), "/").alias("parent"),
                    c.cast("decimal(16,2)").alias("dropped_code"),
                ),
            )
        ).alias("candidate"),
    ).where(F.size(codes) > 1)
    present = combinations.select(*keys, F.col("combination").alias("parent"))
    linked = candidates.select(*keys, "combination", "candidate.parent", "candidate.dropped_code").join(
        present, [*keys, "parent"], "inner"
    )
    return linked.select(*keys, "combination", "parent", "dropped_code")


def next_best_features(usage: DataFrame, never: list[str], k: int = 3) -> DataFrame:
    """The ``k`` codes that each user doesn't use yet and that go best with the user's own.

    A code's score is the mean share of its users among the users of each own code.  Codes in ``never`` are not suggested.
    Scores are exact decimals until they are rounded, so equal scores tie on every run.
    """
    per_user = materialize(usage.groupBy("user_key").agg(F.array_sort(F.collect_set("code")).alias("codes")), "user-code-sets")
    sets = per_user.groupBy("codes").agg(F.count("*").alias("users"))
    both = sets.select("users", "codes", F.explode("codes").alias("own")).select("users", "own", F.explode("codes").alias("code"))
    both = materialize(both.groupBy("own", "code").agg(F.sum("users").alias("users")), "code-pairs")
    of_own = both.where("own = code").select("own", F.col("users").alias("own_users"))
    shares = both.join(of_own, "own").where(~F.col("code").isin([Decimal(c) for c in never]))
    shares = shares.select("own", "code", ratio(count("users"), count("own_users")).alias("share"))
    fits = sets.select("codes", F.explode("codes").alias("own")).join(shares, "own").where(~F.array_contains("codes", F.col("code")))
    mean = F.sum("share") / F.size("codes")
    scores = fits.groupBy("codes", "code").agg(F.round(F.round(mean, 16), 9).alias("score")).where("score > 0")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), "code"))), 1, k)
    suggested = per_user.join(scores.groupBy("codes").agg(best.alias("best")), "codes").select("user_key", F.posexplode("best").alias("place", "hit"))
    return suggested.select("user_key", (F.col("place") + 1).alias("position"), F.col("hit.code").alias("code"), (-F.col("hit.rank")).cast("double").alias("score"))
