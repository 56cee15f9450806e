"""Audits of the raw feeds: what the report drops, repeats or receives late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.periods import month_key

VALIDATION_RULES = ("null_user", "unknown_user", "null_feature", "unknown_feature", "null_amount")


def feed_rows(ledger: DataFrame, external: DataFrame, columns=("tx_id", "created_at", "user_key", "amount", "loaded_at")) -> DataFrame:
    """Both feeds as one bag with a ``source`` column."""
    cols = list(columns)
    return ledger.select(F.lit("ledger").alias("source"), *cols).unionByName(
        external.select(F.lit("external").alias("source"), *cols)
    )


def is_late(created: str = "created_at", loaded: str = "loaded_at") -> F.Column:
    """Loaded at or after the first instant of the month following the row's month."""
    next_month = F.add_months(F.trunc(F.to_date(created), "month"), 1)
    return F.col(loaded) >= F.to_timestamp_ntz(F.date_format(next_month, "yyyy-MM-dd"))


def late_arrival_audit(rows: DataFrame) -> DataFrame:
    """Per month of ``created_at``: rows, late rows, their absolute volume, and whether to backfill."""
    late = is_late()
    return (
        rows.groupBy(month_key("created_at").alias("month_key"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count(F.when(late, F.lit(1))).cast("long").alias("late_rows"),
            F.sum(F.when(late, F.abs("amount"))).cast("decimal(38,4)").alias("late_abs_volume"),
        )
        .withColumn("needs_backfill", F.col("late_rows") > 0)
    )


def duplicate_delivery_audit(ledger: DataFrame, external: DataFrame) -> DataFrame:
    """Per (source, month): rows, distinct rows over all columns, distinct ids, copies and re-sends.

    Identical rows collapse in a first partial aggregate, so the later
    grouping by id only sees distinct deliveries.
    """
    def per_source(df: DataFrame, source: str) -> DataFrame:
        others = [c for c in df.columns if c != "tx_id"]
        distinct_rows = df.groupBy("tx_id", *others).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = distinct_rows.groupBy(month_key("created_at").alias("month_key"), "tx_id").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        return per_id.groupBy("month_key").agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_distinct").cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        ).select(F.lit(source).alias("source"), "*")

    both = per_source(ledger, "ledger").unionByName(per_source(external, "external"))
    return both.select(
        "source",
        "month_key",
        "rows",
        "distinct_rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_ids")).alias("resent"),
    )


def unknown_user_audit(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Per (source, month): rows, rows dropped for a NULL or unknown user, their volume, unknown users.

    Rows are first reduced to (source, month, user) partial totals, so a
    user with a huge share of rows reaches the user lookup as one row.
    """
    per_user = rows.groupBy("source", month_key("created_at").alias("month_key"), "user_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.abs("amount")).alias("_abs")
    )
    known = users.select("user_key", F.lit(True).alias("_known"))
    flagged = per_user.join(known, "user_key", "left")
    dropped = F.col("_known").isNull()
    return flagged.groupBy("source", "month_key").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(dropped, F.col("_rows"))), F.lit(0)).cast("long").alias("dropped_rows"),
        F.sum(F.when(dropped, F.col("_abs"))).cast("decimal(38,4)").alias("dropped_abs_volume"),
        F.count(F.when(dropped & F.col("user_key").isNotNull(), F.lit(1))).cast("long").alias("unknown_users"),
    )


def orphan_request_audit(ledger: DataFrame, requests: DataFrame, raw_type: int = 1) -> DataFrame:
    """Per month: bank-transfer rows and those whose direction is unknown (no request, or no direction)."""
    typed = ledger.where(F.col("feature_type") == raw_type)
    lookup = requests.select("request_id", "bank_transfer_type")
    joined = typed.join(lookup, F.col("starting_request_id") == F.col("request_id"), "left")
    orphan = F.col("bank_transfer_type").isNull()
    return joined.groupBy(month_key("created_at").alias("month_key")).agg(
        F.count(F.lit(1)).cast("long").alias("type1_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_rows"),
        F.sum(F.when(orphan, F.abs("amount"))).cast("decimal(38,4)").alias("orphan_abs_volume"),
    )


def cross_source_id_collisions(ledger: DataFrame, external: DataFrame) -> DataFrame:
    """Ids present in both feeds with their row counts on each side."""
    left = ledger.groupBy("tx_id").agg(F.count(F.lit(1)).cast("long").alias("ledger_rows"))
    right = external.groupBy("tx_id").agg(F.count(F.lit(1)).cast("long").alias("external_rows"))
    return left.join(right, "tx_id", "inner")


def user_profile_audit(users: DataFrame) -> DataFrame:
    """Accounts by the first reason that keeps them out of (or lets them into) average age."""
    birth = F.col("date_of_birth")
    reason = (
        F.when(F.col("user_type").isNull(), "null_type")
        .when(F.col("user_type") == 0, "corporate")
        .when(birth.isNull(), "null_birth")
        .when(birth == F.lit("1900-01-01").cast("date"), "placeholder_birth")
        .when(birth > F.to_date("registered_at"), "future_birth")
        .otherwise("eligible")
    )
    return users.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("users"))


def validation_failures(ledger: DataFrame, users: DataFrame, feature_range=(0, 35), busiest: int = 1000) -> DataFrame:
    """Ledger rows with ``rules``: the array of rules each one fails (empty when valid).

    The ``busiest`` users, and rows without a user, are looked up by a small broadcast table of their own.  Only the
    others' rows are shuffled by ``user_key``, so no task holds all rows of a user with a large share of them.
    """
    known = users.select(F.col("user_key").alias("_user"), F.lit(True).alias("_known"))
    counts = ledger.groupBy("user_key").agg(F.count(F.lit(1)).alias("_rows"))
    busy = counts.orderBy(F.desc("_rows"), "user_key").limit(busiest).select(F.col("user_key").alias("_busy_user"), F.lit(True).alias("_busy"))
    busy = busy.join(known.withColumnRenamed("_known", "_busy_known"), F.col("_busy_user") == F.col("_user"), "left").drop("_user")
    marked = ledger.join(F.broadcast(busy), F.col("user_key").eqNullSafe(F.col("_busy_user")), "left")
    place = F.when(F.col("_busy"), F.xxhash64("tx_id", "loaded_at")).otherwise(F.col("user_key"))
    joined = marked.join(known, (place == F.col("_user")) & F.col("_busy").isNull(), "left")
    low, high = feature_range
    checks = [
        F.when(F.col("user_key").isNull(), F.lit("null_user")),
        F.when(F.col("user_key").isNotNull() & F.coalesce("_known", "_busy_known").isNull(), F.lit("unknown_user")),
        F.when(F.col("feature_type").isNull(), F.lit("null_feature")),
        F.when(~F.col("feature_type").between(low, high), F.lit("unknown_feature")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
    ]
    return joined.select(*ledger.columns, F.filter(F.array(*checks), lambda r: r.isNotNull()).alias("rules"))
