"""The coded transaction population of the report.

Ledger rows of a bank-transfer type take their direction from the transfer
request that started them; partner-feed rows have no subtypes at all.  Both
feeds are unioned as a bag (an id present in both counts twice) and each row
gets its refined feature code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.periods import in_window, period_start
from mixlens.functions.taxonomy import REPORT_RULES, refine_code

CODED_COLUMNS = ["source", "tx_id", "created_at", "user_key", "feature_type", "amount", "resulting_balance", "code"]


def lookup_types(rules) -> list[int]:
    """Raw types whose rules need the transfer direction of their request."""
    return sorted({r.raw_type for r in rules if any(c == "bank_transfer_type" for c, _ in r.conditions)})


def enrich_transfer_type(ledger: DataFrame, requests: DataFrame, rules=REPORT_RULES) -> DataFrame:
    """Add ``bank_transfer_type`` from the starting request, keeping unmatched rows.

    Only rows whose code depends on the direction take part in the join, so
    the shuffle carries those rows alone, and the many rows without a request
    id never pile up on the single partition that NULL keys hash to.
    """
    types = lookup_types(rules)
    needs = (F.col("feature_type").isin(types) & F.col("starting_request_id").isNotNull()) if types else F.lit(False)
    lookup = requests.select(F.col("request_id"), F.col("bank_transfer_type"))
    # ``needs`` alone is pushed into the scan; its NULL-safe complement takes every other row.
    typed = (
        ledger.where(needs)
        .join(lookup, F.col("starting_request_id") == F.col("request_id"), "left")
        .drop("request_id")
    )
    other = ledger.where(~F.coalesce(needs, F.lit(False))).withColumn("bank_transfer_type", F.lit(None).cast("int"))
    return typed.unionByName(other)


def code_ledger(ledger: DataFrame, requests: DataFrame, rules=REPORT_RULES) -> DataFrame:
    """Ledger rows with their refined ``code`` (and ``source = 'ledger'``)."""
    enriched = enrich_transfer_type(ledger, requests, rules)
    return enriched.select(
        F.lit("ledger").alias("source"),
        "tx_id",
        "created_at",
        "user_key",
        "feature_type",
        "amount",
        "resulting_balance",
        refine_code(rules).alias("code"),
    )


def align_external(external: DataFrame, keep=()) -> DataFrame:
    """Partner rows with the ledger's columns; the five it lacks are NULL.  ``keep`` adds columns."""
    return external.select(
        "tx_id",
        "created_at",
        "user_key",
        "feature_type",
        "amount",
        F.lit(None).cast("decimal(19,4)").alias("resulting_balance"),
        F.lit(None).cast("long").alias("starting_request_id"),
        F.lit(None).cast("int").alias("remittance_type"),
        F.lit(None).cast("int").alias("card_tx_type"),
        F.lit(None).cast("boolean").alias("is_offline"),
        *keep,
    )


def code_external(external: DataFrame, rules=REPORT_RULES) -> DataFrame:
    aligned = align_external(external).withColumn("bank_transfer_type", F.lit(None).cast("int"))
    return aligned.select(
        F.lit("external").alias("source"),
        "tx_id",
        "created_at",
        "user_key",
        "feature_type",
        "amount",
        "resulting_balance",
        refine_code(rules).alias("code"),
    )


def window_filter(window) -> "F.Column | None":
    """``[start, end)`` on ``created_at``, or any of several such ranges; None means no filter."""
    if window is None:
        return None
    ranges = [window] if len(window) == 2 and not isinstance(window[0], (tuple, list)) else list(window)
    condition = None
    for start, end in ranges:
        part = in_window("created_at", start, end)
        condition = part if condition is None else condition | part
    return condition


def classify_features(ledger, external, requests, start=None, end=None, rules=REPORT_RULES, windows=None) -> DataFrame:
    """Every ledger and partner row in ``[start, end)`` (or in any of ``windows``) with its refined code.

    The window is applied to each feed before the union and the join, so it
    is pushed into both Parquet scans.
    """
    condition = window_filter(windows if windows is not None else ((start, end) if start is not None else None))
    if condition is not None:
        ledger = ledger.where(condition)
        if external is not None:
            external = external.where(condition)
    coded = code_ledger(ledger, requests, rules)
    if external is not None:
        coded = coded.unionByName(code_external(external, rules))
    return coded


def known_user_rows(coded: DataFrame, users: DataFrame) -> DataFrame:
    """Rows the report counts: a code, and a user with an account row."""
    return coded.where(F.col("code").isNotNull()).join(users.select("user_key"), "user_key", "left_semi")


def known_user_sums(sums: DataFrame, users: DataFrame) -> DataFrame:
    """Sums per user of users with an account row.

    Account keys are unique, so an inner join does what a semi join would.  Spark moves a semi join below the aggregate,
    where it meets every row of a busy user.
    """
    return sums.join(users.select("user_key"), "user_key")


def with_period(df: DataFrame, grain: str = "month", ts: str = "created_at") -> DataFrame:
    return df.withColumn("period_start", period_start(ts, grain))

