"""The learned and approximate views, on small rows made up for the tests."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from mixlens.operators import sketches

USAGE = "period_start date, user_key long, code decimal(16,2), tx_count long, abs_volume decimal(29,4)"
CODES = [Decimal("1.00"), Decimal("2.12"), Decimal("9.00")]


def usage_rows(habits):
    """``habits``: {first code: code of the next month}; users of a kind behave alike."""
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    rows = []
    for user in range(80):
        first, then = list(habits.items())[user % len(habits)]
        for i, month in enumerate(months):
            rows.append((month, user, Decimal(first if (i + user // 2) % 2 == 0 else then), 1 + user % 3, Decimal(10)))
    return rows


def test_daily_active_users_are_close_to_the_exact_number(spark):
    rows = spark.range(90_000).select(
        (F.col("id") % 30_000).alias("user_key"), F.lit("ledger").alias("source"), F.expr("timestamp_ntz'2024-01-01 10:00:00'").alias("created_at")
    )
    found = sketches.approx_daily_active_users(rows).collect()
    assert len(found) == 1 and abs(found[0][1] - 30_000) < 1500
