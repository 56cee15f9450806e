"""Next outflows, first uses and sketches on small rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from mixlens.operators import lifecycle, sketches

START = dt.datetime(2024, 1, 1)


def test_next_outflow_equals_a_search_of_the_timeline(spark):
    rng = random.Random(1)
    rows = []
    for user, n in ((1, 400), (2, 30), (3, 5), (4, 1)):  # the first is much busier than the others
        for _ in range(n):
            at = START + dt.timedelta(minutes=rng.choice([rng.randrange(3000), 60 * rng.randrange(40)]), microseconds=rng.choice([0, 0, 1]))
            rows.append((user, at, Decimal(rng.choice(["1.00", "2.12", "15.00"])), Decimal(rng.choice([-3, -1, 0, 2, 2, 5]))))
    rows += rows[:5] + [(9, START, Decimal("1.00"), Decimal(7)), (1, START, None, Decimal(7)), (None, START, Decimal("1.00"), Decimal(7)), (2, START, Decimal("1.00"), None)]
    want = {}
    counted = [r for r in rows if r[0] in (1, 2, 3, 4) and r[2] is not None and r[3]]
    for user, at, code, amount in counted:
        if amount > 0:
            later = min(((t, c) for u, t, c, a in counted if u == user and a < 0 and t > at), default=(None, None))
            n, volume, wait = want.get((code, later[1]), (0, 0, dt.timedelta()))
            want[code, later[1]] = (n + 1, volume + amount, wait + (later[0] - at if later[0] else dt.timedelta()))
    coded = spark.createDataFrame(rows, "user_key long, created_at timestamp_ntz, code decimal(16,2), amount decimal(19,4)")
    users = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "user_key long")
    found = lifecycle.inflow_to_spending(coded, users).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {(c, "none" if o is None else str(o)): (n, v) for (c, o), (n, v, _) in want.items()}
    for r in found:
        n, _, wait = want[r[0], None if r[1] == "none" else Decimal(r[1])]
        assert r[4] is None if r[1] == "none" else abs(r[4] - wait.total_seconds() / 3600 / n) < 1e-9


def test_a_first_use_may_fall_on_the_day_of_registration(spark):
    day = START.date()
    days = spark.createDataFrame(
        [(day, 1, 1, START + dt.timedelta(hours=9)), (day, 2, 1, START + dt.timedelta(hours=8)), (day + dt.timedelta(3), 2, 1, START + dt.timedelta(3)), (day, 3, 1, START)],
        "period_start date, user_key long, code int, last_at timestamp_ntz",
    )
    users = spark.createDataFrame([(u, START + dt.timedelta(hours=9)) for u in (1, 2, 3)], "user_key long, registered_at timestamp_ntz")
    assert [tuple(r) for r in lifecycle.feature_first_use_lag(days, users).collect()] == [(1, 2, 0, 0, 3, 3, 3)]


def test_merged_sketches_count_users_of_several_days_once(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 20_000).alias("user_key"), F.lit(1).alias("code"), F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(cast(id / 20000 as int))").alias("created_at")
    )
    days = sketches.daily_user_sketches(rows.union(rows.limit(3).selectExpr("cast(null as long)", "code", "created_at")))
    assert days.count() == 3
    month = sketches.approx_feature_reach(days).collect()
    assert len(month) == 1 and month[0]["month_key"] == "202401" and abs(month[0]["user_count_approx"] - 20_000) < 400
