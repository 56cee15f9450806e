"""What becomes of users and of their money over time.

Rows are summed up per user before they meet the accounts, and no step holds all rows of one user in one task: the
busiest account may own a large part of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.decimals import round2
from mixlens.functions.periods import month_key
from mixlens.functions.text import join_codes
from mixlens.operators.population import known_user_sums


def month_close_restatement(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Users, rows and volume of each (month, combination) at the month's close and now, side by side.

    ``usage`` has a row per period, user, code and ``late``, which tells rows that arrived after the close.  Both
    versions of a user's month come from the same rows, so the ledger is read once.
    """
    closed = ~F.col("late")

    def version(name: str, rows: Column) -> Column:
        pick = lambda column: F.when(rows, F.col(column))
        codes = F.array_sort(F.collect_set(pick("code")))
        return F.struct(
            F.lit(name).alias("version"), codes.alias("codes"), F.sum(pick("tx_count")).alias("tx_count"), F.sum(pick("abs_volume")).alias("abs_volume")
        )

    months = known_user_sums(usage.groupBy("period_start", "user_key").agg(version("closed", closed).alias("closed"), version("current", F.lit(True)).alias("current")), users)
    versions = months.select("period_start", F.explode(F.array("closed", "current")).alias("v")).select("period_start", "v.*").where(F.size("codes") > 0)
    measures = []
    for measure, value in (("user_count", F.lit(1)), ("tx_count", F.col("tx_count")), ("abs_volume", F.col("abs_volume"))):
        for name in ("closed", "current"):
            total = F.sum(F.when(F.col("version") == name, value))
            measures.append((round2(total) if measure == "abs_volume" else total.cast("long")).alias(f"{name}_{measure}"))
    report = versions.groupBy(month_key("period_start").alias("month_key"), join_codes("codes").alias("combination")).agg(*measures)
    same = [F.col(f"closed_{m}").eqNullSafe(F.col(f"current_{m}")) for m in ("user_count", "tx_count", "abs_volume")]
    return report.withColumn("changed", ~(same[0] & same[1] & same[2]))


def signup_cohort_retention(usage: DataFrame, users: DataFrame, months: list[str]) -> DataFrame:
    """Each month's new users in that month and the later ones of ``months``, also where none of them was active."""
    cohort = F.date_format("registered_at", "yyyyMM").alias("cohort_month")
    active = usage.groupBy("period_start", "user_key").agg(F.sum("abs_volume").alias("abs_volume"))
    activity = (
        active.join(users.select("user_key", cohort), "user_key")
        .groupBy("cohort_month", month_key("period_start").alias("month_key"))
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("abs_volume").cast("decimal(38,4)").alias("abs_volume"))
    )
    sizes = users.groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.withColumn("month_key", F.explode(F.array(*[F.lit(m) for m in months]))).where("month_key >= cohort_month")
    since = F.months_between(F.to_date("month_key", "yyyyMM"), F.to_date("cohort_month", "yyyyMM")).cast("int")
    users_active = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(activity, ["cohort_month", "month_key"], "left").select(
        "cohort_month",
        "month_key",
        since.alias("months_since"),
        "cohort_users",
        users_active.alias("active_users"),
        (users_active / F.col("cohort_users")).alias("retention_rate"),
        "abs_volume",
    )


def feature_first_use_lag(days: DataFrame, new_users: DataFrame) -> DataFrame:
    """Quantiles, per code, of the days from registration to first use.

    ``days`` has a row per day, user and code with ``last_at``, the user's last such row of that day.  A day counts if
    that row does not precede the registration.  Quantiles are exact: they are read off the number of users per lag.
    """
    rows = days.join(new_users.select("user_key", "registered_at"), "user_key").where("last_at >= registered_at")
    lag = F.datediff("period_start", F.to_date("registered_at"))
    lags = rows.groupBy("user_key", "code").agg(F.min(lag).alias("lag")).groupBy("code", "lag").agg(F.count(F.lit(1)).alias("n"))
    by_code = Window.partitionBy("code")
    counted = lags.select("code", "lag", F.sum("n").over(by_code.orderBy("lag")).alias("up_to"), F.sum("n").over(by_code).alias("user_count"))
    at = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("user_count"), F.col("lag")))
    return counted.groupBy("code").agg(
        F.max("user_count").alias("user_count"),
        at(25).alias("p25_days"),
        at(50).alias("median_days"),
        at(75).alias("p75_days"),
        at(90).alias("p90_days"),
        F.max("lag").alias("max_days"),
    )


def micros(ts: str) -> Column:
    """A zone-less timestamp as a number of microseconds, whatever the session's time zone."""
    seconds = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.expr(f"extract(SECOND FROM {ts})") * 1_000_000).cast("long")


def inflow_to_spending(coded: DataFrame, users: DataFrame) -> DataFrame:
    """Per inflow code and code of the user's next outflow: inflows, their volume and the mean wait.

    The next outflow is the first with a later time; of several at that time, the one with the lowest code.  Timelines are cut
    into hours.  Within an hour a window looks ahead; beyond it, the first outflow of the user's next hour that has one
    is carried back, and a user has no more hours than the period.
    """
    rows = coded.where("code is not null and user_key is not null and amount <> 0").select("user_key", micros("created_at").alias("at"), "code", "amount")
    received = F.when(F.col("amount") > 0, F.col("amount"))
    moments = rows.groupBy("user_key", F.floor(F.col("at") / 3_600_000_000).alias("hour"), "at", "code").agg(
        F.count(received).alias("n"), F.sum(received).alias("volume"), F.min(F.when(F.col("amount") < 0, F.struct("at", "code"))).alias("outflow")
    )
    # Going back in time, the least outflow so far is the next one.
    later = Window.partitionBy("user_key", "hour").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("user_key", "hour").agg(F.min("outflow").alias("outflow"))
    later_hours = Window.partitionBy("user_key").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_key", "hour", F.min("outflow").over(later_hours).alias("carried"))
    found = moments.withColumn("next", F.min("outflow").over(later)).where("n > 0").join(carried, ["user_key", "hour"])
    found = found.withColumn("next", F.coalesce("next", "carried"))
    wait = F.col("n") * (F.col("next.at") - F.col("at")).cast("decimal(20,0)")
    paid = found.groupBy("user_key", "code", F.col("next.code").alias("next_code")).agg(F.sum("n").alias("n"), F.sum("volume").alias("volume"), F.sum(wait).alias("wait"))
    return known_user_sums(paid, users).groupBy(F.col("code").alias("inflow_code"), F.coalesce(F.col("next_code").cast("string"), F.lit("none")).alias("next_code")).agg(
        F.sum("n").alias("inflow_count"),
        F.sum("volume").cast("decimal(38,4)").alias("inflow_volume"),
        (F.sum("wait").cast("double") / F.sum("n") / 3_600_000_000).alias("mean_wait_hours"),
    )
