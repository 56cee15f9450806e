"""How users' money and habits move from day to day and from month to month.

Rows are summed up per user before they meet the accounts.  A user is then at most one row per day or per month and
code, so windows over a user stay small however busy the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions.periods import as_date, month_key, month_window
from mixlens.operators.population import known_user_sums
from mixlens.sources.sinks import materialize


def daily_funds_held(ledger: DataFrame, users: DataFrame, start, end) -> DataFrame:
    """Users with a balance, and the sums of their balances above and below zero, at the end of each day in ``[start, end)``.

    A user's balance is that of the latest row so far.  Only the days on which it changes are kept per user: each adds
    its difference to that day, and the running total over the calendar is what the app holds.
    """
    latest = F.max(F.struct("created_at", "tx_id", "loaded_at", "resulting_balance"))
    closing = ledger.where("user_key is not null and resulting_balance is not null").groupBy("user_key", F.to_date("created_at").alias("day")).agg(latest.alias("latest"))
    balances = known_user_sums(closing, users).select("user_key", "day", F.col("latest.resulting_balance").alias("balance"))
    changes = balances.withColumn("before", F.lag("balance").over(Window.partitionBy("user_key").orderBy("day")))
    zero = F.lit(0).cast("decimal(19,4)")
    change = lambda part: F.sum(part("balance", zero) - F.coalesce(part("before", zero), zero))
    by_day = changes.groupBy("day").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("user_count"), change(F.greatest).alias("funds_held"), change(F.least).alias("overdrawn")
    )
    first, after = (F.lit(as_date(day).isoformat()).cast("date") for day in (start, end))
    calendar = ledger.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(after, 1))).alias("day"))
    so_far = lambda name, kind: F.coalesce(F.sum(name).over(Window.orderBy("day")), F.lit(0)).cast(kind).alias(name)  # a row per day
    return calendar.join(by_day, "day", "left").select(
        "day", so_far("user_count", "long"), so_far("funds_held", "decimal(38,4)"), so_far("overdrawn", "decimal(38,4)")
    )


def feature_volume_bridge(usage: DataFrame, users: DataFrame, months: list[str]) -> DataFrame:
    """Each code's volume in a month and in the month before, and which users make the difference.

    ``usage`` has a row per month, user and code.  Each row counts for its own month and, as the volume before, for the next.
    """
    volume = F.coalesce("abs_volume", F.lit(0)).alias("volume")
    sides = F.array(
        F.struct(F.col("period_start").alias("month"), F.lit(True).alias("is_now")),
        F.struct(F.add_months("period_start", 1).alias("month"), F.lit(False).alias("is_now")),
    )
    rows = known_user_sums(usage.select("period_start", "user_key", "code", volume), users)
    rows = rows.select("user_key", "code", "volume", F.explode(sides).alias("side")).select("user_key", "code", "volume", "side.*")
    rows = rows.where(month_key("month").isin(months))
    pairs = rows.groupBy("month", "user_key", "code").agg(
        F.sum(F.when(F.col("is_now"), F.col("volume"))).alias("now"), F.sum(F.when(~F.col("is_now"), F.col("volume"))).alias("before")
    )
    own = Window.partitionBy("month", "user_key")
    pairs = pairs.withColumn("is_active", F.count("now").over(own) > 0).withColumn("was_active", F.count("before").over(own) > 0)
    now, before = F.col("now"), F.col("before")
    parts = {
        "prev_volume": before,
        "arrived_volume": F.when(before.isNull() & ~F.col("was_active"), now),
        "adopted_volume": F.when(before.isNull() & F.col("was_active"), now),
        "continued_change": now - before,
        "dropped_volume": F.when(now.isNull() & F.col("is_active"), before),
        "departed_volume": F.when(now.isNull() & ~F.col("is_active"), before),
        "volume": now,
    }
    return pairs.groupBy(month_key("month").alias("month_key"), "code").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,4)").alias(name) for name, part in parts.items()]
    )


def feature_uptake_effect(days: DataFrame, users: DataFrame, months: list[str]) -> DataFrame:
    """Whether users who take up a code in a month are then active on more days with other codes than those who don't.

    ``days`` has a row per day, user and code, from the month before ``months`` to the one after.  A user's days with
    other codes are all active days but those on which the code was the only one.  So users who never use a code need no
    row of their own for it: their part is the sum over all compared users less that of the code's users.
    """
    sets = known_user_sums(days.groupBy("user_key", "period_start").agg(F.collect_set("code").alias("codes")), users)
    sets = materialize(sets.select("user_key", F.trunc("period_start", "month").alias("month"), "codes"), "user-days")
    compared_months = F.explode(F.array(*[F.lit(month_window(m)[0].isoformat()).cast("date") for m in months])).alias("at")

    # A month is the one before, the compared one and the one after of three comparisons.
    roles = F.array(*[F.struct(F.add_months("month", -k).alias("at"), F.lit(k).alias("role")) for k in (-1, 0, 1)])
    active = sets.groupBy("user_key", "month").agg(F.count("*").alias("days")).select("user_key", "days", F.explode(roles).alias("r"))
    in_role = lambda k: F.coalesce(F.sum(F.when(F.col("r.role") == k, F.col("days"))), F.lit(0))
    active = active.groupBy("user_key", F.col("r.at").alias("at")).agg(in_role(-1).alias("before"), in_role(0).alias("during"), in_role(1).alias("after"))
    compared = active.where("before > 0 and during > 0").where(month_key("at").isin(months)).select("user_key", "at", (F.col("after") - F.col("before")).alias("change"))

    alone = sets.select("user_key", "month", F.explode("codes").alias("code"), (F.size("codes") == 1).cast("long").alias("alone"))
    alone = alone.groupBy("user_key", "code", "month").agg(F.sum("alone").alias("alone"))
    uses = alone.groupBy("user_key", "code").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "alone"))).alias("alone"))
    alone_after = F.coalesce(F.try_element_at("alone", F.add_months("at", 1)), F.lit(0))
    uses = uses.select("*", compared_months).select("user_key", "at", "code", "first", alone_after.alias("alone_after")).join(compared, ["user_key", "at"])

    adopts, uses_already = F.col("first") == F.col("at"), F.col("first") <= F.col("at")
    change = F.col("change") - F.col("alone_after")
    by_code = uses.groupBy("at", "code").agg(
        F.count(F.when(adopts, 1)).alias("adopters"),
        F.sum(F.when(adopts, change)).alias("adopter_sum"),
        F.count(F.when(uses_already, 1)).alias("n_users"),
        F.sum(F.when(uses_already, F.col("change")).otherwise(F.col("alone_after"))).alias("not_others"),
    )
    totals = compared.groupBy("at").agg(F.count("*").alias("n_all"), F.sum("change").alias("all_sum"))
    found = by_code.where("adopters > 0").join(totals, "at").withColumn("others", F.col("n_all") - F.col("n_users"))
    means = found.withColumn("adopter_change", F.col("adopter_sum") / F.col("adopters")).withColumn(
        "other_change", F.try_divide(F.col("all_sum") - F.col("not_others"), F.col("others"))
    )
    return means.select(
        month_key("at").alias("month_key"), "code", "adopters", "others", "adopter_change", "other_change", (F.col("adopter_change") - F.col("other_change")).alias("effect")
    )
