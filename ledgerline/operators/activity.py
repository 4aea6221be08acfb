"""What an account did before each of its transactions, as input for fraud scoring.

A window of thirty days per account would put a busy account into one task.
Here the days of an account are worked on apart.  A period ends at a transaction
and begins at the same time of an earlier day, so a transaction needs single rows
of three days only: its own, the day before and the thirtieth before.  Each row is
sent to the days that need it, as a few numbers.  Of all other days the totals
will do, and only they are brought together per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MICROS_PER_DAY, is_failed

KEY = ("txn_id", "source_system")
#: The periods looked back on, in days.
DAY, MONTH = 1, 30


def _days_before(rows: DataFrame) -> DataFrame:
    """Per account and day: totals of the days that lie wholly in the month before, and the latest row before."""
    values = ("n", "amount", "failed")
    days = rows.groupBy("account_id", "day").agg(*[F.sum(c).alias(c) for c in values], F.max("at").alias("last"))
    order = Window.partitionBy("account_id").orderBy("day")
    totals = [F.sum(c).over(order.rangeBetween(1 - MONTH, -1)).alias(c) for c in values]
    last = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("last")
    return days.select("account_id", "day", F.struct(*totals, last).alias("before"))


def _by_day(rows: DataFrame) -> DataFrame:
    """All that an account's day needs: its rows (``age`` 0), those of two earlier days, totals, and first dealings."""
    place = ["account_id", "day", "at"]
    first = rows.where("merchant_id IS NOT NULL").groupBy("account_id", "merchant_id").agg(F.min(F.struct("at", "day")).alias("f"))
    ages = F.explode(F.array(*[F.lit(days) for days in (0, DAY, MONTH)])).alias("age")
    later = (F.col("age") * F.lit(MICROS_PER_DAY)).cast("long")
    # Only the transaction's own day needs to know which one it is.
    named = {c: F.when(F.col("age") == 0, F.col(c)) for c in (*KEY, "merchant_id")}
    return (
        rows.select("*", ages)
        .withColumns({"day": F.col("day") + F.col("age"), "at": F.col("at") + later, **named})
        .unionByName(_days_before(rows), allowMissingColumns=True)
        .unionByName(first.select("account_id", "merchant_id", "f.*", F.col("f.at").alias("first")), allowMissingColumns=True)
        .select(*place, *KEY, "merchant_id", "age", "n", "amount", "failed", "before", "first")
    )


def preceding_activity(rows: DataFrame) -> DataFrame:
    """Counts, amounts and failures of each transaction's account over the day and thirty days before.

    ``rows`` has one row per (txn_id, source_system), with an account and a time.
    Transactions at the same instant do not count for each other, and one exactly
    24 hours (or thirty days) older counts.  ``new_merchant`` tells whether the
    account never dealt with the merchant before; it is NULL without a merchant.
    """
    at = F.unix_micros("txn_time")
    timed = rows.select(
        *KEY,
        "account_id",
        "merchant_id",
        at.alias("at"),
        F.floor(at / F.lit(MICROS_PER_DAY)).cast("int").alias("day"),
        F.lit(1).alias("n"),
        "amount",
        is_failed(F.col("status")).cast("int").alias("failed"),
    )
    day = Window.partitionBy("account_id", "day")
    earlier = day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    age, zero = F.col("age"), F.lit(0)

    def within(days: int, value: str) -> Column:
        """Earlier rows of the same day, and those of the period's first day that have not left it yet."""
        v = F.col(value)
        passed = F.sum(F.when(age == 0, v).when(age == days, -v)).over(earlier)
        return F.coalesce(passed, zero) + F.coalesce(F.sum(F.when(age == days, v)).over(day), zero)

    def month(value: str) -> Column:
        return within(MONTH, value) + F.coalesce(F.max(f"before.{value}").over(day), zero)

    last = F.coalesce(F.max(F.when(age == 0, F.col("at"))).over(earlier), F.max("before.last").over(day))
    first = F.min("first").over(Window.partitionBy("account_id", "day", "merchant_id"))
    found = _by_day(timed).select(
        *KEY,
        "account_id",
        F.timestamp_micros("at").alias("txn_time"),
        within(DAY, "n").cast("long").alias("cnt_24h"),
        within(DAY, "amount").cast("decimal(28,2)").alias("amount_24h"),
        month("n").cast("long").alias("cnt_30d"),
        month("amount").cast("decimal(28,2)").alias("amount_30d"),
        month("failed").cast("long").alias("failed_30d"),
        ((F.col("at") - last) / F.lit(1_000_000.0)).alias("seconds_since_last"),
        F.when(F.col("merchant_id").isNotNull(), F.coalesce(F.col("at") == first, F.lit(False))).alias("new_merchant"),
        "age",
    )
    return found.where("age = 0").drop("age")
