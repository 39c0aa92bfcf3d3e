"""What addresses hold, and how long senders stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_balances(facts: DataFrame) -> DataFrame:
    """Per address and day with a transfer: amounts received and sent, and the balance at the day's end.

    Transfers are summed per day before the running total, so the window sees an
    address once a day, however busy it is."""
    none = F.lit(0).cast("decimal(38,6)")
    moves = facts.select(F.to_date("block_timestamp").alias("day"), F.inline(F.array(
        F.struct(F.col("to_address").alias("address"), F.col("amount_token").alias("received"), none.alias("sent")),
        F.struct(F.col("from_address").alias("address"), none.alias("received"), F.col("amount_token").alias("sent")))))
    days = moves.where(F.col("address").isNotNull()).groupBy("address", "day").agg(
        *[F.sum(c).cast("decimal(38,6)").alias(c) for c in ("received", "sent")])
    so_far = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(38,6)"))


def sender_retention(facts: DataFrame) -> DataFrame:
    """Per first day of sending and number of days after it: how many of those senders sent again.

    Each sender becomes one set of days; all later steps work on one row per pair of days."""
    days = (facts.where(F.col("from_address").isNotNull()).groupBy("from_address")
            .agg(F.collect_set(F.to_date("block_timestamp")).alias("days")))
    active = (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("n")))
    cohorts = active.groupBy("cohort_day").agg(
        F.map_from_entries(F.collect_list(F.struct("days_after", "n"))).alias("active"),
        F.max(F.date_add("cohort_day", F.col("days_after"))).alias("last_day"))
    # One row per calendar day is left, so a window over all of them is small.
    span = F.date_diff(F.max("last_day").over(Window.partitionBy()), F.col("cohort_day"))
    size, again = F.col("active")[0], F.coalesce(F.col("active")[F.col("days_after")], F.lit(0).cast("long"))
    return (cohorts.withColumn("span", span)
            .select("cohort_day", "active", F.explode(F.sequence(F.lit(0), "span")).alias("days_after"))
            .select("cohort_day", "days_after", size.alias("cohort_size"), again.alias("active_senders"), (again / size).alias("share")))
