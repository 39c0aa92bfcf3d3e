"""How long events took from their block to the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def first_landings(raw: DataFrame) -> DataFrame:
    """Per event, the ``day`` of its block and the ``lag`` of its first landing in microseconds.

    Of landings at one moment, the one with the latest block time counts."""
    landed, block = F.unix_micros("ingested_at"), F.unix_micros("block_timestamp")
    first = raw.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min(F.struct(landed.alias("at"), (-block).alias("block"))).alias("x"))
    return first.select(F.to_date(F.timestamp_micros(-F.col("x.block"))).alias("day"), (F.col("x.at") + F.col("x.block")).alias("lag"))


def daily_quantiles(lags: DataFrame, percents: list[int]) -> DataFrame:
    """Exact quantiles of ``lag`` per day: the least one that so many percent do not exceed.

    ``lags`` holds ``day``, ``lag`` and ``n``, how often it occurs.  No day is sorted: the
    quantile's leading bits are found from a histogram, then the next ones among the lags
    that share these, so a task never orders more than 2**16 bars of a day."""
    ranks = lags.groupBy("day").agg(F.sum("n").alias("all")).select(
        "day", F.explode(F.array(*map(F.lit, percents))).alias("percent"), "all").select(
        "day", "percent", F.ceil(F.col("all") * F.col("percent") / 100).alias("rank"), F.lit(None).cast("long").alias("found"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        within = lags["day"].eqNullSafe(F.col("d"))
        if shift + DIGIT_BITS < 64:
            within &= F.shiftright("lag", shift + DIGIT_BITS) == F.col("found")
        bars = (lags.join(ranks.withColumnRenamed("day", "d"), within)
                .groupBy("day", "percent", "rank", F.shiftright("lag", shift).alias("bar")).agg(F.sum("n").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("day", "percent").orderBy("bar"))
        ranks = (bars.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
                 .select("day", "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("bar").alias("found")))
    return ranks.groupBy("day").pivot("percent", percents).agg(F.first("found"))


def latency_daily(lags: DataFrame, late_after: float) -> DataFrame:
    """Events, median, 95th percentile and greatest lag in seconds, and late events per day."""
    seconds = lambda name: F.col(name) / 1_000_000
    totals = lags.groupBy("day").agg(F.sum("n").alias("events"), F.max("lag").alias("most"),
                                     F.sum(F.when(seconds("lag") > late_after, F.col("n")).otherwise(0)).alias("late_events"))
    quantiles = daily_quantiles(lags, [50, 95]).withColumnRenamed("day", "d")
    return totals.join(quantiles, F.col("day").eqNullSafe(F.col("d"))).select(
        "day", "events", seconds("50").alias("median_lag"), seconds("95").alias("p95_lag"), seconds("most").alias("max_lag"), "late_events")
