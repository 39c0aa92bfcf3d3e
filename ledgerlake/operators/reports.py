"""Dashboard figures and panels.

Each report names the mart it reads, as the dashboard does: figures over the
landing table as stored, clock-hour panels over the hourly mart, running
totals and the daily table over the daily mart, bucket and top-k panels over
the fact mart.  Top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One base unit in token units.
MICRO = Decimal("0.000001")


def kpi_total_volume(raw: DataFrame) -> DataFrame:
    """Total token volume of the landing table, as a double (null when empty)."""
    return raw.agg((F.sum("amount_raw") * F.lit(MICRO)).cast("double").alias("value"))


def kpi_total_transfers(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("value"))


def kpi_unique_senders(raw: DataFrame) -> DataFrame:
    """Exact distinct senders, compared as stored."""
    return raw.agg(F.countDistinct("from_address").alias("value"))


def kpi_unique_senders_approx(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL estimate of distinct senders, compared as stored."""
    return raw.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("from_address", lg_k)),
                              F.lit(0)).cast("bigint").alias("value"))


def kpi_avg_transfer(raw: DataFrame) -> DataFrame:
    """Raw volume over row count, in token units, as a double."""
    return raw.agg((F.sum("amount_raw").cast("double") / F.count(F.lit(1)) / 1e6).alias("value"))


def kpi_peak_hourly_volume(hourly: DataFrame) -> DataFrame:
    return hourly.agg(F.max("volume_token").cast("double").alias("value"))


def volume_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy(F.hour("hour").alias("hour_of_day"))
            .agg(F.sum("volume_token").cast("double").alias("volume"))
            .orderBy("hour_of_day"))


def transfers_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy(F.hour("hour").alias("hour_of_day"))
            .agg(F.sum("transfer_count").cast("bigint").alias("transfers"))
            .orderBy("hour_of_day"))


def count_by_size_bucket(facts: DataFrame) -> DataFrame:
    """Transfers per size bucket with each bucket's share of all transfers.

    The share's window spans at most six rows (one per label)."""
    counts = facts.groupBy("size_bucket").agg(F.count(F.lit(1)).alias("transfer_count"))
    total = F.sum("transfer_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("transfer_count") / total)


def volume_by_size_bucket(facts: DataFrame) -> DataFrame:
    """Token volume per size bucket with its share of the total volume."""
    sums = facts.groupBy("size_bucket").agg(F.sum("amount_token").alias("_v"))
    total = F.sum("_v").over(Window.partitionBy())
    return sums.select("size_bucket", F.col("_v").cast("double").alias("volume_token"),
                       (F.col("_v").cast("double") / total.cast("double")).alias("share"))


def cumulative_volume(daily: DataFrame) -> DataFrame:
    """Running total of daily token volume, ascending by day.

    The window has no partition key: its input is one row per day, which
    stays small however large the fact table grows."""
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("day", F.sum("volume_token").over(w).cast("double").alias("cumulative_volume"))
            .orderBy("day"))


def _top_by_volume(facts: DataFrame, address: str, name: str, k: int, with_mean: bool) -> DataFrame:
    grouped = facts.groupBy(F.lower(address).alias(name)).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount_token").alias("_exact"))
    top = grouped.orderBy(F.desc("_exact"), F.asc(name)).limit(k)
    cols = [F.col(name), F.col("transfers"), F.col("_exact").cast("double").alias("volume")]
    if with_mean:
        cols.append((F.col("_exact").cast("double") / F.col("transfers")).alias("avg_size"))
    return top.select(*cols)


def top_senders(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the greatest token volume; ties by lower address."""
    return _top_by_volume(facts, "from_address", "sender", k, with_mean=True)


def top_receivers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k receivers with the greatest token volume; ties by lower address."""
    return _top_by_volume(facts, "to_address", "receiver", k, with_mean=False)


def daily_summary_report(daily: DataFrame) -> DataFrame:
    """Daily table, newest first, mean size rounded half-to-even to cents."""
    volume = F.col("volume_token").cast("double")
    return daily.select(
        "day", volume.alias("volume"), F.col("transfer_count").alias("transfers"),
        "unique_senders", F.bround(volume / F.col("transfer_count"), 2).alias("avg_size"),
    ).orderBy(F.desc("day"))
