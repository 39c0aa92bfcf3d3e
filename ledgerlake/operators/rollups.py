"""Hourly and daily rollups of the landing table and the marts.

Counts and sums are exact (``decimal(38,0)`` / ``decimal(38,6)``).  Exact
distinct senders use ``countDistinct``, which Spark plans as a two-level
aggregation on (bucket, sender) with map-side combining, so a busy sender
does not concentrate in one task.  Mergeable partials keep an HLL sketch of
the senders (``hll_sketch_agg``) that unions across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timeutil import day_of, hour_of

# log2 of the HLL sketch size: about 0.8% standard error, exact for small sets.
SKETCH_LG_K = 14


def _mean(volume: str, count: str):
    return F.col(volume).cast("double") / F.col(count)


def raw_hourly_rollup(raw: DataFrame) -> DataFrame:
    """Per UTC hour of block time: rows, raw volume, distinct senders as stored."""
    return raw.groupBy(hour_of(F.col("block_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount_raw").alias("volume_raw"),
        F.countDistinct("from_address").alias("unique_senders"),
    )


def raw_daily_rollup(raw: DataFrame) -> DataFrame:
    """Per UTC day of block time: rows, raw volume, distinct senders, mean raw amount."""
    return raw.groupBy(day_of(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount_raw").alias("volume_raw"),
        F.countDistinct("from_address").alias("unique_senders"),
    ).withColumn("avg_amount_raw", _mean("volume_raw", "transfer_count"))


def hourly_activity(enriched: DataFrame) -> DataFrame:
    """Per UTC hour: transfers, exact token volume, distinct lower-cased senders."""
    return enriched.groupBy(hour_of(F.col("block_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount_token").alias("volume_token"),
        F.countDistinct(F.lower("from_address")).alias("unique_senders"),
    )


def daily_summary(enriched: DataFrame) -> DataFrame:
    """Per UTC day: transfers, exact token volume, distinct senders, mean amount."""
    return enriched.groupBy(day_of(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount_token").alias("volume_token"),
        F.countDistinct(F.lower("from_address")).alias("unique_senders"),
    ).withColumn("avg_amount_token", _mean("volume_token", "transfer_count"))


def approx_hourly_senders(raw: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC hour, an HLL estimate of distinct senders as stored."""
    return raw.groupBy(hour_of(F.col("block_timestamp")).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("from_address", lg_k)).alias("unique_senders"))


def replay_inflation_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day: raw rows, distinct events, and the rows beyond one per event."""
    return raw.groupBy(day_of(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("event_id").alias("events"),
    ).withColumn("replay_rows", F.col("raw_rows") - F.col("events"))


# ---------------------------------------------------------------- partials

def partial_rollup(rows: DataFrame, grain: str, lg_k: int = SKETCH_LG_K, exact: bool = False) -> DataFrame:
    """Mergeable partial aggregates of landed rows per ``grain`` ('hour'/'day').

    Each partial holds the exact count and raw volume, an HLL sketch of the
    senders and its estimate of their number, or with ``exact`` the exact number.
    That is counted apart: beside a distinct count, Spark would build and shuffle
    one sketch per sender.
    """
    bucket = hour_of(F.col("block_timestamp")) if grain == "hour" else day_of(F.col("block_timestamp"))
    sketch = F.hll_sketch_agg("from_address", lg_k)
    partial = rows.groupBy(bucket.alias(grain)).agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount_raw").alias("volume_raw"),
        F.hll_sketch_estimate(sketch).alias("unique_senders"),
        sketch.alias("senders_sketch"),
    )
    if not exact:
        return partial
    counted = rows.groupBy(bucket.alias("_bucket")).agg(F.countDistinct("from_address").alias("_senders"))
    return partial.join(counted, partial[grain].eqNullSafe(counted["_bucket"])).withColumn(
        "unique_senders", F.col("_senders")).drop("_bucket", "_senders")


def combine_partials(partials: DataFrame, grain: str) -> DataFrame:
    """Partials as one per ``grain``, still mergeable with others."""
    senders = F.hll_union_agg("senders_sketch", True)
    return partials.groupBy(grain).agg(
        F.sum("transfer_count").cast("bigint").alias("transfer_count"),
        F.sum("volume_raw").cast("decimal(38,0)").alias("volume_raw"),
        F.hll_sketch_estimate(senders).alias("unique_senders"), senders.alias("senders_sketch"))


def merge_partials(partials: DataFrame, grain: str) -> DataFrame:
    """Merge stored partials into one row per ``grain``: exact count and
    volume, distinct senders from the union of the sketches."""
    merged = partials.groupBy(grain).agg(
        F.sum("transfer_count").cast("bigint").alias("transfer_count"),
        F.sum("volume_raw").cast("decimal(38,0)").alias("volume_raw"),
        F.hll_sketch_estimate(F.hll_union_agg("senders_sketch", True)).alias("unique_senders"),
    )
    if grain == "day":
        merged = merged.withColumn("avg_amount_raw", _mean("volume_raw", "transfer_count"))
    return merged
