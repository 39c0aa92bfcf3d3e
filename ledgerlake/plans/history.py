"""Jobs on how balances, senders and reported figures develop over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import addresses, models, restatements
from ledgerlake.plans import jobs
from ledgerlake.session import new_work_dir, use_utc
from ledgerlake.sources import tables


def address_balances_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each address received, sent and held, for each day on which it had transfers."""
    use_utc(spark)
    return addresses.daily_balances(models.fct_transfers(
        tables.raw_transfers(spark, tables_dir), columns=("block_timestamp", "from_address", "to_address")))


def sender_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a day's new senders sent again after one, two or more days."""
    use_utc(spark)
    return addresses.sender_retention(models.fct_transfers(
        tables.raw_transfers(spark, tables_dir), columns=("block_timestamp", "from_address")))


def daily_restatements(spark: SparkSession, tables_dir: str, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each day's events and volume as first reported and as known now."""
    use_utc(spark)
    return restatements.daily_restatements(tables.raw_transfers(spark, tables_dir), delay)


def event_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields on which the feeds and the landing table disagree about an event, with who holds which value.

    The feeds are decoded once: their distinct contents are written to the job's folder."""
    use_utc(spark)
    landed = tables.raw_transfers(spark, tables_dir).withColumn("feed", F.lit("raw_transfers"))
    observed = restatements.distinct_observations(jobs.union_feeds(spark, tables_dir).unionByName(landed))
    path = new_work_dir(spark, "event_conflicts")
    observed.write.parquet(path)
    return restatements.conflicts(spark.read.schema(observed.schema).parquet(path))
