"""Jobs over the landing table: canonical rows, models, rollups and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import dedup, models, rollups
from ledgerlake.session import use_utc
from ledgerlake.sources import tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_transfers(spark, tables_dir)


def raw_table_scan(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The landing table with its declared columns, registered as a view."""
    use_utc(spark)
    return tables.scan_raw_table(spark, tables.table_path(tables_dir, "raw_transfers"), start, end)


def latest_transfers(spark: SparkSession, tables_dir: str, key=("event_id",)) -> DataFrame:
    """Newest observation of each event, with the exact token amount."""
    return dedup.latest_transfers(_raw(spark, tables_dir), key)


def stg_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_transfers(_raw(spark, tables_dir))


def with_token_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.with_token_amount(_raw(spark, tables_dir))


def with_size_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.enriched_transfers(_raw(spark, tables_dir))


def fct_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fct_transfers(_raw(spark, tables_dir))


# Columns the time marts use; their scans read only these (plus ordering).
TIME_MART_COLUMNS = ("block_timestamp", "amount_raw", "from_address")


def fct_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    canonical = models.canonical_transfers(_raw(spark, tables_dir), TIME_MART_COLUMNS)
    return rollups.hourly_activity(canonical).orderBy("hour")


def fct_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    canonical = models.canonical_transfers(_raw(spark, tables_dir), TIME_MART_COLUMNS)
    return rollups.daily_summary(canonical).orderBy("day")


def daily_summary_without_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart over every stored row, replays included."""
    enriched = models.with_token_amount(models.stg_transfers(_raw(spark, tables_dir)))
    return rollups.daily_summary(enriched).orderBy("day")


def raw_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.raw_hourly_rollup(_raw(spark, tables_dir))


def raw_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.raw_daily_rollup(_raw(spark, tables_dir))


def hourly_unique_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.approx_hourly_senders(_raw(spark, tables_dir))


def replay_inflation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.replay_inflation_daily(_raw(spark, tables_dir))


def dim_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address dimension: activity span, sent and received totals, counterparties."""
    return models.address_dimension(models.fct_transfers(
        _raw(spark, tables_dir), columns=("block_timestamp", "from_address", "to_address")))
