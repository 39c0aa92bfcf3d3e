"""Dashboard jobs: figures and panels over the landing table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import models, reports, rollups
from ledgerlake.session import use_utc
from ledgerlake.sources import tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_transfers(spark, tables_dir)


# Columns the time marts use; the scans read only these (plus ordering).
_TIME_MART_COLUMNS = ("block_timestamp", "amount_raw", "from_address")


def _hourly(spark, tables_dir):
    return rollups.hourly_activity(models.canonical_transfers(_raw(spark, tables_dir), _TIME_MART_COLUMNS))


def _daily(spark, tables_dir):
    return rollups.daily_summary(models.canonical_transfers(_raw(spark, tables_dir), _TIME_MART_COLUMNS))


def _facts(spark, tables_dir, columns=("amount_raw", "from_address")):
    return models.fct_transfers(_raw(spark, tables_dir), columns=columns)


def kpi_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_total_volume(_raw(spark, tables_dir))


def kpi_total_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_total_transfers(_raw(spark, tables_dir))


def kpi_unique_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_unique_senders(_raw(spark, tables_dir))


def kpi_unique_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_unique_senders_approx(_raw(spark, tables_dir))


def kpi_avg_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_avg_transfer(_raw(spark, tables_dir))


def kpi_peak_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_peak_hourly_volume(_hourly(spark, tables_dir))


def volume_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_by_hour_of_day(_hourly(spark, tables_dir))


def transfers_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transfers_by_hour_of_day(_hourly(spark, tables_dir))


def count_by_size_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by_size_bucket(_facts(spark, tables_dir))


def volume_by_size_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_by_size_bucket(_facts(spark, tables_dir))


def cumulative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_volume(_daily(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_senders(_facts(spark, tables_dir), k)


def top_receivers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_receivers(_facts(spark, tables_dir, ("amount_raw", "to_address")), k)


def daily_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary_report(_daily(spark, tables_dir))
