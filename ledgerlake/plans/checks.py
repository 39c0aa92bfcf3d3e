"""Data-quality jobs over the fact mart and the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import models, quality
from ledgerlake.session import use_utc
from ledgerlake.sources import tables


def _mart(spark: SparkSession, tables_dir: str, dedupe: bool, columns=None, keep_null_amounts: bool = False) -> DataFrame:
    use_utc(spark)
    return models.fct_transfers(tables.raw_transfers(spark, tables_dir), dedupe, columns, keep_null_amounts)


def check_unique(spark: SparkSession, tables_dir: str, dedupe: bool = False,
                 column: str = "event_id") -> DataFrame:
    """Duplicated ids in the fact mart (by default as built without dedup)."""
    return quality.check_unique(_mart(spark, tables_dir, dedupe, [column]), column)


def check_not_null(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    """Rows of the fact mart without an id or an amount."""
    return quality.check_not_null(_mart(spark, tables_dir, dedupe, ["tx_hash", "log_index"], keep_null_amounts=True))


def check_accepted_values(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    return quality.check_accepted_values(_mart(spark, tables_dir, dedupe, ["amount_raw"]))


def check_freshness(spark: SparkSession, tables_dir: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    use_utc(spark)
    return quality.check_freshness(tables.raw_transfers(spark, tables_dir), as_of)


def verify_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.verify_event_ids(tables.raw_transfers(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """All four checks over the canonical fact mart and the landing table."""
    mart = _mart(spark, tables_dir, dedupe=True, columns=["amount_raw"])
    return quality.quality_gate(mart, tables.raw_transfers(spark, tables_dir), as_of)
