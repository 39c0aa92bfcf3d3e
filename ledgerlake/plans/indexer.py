"""Jobs over recorded indexer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import backfill
from ledgerlake.schemas import RAW_COLUMNS
from ledgerlake.session import use_utc
from ledgerlake.sources import indexer, tables


def indexer_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the pages a sequential reader fetches, in chunk order."""
    use_utc(spark)
    return indexer.indexer_page_scan(tables.indexer_pages(spark, tables_dir))


def normalize_indexer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexer items mapped to the RPC log shape."""
    use_utc(spark)
    return indexer.normalize_indexer_events(
        indexer.indexer_page_scan(tables.indexer_pages(spark, tables_dir)))


def indexer_backfill_rows(spark: SparkSession, tables_dir: str, ingested_at=None) -> DataFrame:
    """Landing rows of an indexer backfill (without writing them)."""
    from ledgerlake.plans.fetching import run_time_literal

    use_utc(spark)
    items = indexer.indexer_page_scan(tables.indexer_pages(spark, tables_dir))
    rows, _ = backfill.indexer_rows(items, run_time_literal() if ingested_at is None else ingested_at)
    return rows.select(*RAW_COLUMNS)
