"""Spark-native analytics for an on-chain token-transfer feed.

The package turns recorded chain logs, fetch attempts, block headers,
indexer pages and a keyed message topic into an append-only landing table,
canonical transfers, rollups, marts, data-quality checks and dashboard
reports.  Every job is a composition of DataFrame transformations, so
Catalyst sees each pipeline as one plan.

Layout:
  functions/  column expressions (hex codec, identity, amounts, time)
  sources/    readers with declared schemas, fetch replays, paging
  operators/  DataFrame -> DataFrame transformations
  sinks/      idempotent table writers
  streaming/  Structured Streaming ingest with per-batch table state
  plans/      end-to-end jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
