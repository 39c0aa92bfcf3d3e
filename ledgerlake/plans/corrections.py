"""Jobs that publish, correct and complete what the recorded feeds hold."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import corrections, decode, latency, messages, quality
from ledgerlake.plans import streams
from ledgerlake.plans.jobs import JobFailed, landing_view, run_time, timestamp_literal, union_feeds
from ledgerlake.session import new_work_dir, path_exists, run_concurrently, use_utc
from ledgerlake.sinks import landing, marts
from ledgerlake.sources import tables
from ledgerlake.streaming import producer


def live_producer(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Publish the transfers of every hourly run whose ranges were all fetched; returns the
    published messages' fields with their run.

    Called again on the same ``work``, it publishes only runs that were not yet."""
    use_utc(spark)
    work = work or new_work_dir(spark, "live_producer")
    logs = tables.chain_logs(spark, tables_dir)
    producer.publish_runs(spark, tables.fetch_ranges(spark, tables_dir), logs, decode.token_contract(logs), work, uuid.uuid4().hex[:12])
    return messages.published_transfers(producer.read_topic(spark, work), keep=["run_id"])


def reorg_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical transfers of all recorded logs, those that the chain took back marked."""
    use_utc(spark)
    logs = tables.chain_logs(spark, tables_dir)
    return corrections.with_withdrawals(corrections.observed_transfers(
        logs, tables.fetch_ranges(spark, tables_dir), tables.block_headers(spark, tables_dir), decode.token_contract(logs)))


def _append_missing(spark: SparkSession, tables_dir: str, work: str, run_at: datetime) -> tuple[DataFrame, DataFrame]:
    """Land the events that a feed holds and the landing table lacks, with their partials;
    returns the appended rows and the whole table.

    A run that is started again with its own time takes no notice of the rows it left and
    replaces them.  What is missing is written down first, for the table is read and added to."""
    table, ingest_id = f"{work}/raw_transfers", f"repair-{run_at:%Y%m%dT%H%M%S%f}"
    landed = tables.raw_transfers(spark, tables_dir).select("event_id")
    if path_exists(spark, table):
        landed = landed.unionByName(landing.read_landing(spark, table, without_ingest_id=ingest_id).select("event_id"))
    missing = corrections.missing_events(union_feeds(spark, tables_dir, run_at).select(*schemas.RAW_COLUMNS), landed)
    missing_path = f"{work}/_missing/{uuid.uuid4().hex[:12]}"
    missing.withColumn("ingested_at", timestamp_literal(run_at)).write.parquet(missing_path)
    rows = spark.read.schema(schemas.RAW_TRANSFERS).parquet(missing_path)
    run_concurrently(
        lambda: streams.bootstrap_partials(spark, tables.raw_transfers(spark, tables_dir), f"{work}/rollups"),
        lambda: landing.append_raw(rows, table, ingest_id))
    landing.write_partials(rows, f"{work}/rollups", ingest_id)
    return rows, landing_view(spark, tables_dir, table)


def repair_missing_events(spark: SparkSession, tables_dir: str, work: str | None = None,
                          run_at: datetime | None = None) -> DataFrame:
    """Append every event that any feed holds and the landing table lacks, once, and refresh
    rollups and marts; returns the appended rows.  A second run appends nothing."""
    use_utc(spark)
    work = work or new_work_dir(spark, "repair_missing_events")
    rows, raw = _append_missing(spark, tables_dir, work, run_at or run_time())
    marts.publish_marts(spark, marts.build_marts(raw, f"{work}/_staging/{uuid.uuid4().hex[:12]}"), f"{work}/marts")
    return rows


def nightly_correction(spark: SparkSession, tables_dir: str, work: str | None = None,
                       run_at: datetime | None = None) -> DataFrame:
    """Add missed events, then rebuild the marts without events that the chain took back.

    The new marts replace the old ones only if the fact mart passes its checks; the landing
    table keeps all rows.  Returns the published fact mart."""
    use_utc(spark)
    work = work or new_work_dir(spark, "nightly_correction")
    _, raw = _append_missing(spark, tables_dir, work, run_at or run_time())
    withdrawn = reorg_correction(spark, tables_dir).where("withdrawn").select("event_id")
    staged = marts.build_marts(raw.join(withdrawn, "event_id", "left_anti").select(*schemas.RAW_COLUMNS),
                               f"{work}/_staging/{uuid.uuid4().hex[:12]}")
    gate = quality.quality_gate(spark.read.parquet(staged["fct_transfers"]), raw)
    failed = [r["check_name"] for r in gate.where("check_name != 'freshness' and not passed").collect()]
    if failed:
        raise JobFailed(f"checks failed: {', '.join(failed)}")
    return spark.read.parquet(marts.publish_marts(spark, staged, f"{work}/marts")["fct_transfers"])


def ingest_latency_daily(spark: SparkSession, tables_dir: str, late_after: float = 7200) -> DataFrame:
    """Per day of block time, how long events took to their first landing, and how many took
    more than ``late_after`` seconds."""
    use_utc(spark)
    path = new_work_dir(spark, "ingest_latency_daily")
    lags = latency.first_landings(tables.raw_transfers(spark, tables_dir)).groupBy("day", "lag").agg(F.count("*").alias("n"))
    lags.write.parquet(path)
    return latency.latency_daily(spark.read.schema(lags.schema).parquet(path), late_after)
