"""End-to-end jobs that write tables: landing, compaction, publishing,
backfills, mart builds, the hourly refresh and the dashboard refresh.

Jobs write under ``work`` (a fresh folder of the session's checkpoint root
when not given) and return what they wrote, read back.  The landing table a
job builds on is the recorded ``raw_transfers`` of ``tables_dir`` plus the
job's own appended partitions, read together as one table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import backfill, decode, messages, models, quality, reports, rollups
from ledgerlake.session import new_work_dir, path_exists, run_concurrently, use_utc
from ledgerlake.sinks import compaction, landing, marts, publish
from ledgerlake.sources import indexer, ranges, rpc, tables
from ledgerlake.plans import streams
from ledgerlake.streaming import ingest


class JobFailed(RuntimeError):
    """A job stopped at a failed step; nothing after that step ran."""


def run_time() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(t: datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def landing_view(spark: SparkSession, tables_dir: str, appended: str | None) -> DataFrame:
    """The recorded landing table plus a job's appended partitions."""
    base = tables.raw_transfers(spark, tables_dir)
    if appended is None or not path_exists(spark, appended):
        return base
    return base.unionByName(landing.read_landing(spark, appended))


# ---------------------------------------------------------------- landing

def append_raw(spark: SparkSession, tables_dir: str, work: str | None = None,
               ingest_id: str = "append-0") -> DataFrame:
    """Land every converting message (repeats kept) as one batch; returns the
    rows appended with their month."""
    use_utc(spark)
    work = work or new_work_dir(spark, "append_raw")
    rows = messages.to_raw_rows(tables.transfer_messages(spark, tables_dir))
    table = f"{work}/raw_transfers"
    landing.append_raw(rows, table, ingest_id)
    return landing.read_landing(spark, table, with_month=True, ingest_id=ingest_id)


def compact_closed_months(spark: SparkSession, tables_dir: str, work: str | None = None,
                          batches: int = 4) -> DataFrame:
    """Land the recorded table in several batches, compact its closed months
    and return the table with each row's month."""
    use_utc(spark)
    work = work or new_work_dir(spark, "compact_closed_months")
    table = f"{work}/raw_transfers"
    raw = tables.raw_transfers(spark, tables_dir)
    slot = F.pmod(F.xxhash64("event_id", "ingested_at"), F.lit(batches))
    for b in range(batches):
        landing.append_raw(raw.where(slot == b), table, f"load-{b}")
    compaction.compact_closed_months(spark, table)
    return compaction.read_with_month(spark, table)


def publish_messages(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Publish one message per decoded transfer with a block time; returns
    the records written (key, value, partition)."""
    use_utc(spark)
    work = work or new_work_dir(spark, "publish_messages")
    logs = tables.chain_logs(spark, tables_dir)
    timed = logs.where(F.col("blockTimestamp").isNotNull() & (F.col("blockTimestamp") != ""))
    decoded = decode.decode_transfers(timed, contract=decode.token_contract(logs))
    encoded = messages.encode_messages(decoded, run_time().isoformat())
    publish.publish_messages(encoded, target=f"{work}/topic")
    return spark.read.schema("key string, value string, partition int").parquet(f"{work}/topic")


# ---------------------------------------------------------------- marts

def build_marts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Rebuild the fact, hourly and daily marts whole; returns the fact mart."""
    use_utc(spark)
    work = work or new_work_dir(spark, "build_marts")
    staged = marts.build_marts(tables.raw_transfers(spark, tables_dir), f"{work}/_staging")
    live = marts.publish_marts(spark, staged, f"{work}/marts")
    return spark.read.parquet(live["fct_transfers"])


# ---------------------------------------------------------------- backfills

def rpc_backfill(spark: SparkSession, tables_dir: str, work: str | None = None,
                 run_at: datetime | None = None) -> DataFrame:
    """Backfill recorded RPC ranges into the landing table; records failed
    ranges and rejects, writes rollup partials and rebuilds the marts.
    Returns the appended rows."""
    use_utc(spark)
    work = work or new_work_dir(spark, "rpc_backfill")
    run_at = run_at or run_time()
    attempts = tables.fetch_ranges(spark, tables_dir)
    logs = tables.chain_logs(spark, tables_dir)
    plan = backfill.rpc_backfill(attempts, logs, tables.block_headers(spark, tables_dir), timestamp_literal(run_at))
    ingest_id = f"rpc_backfill-{run_at:%Y%m%dT%H%M%S}"
    table = f"{work}/raw_transfers"
    rollup_root = f"{work}/rollups"
    # one decode pass, materialised; rows, rejects and the summary read it
    run_concurrently(
        lambda: streams.bootstrap_partials(spark, tables.raw_transfers(spark, tables_dir), rollup_root),
        lambda: plan.checked.write.mode("overwrite").parquet(f"{work}/_checked"),
        lambda: landing.write_failed_ranges(plan.failed, f"{work}/failed_ranges", ingest_id),
    )
    checked = spark.read.parquet(f"{work}/_checked")
    rows = plan.rows_from(checked)
    landing.append_raw(rows.select(*schemas.RAW_COLUMNS), table, ingest_id)
    landed = landing.read_landing(spark, table, ingest_id=ingest_id)
    staged = {}
    run_concurrently(
        lambda: landing.write_partials(landed, rollup_root, ingest_id),
        lambda: landing.write_rejects(plan.rejects_from(checked), f"{work}/rejected_records", ingest_id),
        lambda: staged.update(marts.build_marts(landing_view(spark, tables_dir, table), f"{work}/_staging")),
        lambda: backfill.run_summary(attempts, logs, plan, rows=rows).write.mode("overwrite").parquet(
            f"{work}/run_summary"),
    )
    marts.publish_marts(spark, staged, f"{work}/marts")
    return landed


def indexer_backfill(spark: SparkSession, tables_dir: str, work: str | None = None,
                     run_at: datetime | None = None) -> DataFrame:
    """Backfill recorded indexer pages into the landing table; any page
    error aborts before anything is written.  Returns the appended rows."""
    use_utc(spark)
    work = work or new_work_dir(spark, "indexer_backfill")
    run_at = run_at or run_time()
    items_path = f"{work}/_items"
    items = indexer.indexer_page_scan(tables.indexer_pages(spark, tables_dir))
    items.write.mode("overwrite").parquet(items_path)      # fails here on an error page
    rows, rejects = backfill.indexer_rows(spark.read.parquet(items_path), timestamp_literal(run_at))
    ingest_id = f"indexer_backfill-{run_at:%Y%m%dT%H%M%S}"
    table = f"{work}/raw_transfers"
    rollup_root = f"{work}/rollups"
    run_concurrently(
        lambda: streams.bootstrap_partials(spark, tables.raw_transfers(spark, tables_dir), rollup_root),
        lambda: landing.append_raw(rows, table, ingest_id),
    )
    landed = landing.read_landing(spark, table, ingest_id=ingest_id)
    staged = {}
    run_concurrently(
        lambda: landing.write_partials(landed, rollup_root, ingest_id),
        lambda: landing.write_rejects(rejects, f"{work}/rejected_records", ingest_id),
        lambda: staged.update(marts.build_marts(landing_view(spark, tables_dir, table), f"{work}/_staging")),
    )
    marts.publish_marts(spark, staged, f"{work}/marts")
    return landed


def union_feeds(spark: SparkSession, tables_dir: str, run_at: datetime | None = None) -> DataFrame:
    """The live, RPC-backfill and indexer feeds as one nine-column row set,
    tagged by feed, overlaps kept."""
    from ledgerlake.plans import fetching

    use_utc(spark)
    run_at = run_at or run_time()
    converted = messages.with_conversion(tables.transfer_messages(spark, tables_dir))
    live_rows, _ = ingest.batch_rows(converted)
    live = live_rows.select(*schemas.RAW_COLUMNS).withColumn("feed", F.lit("live"))
    rpc_rows = fetching.rpc_backfill_rows(spark, tables_dir, timestamp_literal(run_at)) \
        .withColumn("feed", F.lit("rpc_backfill"))
    pages = tables.indexer_pages(spark, tables_dir)
    if not indexer.pages_read(indexer.parsed_pages(pages)).where("page_error").isEmpty():
        pages = pages.where("false")        # an aborted crawl lands nothing; the other feeds do
    idx_rows, _ = backfill.indexer_rows(indexer.indexer_page_scan(pages), timestamp_literal(run_at))
    idx = idx_rows.select(*schemas.RAW_COLUMNS).withColumn("feed", F.lit("indexer"))
    return live.unionByName(rpc_rows).unionByName(idx)


def feed_reconciliation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many events the recorded feeds hold, how many the landing
    table holds, and how many are on one side only.  An event's day is that of
    its greatest block time on either side."""
    sides = [rows.select("event_id", "block_timestamp", F.lit(fed).alias("fed"))
             for rows, fed in ((union_feeds(spark, tables_dir), True), (tables.raw_transfers(spark, tables_dir), False))]
    events = (sides[0].unionByName(sides[1]).where(F.col("event_id").isNotNull()).groupBy("event_id")
              .agg(F.max("block_timestamp").alias("at"), F.bool_or("fed").alias("fed"), F.bool_or(~F.col("fed")).alias("landed")))
    return events.groupBy(F.to_date("at").alias("day")).agg(
        F.count_if("fed").alias("source_events"), F.count_if("landed").alias("target_events"),
        F.count_if(~F.col("landed")).alias("missing"), F.count_if(~F.col("fed")).alias("unsourced"))


# ---------------------------------------------------------------- refreshes

def hourly_refresh(spark: SparkSession, tables_dir: str, work: str | None = None,
                   run_at: datetime | None = None, back: int = 7200) -> DataFrame:
    """Land the newest live logs, check freshness, rebuild and check the
    marts, and publish them only if every check passes.  Returns the fact
    mart that was published."""
    use_utc(spark)
    work = work or new_work_dir(spark, "hourly_refresh")
    run_at = run_at or run_time()
    logs = tables.chain_logs(spark, tables_dir)
    attempts = tables.fetch_ranges(spark, tables_dir)
    head = ranges.chain_head_value(logs)
    lo, hi = head - back, head

    live = rpc.range_outcomes(attempts, ["live"])
    failed_live = live.where(~F.col("ok") & (F.col("start_block") <= hi) & (F.col("end_block") >= lo))
    if not failed_live.isEmpty():
        raise JobFailed("a live range in the refresh window failed all its attempts")

    live_ids = attempts.where(F.col("feed") == "live").select("range_id")
    live_logs = logs.join(live_ids, "range_id", "left_semi").where(
        F.col("blockTimestamp").isNotNull() & (F.col("blockTimestamp") != ""))
    decoded = decode.decode_transfers(live_logs, contract=decode.token_contract(logs))
    new_rows = decoded.where(F.col("block_number").between(lo, hi)).withColumn(
        "ingested_at", timestamp_literal(run_at))

    table = f"{work}/raw_transfers"
    ingest_id = f"hourly-{run_at:%Y%m%dT%H%M%S%f}"      # the run time tells runs apart, the chain head does not
    landing.append_raw(new_rows, table, ingest_id)
    landed = landing.read_landing(spark, table, ingest_id=ingest_id)
    publish.publish_messages(messages.encode_messages(landed, run_at.isoformat()),
                             target=f"{work}/topic/run={ingest_id}", replace=True)

    newest = landed.agg(F.max("block_timestamp")).first()[0]
    if newest is None:
        raise JobFailed("freshness: no new rows")
    fresh = quality.check_freshness(landed, newest).first()
    if not fresh["fresh"]:
        raise JobFailed("freshness: no row within two hours of the newest block time")

    raw = landing_view(spark, tables_dir, table)
    staged = marts.build_marts(raw, f"{work}/_staging/{ingest_id}")
    gate = quality.quality_gate(spark.read.parquet(staged["fct_transfers"]), raw, newest)
    failed = [r["check_name"] for r in gate.collect() if not r["passed"]]
    if failed:
        raise JobFailed(f"checks failed: {', '.join(failed)}")
    live_marts = marts.publish_marts(spark, staged, f"{work}/marts")
    return spark.read.parquet(live_marts["fct_transfers"])


def dashboard_refresh(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Recompute all thirteen dashboard panels in one refresh.

    Canonical rows are deduplicated once, on only the columns the panels use,
    and written to the refresh's folder; the fact, hourly and daily views are
    derived from that table, and all panels are computed in one action, where
    Spark reuses the shared exchanges.  Figures read the landing table, as the
    dashboard does.  Returns one row per panel: its name, row count and rows
    as a JSON array."""
    use_utc(spark)
    work = work or new_work_dir(spark, "dashboard_refresh")
    raw = tables.raw_transfers(spark, tables_dir)
    canonical_path = f"{work}/canonical"
    models.canonical_transfers(raw, PANEL_COLUMNS).write.mode("overwrite").parquet(canonical_path)
    canonical = spark.read.parquet(canonical_path)
    facts = models.with_size_bucket(canonical).where(F.col("amount_raw") != 0)
    hourly = rollups.hourly_activity(canonical)
    daily = rollups.daily_summary(canonical)
    panels = {
        "kpi_total_volume": reports.kpi_total_volume(raw),
        "kpi_total_transfers": reports.kpi_total_transfers(raw),
        "kpi_unique_senders": reports.kpi_unique_senders_approx(raw),
        "kpi_avg_transfer": reports.kpi_avg_transfer(raw),
        "kpi_peak_hourly_volume": reports.kpi_peak_hourly_volume(hourly),
        "volume_by_hour_of_day": reports.volume_by_hour_of_day(hourly),
        "transfers_by_hour_of_day": reports.transfers_by_hour_of_day(hourly),
        "count_by_size_bucket": reports.count_by_size_bucket(facts),
        "volume_by_size_bucket": reports.volume_by_size_bucket(facts),
        "top_senders": reports.top_senders(facts),
        "top_receivers": reports.top_receivers(facts),
        "cumulative_volume": reports.cumulative_volume(daily),
        "daily_summary_report": reports.daily_summary_report(daily),
    }
    out = None
    for name, df in panels.items():
        row = df.agg(F.lit(name).alias("panel"), F.count(F.lit(1)).alias("rows"),
                     F.to_json(F.collect_list(F.struct(*df.columns))).alias("result"))
        out = row if out is None else out.unionByName(row)
    return out


# Columns of the canonical rows the dashboard panels use.
PANEL_COLUMNS = ("block_timestamp", "amount_raw", "from_address", "to_address")
