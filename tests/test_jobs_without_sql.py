"""Jobs whose output is open or approximate, checked against exact or
brute-force computations over the sf0.01 tables."""

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import decode, messages, models, reports
from ledgerlake.plans import indexer, jobs, marts
from ledgerlake.sources import tables


def _within(estimate, exact):
    return abs(estimate - exact) <= max(1, math.floor(0.02 * exact))


def test_approximate_senders_within_tolerance(spark, sf001):
    from ledgerlake.plans import reports as report_jobs

    approx = report_jobs.kpi_unique_senders_approx(spark, sf001).first().value
    exact = report_jobs.kpi_unique_senders(spark, sf001).first().value
    assert _within(approx, exact)
    hourly = {r.hour: r.unique_senders for r in marts.hourly_unique_senders_approx(spark, sf001).collect()}
    exact_h = {r.hour: r.unique_senders for r in marts.raw_hourly_rollup(spark, sf001).collect()}
    assert hourly.keys() == exact_h.keys()
    assert all(_within(hourly[h], exact_h[h]) and hourly[h] >= 1 for h in hourly)


def test_published_messages_parse_back_to_decoded_rows(spark, sf001):
    published = jobs.publish_messages(spark, sf001)
    assert {r.partition for r in published.select("partition").distinct().collect()} <= set(range(6))
    per_key = published.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    as_topic = published.selectExpr("key", "value", "'t' as topic", "partition",
                                    "cast(monotonically_increasing_id() as bigint) as offset",
                                    "current_timestamp() as timestamp")
    back = messages.to_raw_rows(as_topic).drop("partition", "offset", "ingested_at")
    logs = tables.chain_logs(spark, sf001)
    timed = logs.where(F.col("blockTimestamp").isNotNull() & (F.col("blockTimestamp") != ""))
    expected = decode.decode_transfers(timed, contract=decode.token_contract(logs))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def _brute_force_indexer_rows(spark, tables_dir):
    """Indexer rows computed in plain Python from the pages read."""
    import datetime as dt
    import hashlib

    items = indexer.indexer_page_scan(spark, tables_dir).collect()
    out = []
    for it in items:
        topics = [t for t in (it.raw_log_topics or []) if t != ""]
        if not topics or (topics[0] or "").lower() != decode.TRANSFER_TOPIC:
            continue
        data = it.raw_log_data or ""
        try:
            when = dt.datetime.fromisoformat(it.block_signed_at.replace("Z", "+00:00"))
        except (ValueError, AttributeError):
            continue
        if len(topics) < 3 or not data.startswith("0x") or len(data) < 3:
            continue
        try:
            amount = int(data[2:], 16)
        except ValueError:
            continue
        if amount >= 10**38:
            continue
        if when.tzinfo is None:
            when = when.replace(tzinfo=dt.timezone.utc)
        out.append((hashlib.sha256(f"{it.tx_hash}:{it.log_offset}".encode()).hexdigest(), it.tx_hash,
                    it.log_offset, it.block_height, when.astimezone(dt.timezone.utc).replace(tzinfo=None),
                    ("0x" + topics[1][-40:]).lower(), ("0x" + topics[2][-40:]).lower(), amount))
    return sorted(out)


def test_indexer_backfill_matches_brute_force(spark, sf001):
    rows = jobs.indexer_backfill(spark, sf001).drop("ingested_at").collect()
    got = sorted((r.event_id, r.tx_hash, r.log_index, r.block_number, r.block_timestamp,
                  r.from_address, r.to_address, int(r.amount_raw)) for r in rows)
    assert got == _brute_force_indexer_rows(spark, sf001)


def test_hourly_refresh_publishes_a_clean_fact_mart(spark, sf001):
    facts = jobs.hourly_refresh(spark, sf001)
    assert facts.groupBy("event_id").count().where("count > 1").count() == 0
    assert facts.where("amount_raw = 0").count() == 0
    raw_events = tables.raw_transfers(spark, sf001).where("amount_raw != 0").select("event_id").distinct()
    # every non-zero stored event survives unless the refresh landed a newer zero-amount version
    assert raw_events.join(facts, "event_id", "left_anti").count() <= facts.count() * 0.01


def test_dashboard_panels_equal_standalone_reports(spark, sf001):
    from ledgerlake.plans import reports as report_jobs

    panels = {r.panel: json.loads(r.result) for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert len(panels) == 13
    top = [(r.sender, r.transfers) for r in report_jobs.top_senders(spark, sf001).collect()]
    assert [(p["sender"], p["transfers"]) for p in panels["top_senders"]] == top
    counts = {r.size_bucket: r.transfer_count for r in report_jobs.count_by_size_bucket(spark, sf001).collect()}
    assert {p["size_bucket"]: p["transfer_count"] for p in panels["count_by_size_bucket"]} == counts
    assert panels["kpi_total_transfers"][0]["value"] == report_jobs.kpi_total_transfers(spark, sf001).first().value


def test_repeating_a_refresh_run_changes_nothing(spark, sf001):
    import datetime as dt
    import tempfile

    from ledgerlake.sinks import landing

    work = tempfile.mkdtemp(prefix="refresh-")
    run_at = dt.datetime(2025, 3, 16, 1, 0, 0)

    def snapshot():
        raw = sorted(landing.read_landing(spark, f"{work}/raw_transfers").collect())
        topic = sorted(spark.read.parquet(f"{work}/topic").collect())
        facts = sorted(spark.read.parquet(f"{work}/marts/fct_transfers").collect())
        return raw, topic, facts

    jobs.hourly_refresh(spark, sf001, work=work, run_at=run_at)
    first = snapshot()
    jobs.hourly_refresh(spark, sf001, work=work, run_at=run_at)
    assert snapshot() == first
    assert len(first[0]) == len(first[1]) > 0


def test_two_refreshes_at_one_chain_head_both_stay(spark, sf0001):
    import datetime as dt
    import tempfile

    from ledgerlake.sinks import landing

    work = tempfile.mkdtemp(prefix="refresh-")
    times = [dt.datetime(2025, 3, 16, 1), dt.datetime(2025, 3, 16, 2)]
    for run_at in times:
        jobs.hourly_refresh(spark, sf0001, work=work, run_at=run_at)
    landed = landing.read_landing(spark, f"{work}/raw_transfers").groupBy("ingested_at").count().collect()
    assert {r.ingested_at for r in landed} == set(times) and len({r["count"] for r in landed}) == 1


def test_feeds_reconcile_with_the_landing_table(spark, sf0001):
    newest = {}
    sides = []
    for rows in (jobs.union_feeds(spark, sf0001), tables.raw_transfers(spark, sf0001)):
        found = rows.select("event_id", "block_timestamp").collect()
        sides.append({r.event_id for r in found})
        for r in found:
            newest[r.event_id] = max(newest.get(r.event_id, r.block_timestamp), r.block_timestamp)
    fed, landed = sides
    expected = {}
    for event, at in newest.items():
        day = expected.setdefault(at.date(), [0, 0, 0, 0])
        for i, holds in enumerate((event in fed, event in landed, event not in landed, event not in fed)):
            day[i] += holds
    got = {r.day: [r.source_events, r.target_events, r.missing, r.unsourced]
           for r in jobs.feed_reconciliation_daily(spark, sf0001).collect()}
    assert got == expected
