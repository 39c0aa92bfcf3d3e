"""Publishing whole runs, withdrawn and missed events, landing latency."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import log_row, raw_df
from ledgerlake import schemas
from ledgerlake.operators import corrections, latency
from ledgerlake.plans import corrections as jobs
from ledgerlake.plans import marts as mart_jobs
from ledgerlake.sinks import landing
from ledgerlake.sources import rpc
from ledgerlake.streaming import producer

T0 = dt.datetime(2025, 3, 4)


def attempt(range_id, run_id, start, error=None, number=1, feed="live", hour=0):
    return (range_id, run_id, feed, start, start + 9, number, T0 + dt.timedelta(hours=hour), None if error else 200, error)


def tables_folder(spark, **tables):
    """A folder of the feed's tables with the given rows; the other tables are empty."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_run_is_published_only_when_whole_and_only_once(spark):
    logs = [log_row(1, tx="0xa1"), log_row(1, tx="0xa1"), log_row(2, tx="0xa2", ts=None), log_row(2, tx="0xa3", data="0xzz"),
            log_row(3, tx="0xb1"), log_row(20, tx="0xc1", ts="0x0")]
    attempts = [attempt(1, 1, 0), attempt(2, 1, 10), attempt(9, 1, 20),                  # the last range has no logs
                attempt(3, 2, 0), *(attempt(10 + n, 2, 10, f"lost {n}", n) for n in range(1, 5)), attempt(15, 2, 10, None, 5),
                attempt(18, 3, 0, "once", 1), attempt(20, 3, 0, None, 2)]
    work = tempfile.mkdtemp(prefix="runs-")
    first = jobs.live_producer(spark, tables_folder(spark, chain_logs=logs, fetch_ranges=attempts), work)
    assert sorted((r.run_id, r.tx_hash) for r in first.collect()) == [(1, "0xa1"), (1, "0xa1"), (3, "0xc1")]
    assert [tuple(r) for r in spark.read.parquet(f"{work}/failed_ranges").select("run_id", "start_block", "error").collect()] == [(2, 10, "lost 4")]
    assert sorted(r.start_block for r in spark.read.parquet(f"{work}/refetch").collect()) == [0, 10]
    assert [r.reason for r in spark.read.parquet(f"{work}/rejected_records").collect()] == ["bad_hex"]

    # A later run fetches the lost run's blocks again; the published ones stay as they are.
    logs += [log_row(30, tx="0xb1"), log_row(31, tx="0xb2")]
    attempts += [attempt(30, 4, 0), attempt(31, 4, 10)]
    again = jobs.live_producer(spark, tables_folder(spark, chain_logs=logs, fetch_ranges=attempts), work)
    assert sorted((r.run_id, r.tx_hash) for r in again.collect()) == [(1, "0xa1"), (1, "0xa1"), (3, "0xc1"), (4, "0xb1"), (4, "0xb2")]


def test_an_undelivered_message_leaves_its_run_unpublished(spark, monkeypatch):
    folder = tables_folder(spark, chain_logs=[log_row(1)], fetch_ranges=[attempt(1, 1, 0)])
    work = tempfile.mkdtemp(prefix="runs-")
    with monkeypatch.context() as broken:
        broken.setattr(producer, "read_topic", lambda spark, work: spark.createDataFrame([], producer.TOPIC))
        with pytest.raises(RuntimeError, match="0 of 1 messages"):
            jobs.live_producer(spark, folder, work)
    assert jobs.live_producer(spark, folder, work).count() == 1


def test_only_the_first_attempts_count_in_their_order(spark):
    rows = [attempt(5, 1, 0, "x", 1), attempt(4, 1, 0, "y", 1), attempt(7, 1, 0, None, 2), attempt(6, 1, 0, None, 2)]
    attempts = spark.createDataFrame(rows, schemas.FETCH_RANGES)
    assert [r.range_id for r in rpc.live_run_ranges(attempts).collect()] == [6]
    assert [(r.range_id, r.error) for r in rpc.live_run_ranges(attempts, allowed=2).collect()] == [(None, "x")]


def test_the_last_observation_tells_whether_an_event_stands(spark):
    logs = [log_row(1, tx="0xback", removed=True), log_row(2, tx="0xback"), log_row(1, tx="0xgone"), log_row(2, tx="0xgone", removed=True),
            log_row(1, tx="0xkept"), log_row(2, tx="0xboth", removed=True), log_row(2, tx="0xboth"), log_row(2, tx="0xboth", removed=True),
            log_row(1, tx="0xtimed", ts="", block="0x5"), log_row(1, tx="0xuntimed", ts=None, block="0x6"), log_row(3, tx="0xfailed")]
    attempts = [attempt(1, 1, 0), attempt(2, 2, 0, hour=1), attempt(3, 3, 0, "lost", hour=2)]
    for order in (logs, logs[::-1]):
        folder = tables_folder(spark, chain_logs=order, fetch_ranges=attempts, block_headers=[("0x05", "0x64", "0xh")])
        got = {r.tx_hash: r for r in jobs.reorg_correction(spark, folder).collect()}
        assert {x: r.withdrawn for x, r in got.items()} == {
            "0xback": False, "0xgone": True, "0xkept": False, "0xboth": False, "0xtimed": False}
        assert got["0xtimed"].block_timestamp == dt.datetime(1970, 1, 1, 0, 1, 40)


def raw_row(event, at=T0, amount=5, sender="0xs", landed=T0):
    return (event, f"0x{event}", 1, 10, at, sender, "0xr", Decimal(amount), landed)


def test_missing_events_take_their_greatest_candidate(spark):
    candidates = raw_df(spark, [raw_row("a"), raw_row("b", amount=7), raw_row("b", amount=9), raw_row("b", amount=9, sender="0xZ"),
                                raw_row(None), raw_row("A")])
    found = corrections.missing_events(candidates, raw_df(spark, [raw_row("a")] * 3)).collect()
    assert sorted((r.event_id, int(r.amount_raw), r.from_address) for r in found) == [("A", 5, "0xs"), ("b", 9, "0xs")]


def test_repair_appends_each_missing_event_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="repair-")
    first = jobs.repair_missing_events(spark, sf0001, work, T0)
    rows = sorted(first.collect())
    assert rows and len({r.event_id for r in rows}) == len(rows) and {r.ingested_at for r in rows} == {T0}
    fed = {r.event_id for r in jobs.union_feeds(spark, sf0001).select("event_id").collect()}
    landed = {r.event_id for r in mart_jobs.raw_table_scan(spark, sf0001).select("event_id").collect()}
    assert {r.event_id for r in rows} == fed - landed
    assert jobs.repair_missing_events(spark, sf0001, work, T0 + dt.timedelta(days=1)).count() == 0
    # Started again with its own time, a run replaces what it landed.
    jobs.repair_missing_events(spark, sf0001, work, T0)
    assert sorted(landing.read_landing(spark, f"{work}/raw_transfers").collect()) == rows
    partials = spark.read.parquet(f"{work}/rollups/day").where("ingest_id like 'repair%'").agg(F.sum("transfer_count")).first()[0]
    assert partials == len(rows)


def test_nightly_marts_lack_withdrawn_events_only(spark, sf0001):
    facts = {r.event_id for r in jobs.nightly_correction(spark, sf0001).collect()}
    withdrawn = {r.event_id for r in jobs.reorg_correction(spark, sf0001).where("withdrawn").collect()}
    held = {r.event_id for r in jobs.repair_missing_events(spark, sf0001).where("amount_raw != 0").collect()}
    held |= {r.event_id for r in mart_jobs.fct_transfers(spark, sf0001).collect()}
    assert facts == held - withdrawn


def test_latency_equals_a_plain_sort(spark):
    pick = random.Random(2)
    rows, lags = [], {}
    for i in range(4000):
        day = 0 if i < 3500 else pick.randint(1, 5)             # one day holds most events
        at = T0 + dt.timedelta(days=day, seconds=pick.randint(0, 80_000))
        lag = pick.choice([0, 7200, 7200.000001, -3.5, pick.randint(0, 10**11) / 10**6])
        lags.setdefault(at.date(), []).append(lag)
        rows += [raw_row(str(i), at, landed=at + dt.timedelta(seconds=lag))] * pick.choice([1, 1, 2])
        rows.append(raw_row(str(i), at, landed=at + dt.timedelta(seconds=lag + 50)))    # a later replay
    counted = latency.first_landings(raw_df(spark, rows)).groupBy("day", "lag").agg(F.count("*").alias("n")).cache()
    got = {r.day: tuple(r)[1:] for r in latency.latency_daily(counted, 7200).collect()}
    for day, all_lags in lags.items():
        ordered, n = sorted(all_lags), len(all_lags)
        expected = (n, ordered[(n + 1) // 2 - 1], ordered[-(-n * 95 // 100) - 1], ordered[-1], sum(x > 7200 for x in ordered))
        assert got[day] == pytest.approx(expected, abs=1e-9)
    assert latency.latency_daily(counted.where("false"), 7200).count() == 0
