"""Canonical rows, staging, token amounts, size buckets and the fact mart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.amounts import size_bucket, token_amount
from ledgerlake.operators import dedup, models, rollups
from helpers import raw_df

T0 = dt.datetime(2025, 3, 2, 0, 0, 0)


def raw_row(eid, ingested_min=0, amount=1_000_000, sender="0xAbC", ts=T0, to="0xdef"):
    return (eid, "0x" + eid, 1, 1, ts, sender, to, Decimal(amount), T0 + dt.timedelta(minutes=ingested_min))


def test_bucket_boundaries(spark):
    cases = {9_999_999: "micro", 10_000_000: "small", 99_999_999: "small", 100_000_000: "medium",
             999_999_999: "medium", 1_000_000_000: "large", 9_999_999_999: "large",
             10_000_000_000: "whale", 99_999_999_999: "whale", 100_000_000_000: "mega", 0: "micro"}
    df = spark.createDataFrame([(Decimal(k),) for k in cases], "amount_raw decimal(38,0)")
    got = {int(r.amount_raw): r.b for r in df.select("amount_raw", size_bucket(token_amount(F.col("amount_raw"))).alias("b")).collect()}
    assert got == cases


def test_token_amount_is_exact(spark):
    values = [1_000_000, 1, 0, 10**38 - 1]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "amount_raw decimal(38,0)")
    got = [r.t for r in df.select(token_amount(F.col("amount_raw")).alias("t")).collect()]
    assert got == [Decimal("1.000000"), Decimal("0.000001"), Decimal("0.000000"),
                   Decimal("99999999999999999999999999999999.999999")]


def test_latest_observation_wins_with_tie_breaks(spark):
    rows = [raw_row("a", 0, 5), raw_row("a", 60, 7), raw_row("a", 60, 6),
            raw_row("b", 0, sender="0xB"), raw_row("b", 0, sender="0xa")]
    got = {r.event_id: (r.amount_raw, r.from_address) for r in dedup.latest_transfers(raw_df(spark, rows)).collect()}
    assert got == {"a": (Decimal(7), "0xAbC"), "b": (Decimal(1_000_000), "0xa")}


def test_latest_is_idempotent_and_ignores_repeats(spark):
    rows = [raw_row("a", 0), raw_row("a", 5, 3), raw_row("c", 1)]
    once = dedup.latest_transfers(raw_df(spark, rows)).drop("amount_token")
    twice = dedup.latest_transfers(once).drop("amount_token")
    repeated = dedup.latest_transfers(raw_df(spark, rows + rows)).drop("amount_token")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(repeated.collect())


def test_alternative_key_keeps_two_block_times(spark):
    rows = [raw_row("a", 0, ts=T0), raw_row("a", 5, ts=T0 + dt.timedelta(hours=1))]
    df = raw_df(spark, rows)
    assert dedup.latest_transfers(df).count() == 1
    assert dedup.latest_transfers(df, ("from_address", "block_timestamp", "event_id")).count() == 2


def test_zero_amount_left_out_of_facts_but_counted_daily(spark):
    rows = [raw_row("a", amount=0), raw_row("b", amount=5)]
    raw = raw_df(spark, rows)
    assert [r.event_id for r in models.fct_transfers(raw).collect()] == ["b"]
    [day] = rollups.daily_summary(models.canonical_transfers(raw)).collect()
    assert day.transfer_count == 2


def test_address_case_does_not_split_senders(spark):
    rows = [raw_row("a", sender="0xABC"), raw_row("b", sender="0xabc")]
    [day] = rollups.daily_summary(models.canonical_transfers(raw_df(spark, rows))).collect()
    assert day.unique_senders == 1
    [raw_day] = rollups.raw_daily_rollup(raw_df(spark, rows)).collect()
    assert raw_day.unique_senders == 2


def test_staging_applied_twice_changes_nothing(spark):
    raw = raw_df(spark, [raw_row("a", sender="0xAB"), raw_row("b")])
    once = models.stg_transfers(raw)
    assert sorted(models.stg_transfers(once).collect()) == sorted(once.collect())
