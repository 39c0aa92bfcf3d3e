"""Data-quality checks and dashboard reports on built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import models, quality, reports
from helpers import raw_df

T0 = dt.datetime(2025, 3, 16, 0, 0, 0)


def row(eid, ts, amount=1_000_000, sender="0xa", to="0xb"):
    return (eid, "0x" + eid, 1, 1, ts, sender, to, Decimal(amount), ts)


def test_freshness_boundary(spark):
    exact = raw_df(spark, [row("a", T0 - dt.timedelta(hours=2))])
    older = raw_df(spark, [row("a", T0 - dt.timedelta(hours=2, seconds=1))])
    later = raw_df(spark, [row("a", T0 + dt.timedelta(days=3))])
    assert quality.check_freshness(exact).first().fresh
    assert not quality.check_freshness(older).first().fresh
    assert quality.check_freshness(later).first().rows == 1


def test_checks_find_planted_violations(spark):
    raw = raw_df(spark, [row("a", T0), row("a", T0), row("b", T0, amount=0)])
    mart = models.fct_transfers(raw, dedupe=False)
    assert [(r.event_id, r.occurrences) for r in quality.check_unique(mart).collect()] == [("a", 2)]
    bad = mart.withColumn("size_bucket", F.when(F.col("event_id") == "a", "Huge").otherwise("micro")) \
        .unionByName(mart.limit(1).withColumn("event_id", F.lit(None).cast("string")))
    assert [(r.size_bucket, r.rows) for r in quality.check_accepted_values(bad).collect()] == [("Huge", 2)]
    nulls = quality.check_not_null(bad).collect()
    assert [r.column_name for r in nulls] == ["event_id"]


def test_rows_without_an_amount_are_reported(spark):
    raw = raw_df(spark, [row("a", T0), row("b", T0, amount=0), row("c", T0)]).withColumn(
        "amount_raw", F.when(F.col("event_id") != "c", F.col("amount_raw")))
    for dedupe in (False, True):
        mart = models.fct_transfers(raw, dedupe, keep_null_amounts=True)
        assert [(r.column_name, r.event_id) for r in quality.check_not_null(mart).collect()] == [("amount_raw", "c")]
    assert models.fct_transfers(raw).count() == 1


def test_gate_passes_on_clean_data(spark):
    raw = raw_df(spark, [row("a", T0), row("a", T0), row("b", T0 - dt.timedelta(days=1))])
    gate = {r["check_name"]: (r["count"], r["passed"]) for r in
            quality.quality_gate(models.fct_transfers(raw), raw).collect()}
    assert gate == {"unique": (0, True), "not_null": (0, True), "accepted_values": (0, True),
                    "freshness": (2, True)}


def test_top_k_tie_at_the_cut_prefers_lower_address(spark):
    rows = [row(f"e{i}", T0, amount=(100 - i) * 1_000_000, sender=f"0x{i:02d}") for i in range(9)]
    rows += [row("t1", T0, amount=50_000_000, sender="0xff"), row("t2", T0, amount=50_000_000, sender="0xee")]
    facts = models.fct_transfers(raw_df(spark, rows))
    top = reports.top_senders(facts).collect()
    assert len(top) == 10 and top[-1].sender == "0xee"
    assert top[0].volume == 100.0 and top[0].avg_size == 100.0


def test_shares_sum_to_one(spark):
    rows = [row(f"e{i}", T0, amount=10 ** (i % 12)) for i in range(40)]
    facts = models.fct_transfers(raw_df(spark, rows))
    assert abs(sum(r.share for r in reports.count_by_size_bucket(facts).collect()) - 1) < 1e-12
    assert abs(sum(r.share for r in reports.volume_by_size_bucket(facts).collect()) - 1) < 1e-12


def test_daily_report_rounds_half_to_even(spark):
    daily = spark.createDataFrame([(dt.date(2025, 3, 1), 8, Decimal("1.000000"), 1)],
                                  "day date, transfer_count bigint, volume_token decimal(38,6), unique_senders bigint")
    [r] = reports.daily_summary_report(daily).collect()
    assert r.avg_size == 0.12


def test_cumulative_volume_never_decreases(spark):
    rows = [row(f"e{i}", T0 + dt.timedelta(days=i % 5), amount=i * 1_000_000) for i in range(20)]
    from ledgerlake.operators import rollups

    daily = rollups.daily_summary(models.canonical_transfers(raw_df(spark, rows)))
    values = [r.cumulative_volume for r in reports.cumulative_volume(daily).collect()]
    assert values == sorted(values) and values[-1] == sum(range(20))
