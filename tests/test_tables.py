"""Landing writes, compaction of closed months and mart publishing."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.sinks import landing, marts
from ledgerlake.sources import tables
from helpers import raw_df


def rows(n, month=3, sender="0xs"):
    base = dt.datetime(2025, month, 2)
    return [(f"e{month}-{i}", f"0x{i}", i, i, base + dt.timedelta(hours=i), f"{sender}{i % 3}", "0xr",
             Decimal(i), base) for i in range(n)]


def test_append_rerun_and_layout(spark):
    table = tempfile.mkdtemp(prefix="land-") + "/raw"
    df = raw_df(spark, rows(6, 2) + rows(6, 3))
    landing.append_raw(df, table, "b1")
    landing.append_raw(df, table, "b1")
    landing.append_raw(df.limit(2), table, "b2")
    got = landing.read_landing(spark, table, with_month=True)
    assert got.count() == 14
    assert {r.block_month for r in got.collect()} == {202502, 202503}


def test_range_scan_prunes_months(spark):
    table = tempfile.mkdtemp(prefix="scan-") + "/raw"
    landing.append_raw(raw_df(spark, rows(5, 1) + rows(5, 2)), table, "b1")
    df = tables.scan_raw_table(spark, table, start="2025-02-01", end="2025-03-01")
    assert df.count() == 5
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "block_month" in plan


def test_marts_replace_whole(spark):
    work = tempfile.mkdtemp(prefix="marts-")
    raw = raw_df(spark, rows(5, 3))
    live = marts.publish_marts(spark, marts.build_marts(raw, f"{work}/s1"), f"{work}/marts")
    first = sorted(spark.read.parquet(live["fct_daily_summary"]).collect())
    live = marts.publish_marts(spark, marts.build_marts(raw, f"{work}/s2"), f"{work}/marts")
    assert sorted(spark.read.parquet(live["fct_daily_summary"]).collect()) == first
    assert spark.read.parquet(live["fct_transfers"]).count() == 4


def test_freshness_on_a_partitioned_table_prunes_months(spark):
    from ledgerlake.operators import quality

    table = tempfile.mkdtemp(prefix="fresh-") + "/raw"
    landing.append_raw(raw_df(spark, rows(5, 1) + rows(5, 3)), table, "b1")
    df = quality.check_freshness_table(spark, table, "2025-03-02 03:00:00")
    assert df.first()["rows"] == 4          # rows at 01:00-04:00; the window has no upper bound
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "block_month" in plan


def test_missing_ingest_time_defaults_to_write_time(spark):
    table = tempfile.mkdtemp(prefix="land-") + "/raw"
    df = raw_df(spark, rows(3, 3)).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landing.append_raw(df, table, "b1")
    got = [r.ingested_at for r in landing.read_landing(spark, table).collect()]
    assert len(set(got)) == 1 and got[0] >= before - dt.timedelta(seconds=1)
