"""Data-quality checks: each returns the violating rows (none means pass)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import BUCKET_LABELS
from ledgerlake.functions.identity import event_id

# Default clock of the freshness test; the wall clock is never read.
DEFAULT_AS_OF = "2025-03-16 00:00:00"
FRESHNESS_WINDOW_HOURS = 2


def check_unique(mart: DataFrame, column: str = "event_id") -> DataFrame:
    """Each non-null value of ``column`` occurring more than once, with its count."""
    return (mart.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1"))


def check_not_null(mart: DataFrame, columns=("event_id", "amount_raw")) -> DataFrame:
    """One row per mart row and tested column that is null."""
    parts = [mart.where(F.col(c).isNull()).select(
        F.lit(c).alias("column_name"), "event_id", "tx_hash",
        F.col("log_index").cast("int").alias("log_index")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(mart: DataFrame, column: str = "size_bucket",
                          values=BUCKET_LABELS) -> DataFrame:
    """Each non-null value outside the accepted list, with its row count."""
    return (mart.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def _as_of(as_of) -> F.Column:
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp")


def fresh_rows(raw: DataFrame, as_of=DEFAULT_AS_OF, hours: int = FRESHNESS_WINDOW_HOURS):
    """Predicate: block time at or after ``as_of`` minus the window (no upper bound)."""
    return F.col("block_timestamp") >= _as_of(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def check_freshness(raw: DataFrame, as_of=DEFAULT_AS_OF,
                    hours: int = FRESHNESS_WINDOW_HOURS) -> DataFrame:
    """One row: whether any row is fresh, and how many are."""
    counted = raw.where(fresh_rows(raw, as_of, hours)).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select((F.col("rows") > 0).alias("fresh"), "rows")


def check_freshness_table(spark, table: str, as_of=DEFAULT_AS_OF,
                          hours: int = FRESHNESS_WINDOW_HOURS) -> DataFrame:
    """Freshness over a landing table on disk.  The window's start bounds the
    read, so a month-partitioned table lists only the months that can hold
    fresh rows."""
    from datetime import datetime, timedelta

    from ledgerlake.sources.tables import scan_raw_table

    start = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    raw = scan_raw_table(spark, table, start=(start - timedelta(hours=hours)).isoformat(sep=" "),
                         view_name=None)
    return check_freshness(raw, as_of, hours)


def verify_event_ids(raw: DataFrame) -> DataFrame:
    """Rows whose stored event id differs from the identity of their hash and index."""
    expected = event_id(F.col("tx_hash"), F.col("log_index"))
    return raw.select("event_id", "tx_hash", "log_index", expected.alias("expected_event_id")) \
        .where(~F.col("event_id").eqNullSafe(F.col("expected_event_id")))


def quality_gate(mart: DataFrame, raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four checks as one row each: check_name, count, passed.

    The three mart checks share one aggregation keyed by event_id; when the
    mart is already one row per event_id its partitioning is reused, so the
    gate adds no shuffle of the mart.
    """
    bad_bucket = F.col("size_bucket").isNotNull() & ~F.col("size_bucket").isin(*BUCKET_LABELS)
    per_id = mart.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_id").isNull() | F.col("amount_raw").isNull()).alias("nulls"),
        F.count_if(bad_bucket).alias("bad"),
    )
    mart_counts = per_id.agg(
        F.count_if(F.col("event_id").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("not_null"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("accepted_values"),
    )
    mart_rows = mart_counts.select(F.explode(F.array(
        F.struct(F.lit("unique").alias("check_name"), F.col("unique").alias("count")),
        F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").alias("count")),
        F.struct(F.lit("accepted_values").alias("check_name"), F.col("accepted_values").alias("count")),
    )).alias("c")).select("c.check_name", F.col("c.count").cast("bigint").alias("count"))
    fresh = raw.where(fresh_rows(raw, as_of)).agg(
        F.lit("freshness").alias("check_name"), F.count(F.lit(1)).alias("count"))
    rows = mart_rows.unionByName(fresh)
    passed = F.when(F.col("check_name") == "freshness", F.col("count") > 0).otherwise(F.col("count") == 0)
    return rows.withColumn("passed", passed)
