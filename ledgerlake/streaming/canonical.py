"""Replay-free canonical transfers across micro-batches.

An event is admitted to the canonical table only if its ``event_id`` is not
stored yet.  The table is partitioned by ``key_prefix``, the leading hex
digits of the id (a SHA-256 digest, so buckets are even and an event always
maps to the same bucket), and then by the batch that wrote the rows.  Each
micro-batch:

1. keeps its last arrival per event (greatest timestamp, partition, offset);
2. lists the buckets its own ids fall in (at most ``16 ** prefix_chars``
   values) and reads stored ids only from those buckets, ignoring rows its
   own earlier attempt wrote;
3. semi-joins those ids with the batch's ids (broadcast below a checked
   count) and appends the ids not found, under its own ``ingest_id``.

The check is exact; its read cost is the touched share of the buckets, so
``prefix_chars`` is chosen to keep a bucket at a few hundred MB of ids.  A
rerun of a batch rewrites its own partitions and neither duplicates nor
erases rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.messages import with_conversion
from ledgerlake.session import list_dirs, path_exists
from ledgerlake.sinks import landing
from ledgerlake.streaming.ingest import batch_rows

# Leading hex digits of the id used as bucket: 1 gives 16 buckets; start
# a table that will hold terabytes of ids with 4 or 5.
DEFAULT_PREFIX_CHARS = 1


def key_prefix(event_id, chars: int = DEFAULT_PREFIX_CHARS):
    return F.substring(event_id, 1, chars)


def check_prefix(spark: SparkSession, table: str, chars: int) -> None:
    """Refuse a prefix length other than the one the table was written with:
    its ids would be looked up in buckets that do not exist."""
    stored = {len(name.partition("=")[2]) for name in list_dirs(spark, table) if name.startswith("key_prefix=")}
    if stored - {chars}:
        raise ValueError(f"{table} has buckets of {sorted(stored)} characters, not {chars}")


def write_canonical(rows: DataFrame, table: str, ingest_id: str, chars: int = DEFAULT_PREFIX_CHARS) -> None:
    """Write rows to the canonical table as batch ``ingest_id``.

    The table keeps the prefix length of its first batch.  Rows are range-partitioned by id first, so each task holds a contiguous
    id range: it writes into one or two buckets, files stay few and each
    file is sorted by id."""
    check_prefix(rows.sparkSession, table, chars)
    landed = landing.landing_rows(rows, ingest_id).withColumn("key_prefix", key_prefix(F.col("event_id"), chars))
    landing.write_batch_partitions(landed.repartitionByRange("event_id"), table,
                                   ["key_prefix", "ingest_id"], ["event_id"])


def read_canonical(spark: SparkSession, table: str) -> DataFrame:
    return landing.read_landing(spark, table)


def new_events(spark: SparkSession, rows: DataFrame, table: str, ingest_id: str,
               chars: int = DEFAULT_PREFIX_CHARS) -> DataFrame:
    """Rows of ``rows`` (one per event) whose id is not stored in ``table``."""
    if not path_exists(spark, table):
        return rows
    check_prefix(spark, table, chars)
    ids = rows.select("event_id")
    touched = [r[0] for r in ids.select(key_prefix(F.col("event_id"), chars)).distinct().collect()]
    stored = (spark.read.schema("event_id string, key_prefix string, ingest_id string").parquet(table)
              .where(F.col("key_prefix").isin(touched) & (F.col("ingest_id") != F.lit(ingest_id)))
              .select("event_id"))
    existing = stored.join(broadcast_if_small(ids), "event_id", "left_semi")
    return rows.join(existing, "event_id", "left_anti")


def process_batch(spark: SparkSession, batch: DataFrame, ingest_id: str, table: str,
                  chars: int = DEFAULT_PREFIX_CHARS, rejects: str | None = None) -> int:
    """Admit one micro-batch; returns the number of events added.

    Messages that are refused go to ``rejects`` with their reason, if it is given."""
    converted = with_conversion(batch).persist(StorageLevel.MEMORY_AND_DISK)
    rows, refused = batch_rows(converted)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rejects is not None and not refused.isEmpty():
            landing.write_rejects(refused, rejects, ingest_id)
        if rows.isEmpty():
            return 0
        fresh = new_events(spark, rows, table, ingest_id, chars).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_canonical(fresh, table, ingest_id, chars)
            return fresh.count()
        finally:
            fresh.unpersist()
    finally:
        rows.unpersist()
        converted.unpersist()


def start_canonical_dedup(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                          name: str = "stream_dedup", available_now: bool = False,
                          processing_time: str = "5 seconds", chars: int = DEFAULT_PREFIX_CHARS,
                          rejects: str | None = None):
    """Start the query that keeps ``table`` free of replays."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, f"{name}-{batch_id:012d}", table, chars, rejects)

    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
