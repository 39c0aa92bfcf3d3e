"""The landing table, its rollup partials, rejects and failed ranges.

Layout: ``{table}/block_month=YYYYMM/ingest_id=ID/part-*.parquet``.  A write
adds the month partition and overwrites only its own ``ingest_id``
partitions (dynamic partition overwrite).  Rows are sorted within each task
by (from_address, block_timestamp, event_id) and written without a shuffle;
closed months are later rewritten into fewer, globally sorted files by
:func:`ledgerlake.sinks.compaction.compact_closed_months`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.timeutil import month_key
from ledgerlake.operators import rollups
from ledgerlake.session import list_dirs, path_exists, run_concurrently
from ledgerlake.sources import live_files

SORT_KEY = ["from_address", "block_timestamp", "event_id"]

# Optional message-position columns kept with landed message rows, so that
# rows written by separate runs can still be ordered by arrival.
LINEAGE_COLUMNS = {"partition": "msg_partition", "offset": "msg_offset", "timestamp": "msg_timestamp"}


def landing_rows(rows: DataFrame, ingest_id: str, ingested_at=None) -> DataFrame:
    """Nine landing columns (plus lineage when present), ``block_month`` and
    ``ingest_id``.  A missing ``ingested_at`` defaults to ``ingested_at``."""
    cols = []
    for c in schemas.RAW_COLUMNS:
        if c == "ingested_at" and ingested_at is not None:
            cols.append(F.coalesce(F.col(c), ingested_at).alias(c) if c in rows.columns
                        else ingested_at.alias(c))
        else:
            cols.append(F.col(c))
    for src, dst in LINEAGE_COLUMNS.items():
        if src in rows.columns:
            cols.append(F.col(src).alias(dst))
        elif dst in rows.columns:
            cols.append(F.col(dst))
    return rows.select(*cols).withColumn("block_month", month_key(F.col("block_timestamp"))) \
        .withColumn("ingest_id", F.lit(ingest_id))


def write_batch_partitions(df: DataFrame, path: str, partition_cols: list[str],
                           sort_cols: list[str] | None = None) -> None:
    """Overwrite exactly the partitions present in ``df`` under ``path``."""
    if sort_cols:
        df = df.sortWithinPartitions(*partition_cols, *sort_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def append_raw(rows: DataFrame, table: str, ingest_id: str, ingested_at=None) -> DataFrame:
    """Append rows to the landing table as batch ``ingest_id``; returns the
    rows as written (lazy).  Writing the same batch again replaces it.

    A missing ``ingested_at`` defaults to ``ingested_at`` or, when that is not
    given, to the write time, fixed once so that retried tasks agree."""
    if ingested_at is None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        ingested_at = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    landed = landing_rows(rows, ingest_id, ingested_at)
    write_batch_partitions(landed, table, ["block_month", "ingest_id"], SORT_KEY)
    return landed


def write_partials(rows: DataFrame, rollup_root: str, ingest_id: str) -> None:
    """Write hourly and daily partial aggregates of ``rows`` for one batch."""
    def write(grain):
        partial = rollups.partial_rollup(rows, grain).withColumn("ingest_id", F.lit(ingest_id))
        write_batch_partitions(partial, f"{rollup_root}/{grain}", ["ingest_id"])

    run_concurrently(lambda: write("hour"), lambda: write("day"))


def partial_schema(grain: str) -> str:
    """Declared schema of stored rollup partials of ``grain`` ('hour'/'day')."""
    return (f"{grain} {'timestamp' if grain == 'hour' else 'date'}, transfer_count bigint, "
            "volume_raw decimal(38,0), unique_senders bigint, senders_sketch binary, ingest_id string")


def read_partials(spark: SparkSession, rollup_root: str, grain: str) -> DataFrame:
    """Stored partials of ``grain``; an empty frame when none were written."""
    path = f"{rollup_root}/{grain}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], partial_schema(grain))
    if live_files.LISTS not in list_dirs(spark, path):
        return spark.read.schema(partial_schema(grain)).parquet(path)
    live = [f"{path}/{name}" for name in live_files.live_folders(spark, path)]
    return spark.read.schema(partial_schema(grain)).option("basePath", path).parquet(*live)


def write_rejects(rejects: DataFrame, path: str, ingest_id: str) -> None:
    """Append refused records with their reasons as batch ``ingest_id``."""
    write_batch_partitions(rejects.withColumn("ingest_id", F.lit(ingest_id)), path, ["ingest_id"])


def write_failed_ranges(failed: DataFrame, path: str, ingest_id: str) -> None:
    """Append abandoned ranges (time, bounds, error) as batch ``ingest_id``."""
    write_batch_partitions(failed.withColumn("ingest_id", F.lit(ingest_id)), path, ["ingest_id"])


def read_landing(spark: SparkSession, table: str, with_month: bool = False,
                 with_lineage: bool = False, ingest_id: str | None = None,
                 without_ingest_id: str | None = None) -> DataFrame:
    """Read a landing table written by :func:`append_raw`: all of it, only one
    batch's partitions (``ingest_id``), or all others (``without_ingest_id``)."""
    extra = ", msg_partition int, msg_offset bigint, msg_timestamp timestamp"
    df = live_files.read_live(spark, table, schemas.RAW_PARTITIONED + extra)
    if ingest_id is not None:
        df = df.where(F.col("ingest_id") == F.lit(ingest_id))
    if without_ingest_id is not None:
        df = df.where(F.col("ingest_id") != F.lit(without_ingest_id))
    cols = list(schemas.RAW_COLUMNS)
    if with_month:
        cols.append("block_month")
    if with_lineage:
        cols += ["msg_partition", "msg_offset", "msg_timestamp"]
    return df.select(*cols)
