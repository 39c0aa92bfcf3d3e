"""Block headers, block-time repair and unresolved blocks.

Logs whose provider omitted the block time take it from the recorded block
headers.  The complete headers are counted (a pass over the header table
only); within the limit they are broadcast and the logs are joined without a
shuffle.  A larger header table is first reduced (semi-join) to the blocks
that need a time and checked again; beyond the limit the join falls back to
a sort-merge join, where AQE splits a skewed block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import hexcodec
from ledgerlake.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small


def block_header_scan(headers: DataFrame) -> DataFrame:
    """One row per valid block number: the least valid time, and completeness."""
    valid = headers.where(hexcodec.is_hex(F.col("number"))).select(
        hexcodec.hex_to_long(F.col("number")).alias("block_number"),
        hexcodec.hex_to_epoch_seconds(F.col("timestamp")).alias("seconds"),
    ).where(F.col("block_number").isNotNull())
    return valid.groupBy("block_number").agg(
        F.timestamp_seconds(F.min("seconds")).alias("block_timestamp")
    ).select("block_number", "block_timestamp",
             F.col("block_timestamp").isNotNull().alias("complete"))


def needs_block_time(ts: Column) -> Column:
    """A log needs a block time when the provider returned none or ''."""
    return ts.isNull() | (ts == "")


def fill_block_timestamps(logs: DataFrame, headers_scanned: DataFrame) -> DataFrame:
    """Replace a null or empty ``blockTimestamp`` by its block's header time.

    Present values, even '0x0', are kept; a block without a complete header
    leaves the value as it was.  All other columns pass through unchanged.
    """
    cols = logs.columns
    complete = headers_scanned.where("complete").select(
        F.col("block_number").alias("_hdr_block"),
        F.unix_seconds("block_timestamp").alias("_hdr_seconds"))
    if complete.count() <= BROADCAST_ROW_LIMIT:
        # the whole header side is small: broadcast it, no pass over the logs
        hdr = F.broadcast(complete)
    else:
        needed = logs.where(needs_block_time(F.col("blockTimestamp"))).select(
            hexcodec.hex_to_long(F.col("blockNumber")).alias("_hdr_block")).where(
            F.col("_hdr_block").isNotNull()).distinct()
        hdr = broadcast_if_small(complete.join(needed, "_hdr_block", "left_semi"))
    keyed = logs.withColumn("_block", hexcodec.hex_to_long(F.col("blockNumber")))
    joined = keyed.join(
        hdr, (F.col("_block") == F.col("_hdr_block")) & needs_block_time(F.col("blockTimestamp")),
        "left")
    filled = F.when(needs_block_time(F.col("blockTimestamp")) & F.col("_hdr_seconds").isNotNull(),
                    hexcodec.long_to_hex(F.col("_hdr_seconds"))).otherwise(F.col("blockTimestamp"))
    return joined.select(*[filled.alias(c) if c == "blockTimestamp" else F.col(c) for c in cols])


def unresolved_blocks(logs: DataFrame, headers_scanned: DataFrame) -> DataFrame:
    """Blocks that need a time but have no complete header, with the number
    of distinct ranges whose logs need them."""
    needed = logs.where(needs_block_time(F.col("blockTimestamp"))).select(
        hexcodec.hex_to_long(F.col("blockNumber")).alias("block_number"), "range_id"
    ).where(F.col("block_number").isNotNull())
    resolved = headers_scanned.where("complete").select("block_number")
    return (needed.join(resolved, "block_number", "left_anti")
            .groupBy("block_number").agg(F.countDistinct("range_id").alias("ranges")))
