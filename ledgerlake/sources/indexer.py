"""Recorded pages of the paged indexer API.

Pages of a block chunk are read from page 0 upward; reading stops after a
page without items or whose ``has_more`` is exactly false, and at the first
missing page number.  Which pages count is decided on a slim projection
(chunk, page, stop flag) with aggregations and an anti-join, so page bodies
are never gathered per chunk; only the pages that count are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.hexcodec import long_to_hex
from ledgerlake.functions.jsontext import strict_json
from ledgerlake.functions.timeutil import iso_to_timestamp
from ledgerlake.operators.dedup import keep_greatest

ITEM_SCHEMA = (
    "tx_hash string, log_offset bigint, block_height bigint, block_signed_at string, "
    "raw_log_topics array<string>, raw_log_data string"
)
PAGE_SCHEMA = (
    f"error boolean, error_message string, "
    f"data struct<items array<struct<{ITEM_SCHEMA}>>, pagination struct<has_more boolean>>, "
    f"items array<struct<{ITEM_SCHEMA}>>, pagination struct<has_more boolean>"
)
CHUNK = ["chunk_start", "chunk_end"]


class IndexerPageError(RuntimeError):
    """A page that was read reported an error or was not a JSON object."""


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per (chunk, page number): the latest fetched body, parsed."""
    latest = keep_greatest(pages, CHUNK + ["page_number"], ("fetched_at", "body"))
    page = F.from_json(F.col("body"), PAGE_SCHEMA)
    is_object = F.json_object_keys(F.col("body")).isNotNull() & strict_json(F.col("body"))
    items = F.when(page["data"].isNotNull(), page["data"]["items"]).otherwise(page["items"])
    has_more = F.when(page["data"].isNotNull(), page["data"]["pagination"]["has_more"]).otherwise(
        page["pagination"]["has_more"])
    return latest.select(
        *CHUNK, "page_number", items.alias("items"), has_more.alias("has_more"),
        (~is_object | F.coalesce(page["error"], F.lit(False))).alias("page_error"))


def pages_read(parsed: DataFrame) -> DataFrame:
    """The pages a sequential reader would fetch, per the stop rules."""
    empty = F.coalesce(F.size("items"), F.lit(0)) <= 0
    last_page = F.coalesce(F.col("has_more") == F.lit(False), F.lit(False))
    slim = parsed.select(*CHUNK, "page_number", (empty | last_page).alias("stop"))
    nxt = slim.select(*CHUNK, (F.col("page_number") - 1).alias("page_number"))
    gaps = slim.join(nxt, CHUNK + ["page_number"], "left_anti")
    bounds = slim.groupBy(*CHUNK).agg(
        F.min(F.when(F.col("stop"), F.col("page_number"))).alias("first_stop"),
        F.min(F.when(F.col("page_number") == 0, F.lit(0))).alias("has_first"),
    ).join(gaps.groupBy(*CHUNK).agg(F.min("page_number").alias("last_contiguous")), CHUNK, "left")
    last = F.least(F.coalesce(F.col("first_stop"), F.col("last_contiguous")), F.col("last_contiguous"))
    limits = bounds.where(F.col("has_first").isNotNull()).select(*CHUNK, last.alias("last_page"))
    return parsed.join(limits, CHUNK, "inner").where(F.col("page_number") <= F.col("last_page"))


def indexer_page_scan(pages: DataFrame) -> DataFrame:
    """One row per item of the pages read; fails on an error page."""
    read = pages_read(parsed_pages(pages))
    guarded = read.withColumn("items", F.when(
        F.col("page_error"),
        F.raise_error(F.lit("indexer page reported an error or is not a JSON object"))
    ).otherwise(F.col("items")))
    item = F.explode("items").alias("item")
    return guarded.select("chunk_start", "page_number", item).select(
        "chunk_start", "page_number",
        *[F.col(f"item.{c}").alias(c) for c in
          ["tx_hash", "log_offset", "block_height", "block_signed_at", "raw_log_topics", "raw_log_data"]])


def normalize_indexer_events(items: DataFrame) -> DataFrame:
    """Indexer items in the RPC log shape, with hex positions and epoch time."""
    ts = iso_to_timestamp(F.col("block_signed_at"))
    return items.select(
        F.col("tx_hash").alias("transactionHash"),
        long_to_hex(F.col("log_offset")).alias("logIndex"),
        long_to_hex(F.col("block_height")).alias("blockNumber"),
        long_to_hex(F.unix_seconds(ts)).alias("blockTimestamp"),
        F.filter(F.col("raw_log_topics"), lambda t: t != "").alias("topics"),
        F.col("raw_log_data").alias("data"),
    )
