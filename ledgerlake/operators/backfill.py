"""Backfill plans: recorded RPC ranges and indexer items to landing rows.

A plan is a set of lazy DataFrames (rows to append, failed ranges, rejects)
over the recorded inputs.  Writers and summaries consume the same plan, so
Catalyst sees one lineage per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.identity import event_id
from ledgerlake.functions import hexcodec
from ledgerlake.functions.timeutil import iso_to_timestamp
from ledgerlake.operators import blocks, decode
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.sources import rpc


@dataclass
class BackfillPlan:
    checked: DataFrame       # usable token logs of succeeded ranges with ``reason`` and decoded columns
    failed: DataFrame        # run_id, failed_at, start_block, end_block, error
    outcomes: DataFrame      # range outcomes under the retry policy
    header_failures: DataFrame  # run_id, start_block, end_block of ranges failed by headers

    def rows_from(self, checked: DataFrame) -> DataFrame:
        """Landing rows (with ``run_id``) of a materialised ``checked``."""
        return checked.where(F.col("reason").isNull()).select(*_DECODED, "ingested_at", "run_id")

    def rejects_from(self, checked: DataFrame) -> DataFrame:
        """Refused logs of a materialised ``checked``, with the reason."""
        return checked.where(F.col("reason").isNotNull() & (F.col("reason") != decode.SKIP)).select(
            F.lit("chain_logs").alias("source"),
            F.concat(F.col("transactionHash"), F.lit(":"), F.col("logIndex")).alias("record"),
            "reason", F.col("data").alias("payload"))

    @property
    def rows(self) -> DataFrame:
        return self.rows_from(self.checked)

    @property
    def rejects(self) -> DataFrame:
        return self.rejects_from(self.checked)


_DECODED = ["event_id", "tx_hash", "log_index", "block_number", "block_timestamp",
            "from_address", "to_address", "amount_raw"]
MISSING_HEADER_ERROR = "missing block header"


def rpc_backfill(attempts: DataFrame, logs: DataFrame, headers: DataFrame,
                 ingested_at: Column, contract: Column | None = None,
                 feed: str = "rpc_backfill") -> BackfillPlan:
    """Land the logs of every range that succeeded within its attempts.

    Token-contract logs without a block time take their block's header time;
    a range with such a log whose block has no complete header fails whole.
    Decoded rows are appended as they are (no deduplication).  ``checked``
    carries every usable log once with its reason and decoded columns, so a
    job can materialise it and derive rows, rejects and counts from one pass.
    """
    if contract is None:
        contract = decode.token_contract(logs)
    outcomes = rpc.range_outcomes(attempts, [feed])
    # both range-level sides hold at most one row per range, a bound known
    # from the (small) attempts table, so they are broadcast below the limit
    n_ranges = outcomes.count()
    ok = broadcast_if_small(outcomes.where("ok").select(
        "run_id", "start_block", "end_block", F.col("ok_range_id").alias("range_id")), known_max_rows=n_ranges)
    token_logs = logs.where(F.lower("address") == contract)
    ranged = token_logs.join(ok, "range_id", "inner")
    scanned = blocks.block_header_scan(headers)
    filled = blocks.fill_block_timestamps(ranged, scanned)
    unresolved = (filled.where(blocks.needs_block_time(F.col("blockTimestamp")))
                  .select("run_id", "start_block", "end_block").distinct())
    usable = filled.join(broadcast_if_small(unresolved, known_max_rows=n_ranges),
                         ["run_id", "start_block", "end_block"], "left_anti")
    converted = decode.with_conversions(usable)
    cols = decode.decoded_columns(F.col("transactionHash"), F.col("_log_index"), F.col("_block"),
                                  F.col("_seconds"), F.get(F.col("topics"), 1), F.get(F.col("topics"), 2),
                                  F.col("_amount"))
    checked = converted.select(
        "run_id", "start_block", "end_block", "range_id", "transactionHash", "logIndex", "data",
        decode.decode_reason().alias("reason"), *cols, ingested_at.alias("ingested_at"))
    header_failed = unresolved.join(
        attempts.where(F.col("feed") == feed).groupBy("run_id", "start_block", "end_block")
        .agg(F.max("requested_at").alias("failed_at")), ["run_id", "start_block", "end_block"], "left")
    failed = rpc.failed_ranges(attempts, feed).unionByName(header_failed.select(
        "run_id", "failed_at", "start_block", "end_block", F.lit(MISSING_HEADER_ERROR).alias("error")))
    return BackfillPlan(checked, failed, outcomes, unresolved)


def run_summary(attempts: DataFrame, logs: DataFrame, plan: BackfillPlan,
                feed: str = "rpc_backfill", rows: DataFrame | None = None) -> DataFrame:
    """Per run: ranges, blocks processed (failed ranges included), logs
    fetched by succeeding attempts, rows inserted and ranges skipped."""
    outcomes = plan.outcomes
    per_attempt = rpc.logs_per_attempt(logs).withColumnRenamed("range_id", "ok_range_id")
    ranges = outcomes.join(per_attempt, "ok_range_id", "left").join(
        plan.header_failures.withColumn("_hdr_failed", F.lit(True)),
        ["run_id", "start_block", "end_block"], "left")
    per_run = ranges.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.sum(F.col("end_block") - F.col("start_block") + 1).cast("bigint").alias("blocks_processed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("logs"))), F.lit(0)).cast("bigint").alias("logs_fetched"),
        F.count_if(~F.col("ok") | F.coalesce(F.col("_hdr_failed"), F.lit(False))).alias("ranges_skipped"),
    )
    inserted = (plan.rows if rows is None else rows).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return per_run.join(inserted, "run_id", "left").select(
        "run_id", "ranges", "blocks_processed", "logs_fetched",
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.col("ranges_skipped").cast("bigint").alias("ranges_skipped"))


def indexer_rows(items: DataFrame, ingested_at: Column,
                 signature: str = decode.TRANSFER_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Indexer items to landing rows and rejects.

    Empty topic strings are dropped first; items whose topic 0 is not the
    Transfer signature are skipped; then fewer than 3 topics, bad hex, an
    unparsable time or an amount of 10^38 or more reject the item."""
    topics = F.filter(F.col("raw_log_topics"), lambda t: t != "")
    ts = iso_to_timestamp(F.col("block_signed_at"))
    amount = hexcodec.hex_to_decimal(F.col("raw_log_data"))
    t = items.withColumn("_topics", topics).withColumn("_ts", ts)
    transfer = t.where(F.lower(F.get(F.col("_topics"), 0)).eqNullSafe(F.lit(signature)))
    reason = (F.when(F.size("_topics") < 3, "malformed_topics")
              .when(~F.coalesce(hexcodec.is_hex(F.col("raw_log_data")), F.lit(False))
                    | F.col("log_offset").isNull() | F.col("block_height").isNull(), "bad_hex")
              .when(F.col("_ts").isNull(), "bad_time")
              .when(amount.isNull(), "amount_overflow"))
    checked = transfer.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select(
        event_id(F.col("tx_hash"), F.col("log_offset")).alias("event_id"),
        F.col("tx_hash"),
        F.col("log_offset").cast("bigint").alias("log_index"),
        F.col("block_height").cast("bigint").alias("block_number"),
        F.col("_ts").alias("block_timestamp"),
        F.lower(F.concat(F.lit("0x"), F.right(F.get(F.col("_topics"), 1), F.lit(40)))).alias("from_address"),
        F.lower(F.concat(F.lit("0x"), F.right(F.get(F.col("_topics"), 2), F.lit(40)))).alias("to_address"),
        amount.alias("amount_raw"),
        ingested_at.alias("ingested_at"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(
        F.lit("indexer_pages").alias("source"),
        F.concat_ws(":", F.col("tx_hash"), F.col("log_offset").cast("string")).alias("record"),
        "reason", F.col("raw_log_data").alias("payload"))
    return rows, rejects
