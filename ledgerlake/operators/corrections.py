"""Corrections of what was landed: events taken back by the chain, and events missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import blocks, decode
from ledgerlake.operators.dedup import keep_greatest
from ledgerlake.operators.joins import broadcast_if_small

#: Which of an event's candidates from several feeds is landed.
CANDIDATE_ORDER = ("block_timestamp", "amount_raw", "from_address", "to_address", "block_number", "tx_hash", "log_index")


def observed_transfers(logs: DataFrame, attempts: DataFrame, headers: DataFrame, contract: Column) -> DataFrame:
    """Every decoded transfer that a successful fetch returned, with the fetch's time and the
    provider's ``removed`` flag.  A log without a time takes its block's; without either it
    is left out."""
    fetched = broadcast_if_small(attempts.where(F.col("error").isNull()).select("range_id", "requested_at"),
                                 known_max_rows=attempts.count())
    token_logs = logs.where(F.lower("address") == contract).join(fetched, "range_id")
    timed = blocks.fill_block_timestamps(token_logs, blocks.block_header_scan(headers)).where(
        ~blocks.needs_block_time(F.col("blockTimestamp")))
    return decode.decode_transfers(timed, contract, keep=["requested_at", "range_id", "removed"])


def with_withdrawals(observed: DataFrame) -> DataFrame:
    """One row per event, as last observed, and whether the chain had ``withdrawn`` it then.

    An event that later fetches merely lack stays.  Of observations in one response, one
    that is not removed counts."""
    stands = observed.withColumn("_stands", ~F.col("removed")).drop("removed")
    last = keep_greatest(stands, ["event_id"], (
        "requested_at", "range_id", "block_number", "_stands", "block_timestamp", "amount_raw", "from_address", "to_address"))
    return last.withColumn("withdrawn", ~F.col("_stands")).drop("_stands", "requested_at", "range_id")


def missing_events(candidates: DataFrame, landed: DataFrame) -> DataFrame:
    """The greatest candidate of each event whose id ``landed`` lacks."""
    best = keep_greatest(candidates.where(F.col("event_id").isNotNull()), ["event_id"], CANDIDATE_ORDER)
    return best.join(landed.select("event_id"), "event_id", "left_anti").select(candidates.columns)
