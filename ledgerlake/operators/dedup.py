"""Deduplication: one row per key, the newest observation winning.

Winners are chosen with ``max`` over a struct whose leading fields are the
ordering columns.  Unlike a ``row_number`` window, this is an aggregation:
each map task first keeps its own winner per key (partial aggregation), so a
key repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import token_amount

# Order of preference among observations of one event.
LATEST_ORDER = ("ingested_at", "block_timestamp", "amount_raw", "from_address")


def keep_greatest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, then by every other
    column (so the choice is deterministic), with the input columns kept."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_w")
    winners = df.groupBy(*key).agg(F.max(packed).alias("_w"))
    return winners.select(*[F.col(k) if k in key else F.col(f"_w.{k}") for k in df.columns])


def latest_transfers(raw: DataFrame, key: Sequence[str] = ("event_id",),
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Canonical transfers: the newest observation per key, plus the exact
    token amount.  ``key`` may be the table definition's
    ``("from_address", "block_timestamp", "event_id")``.

    ``columns`` limits the output to what a caller uses (key and ordering
    columns are always kept).  The projection happens before the
    aggregation, so the scan reads only those columns; rows that tie on all
    kept columns are interchangeable for such a caller."""
    if columns is not None:
        keep = list(dict.fromkeys([*key, *LATEST_ORDER, *columns]))
        raw = raw.select(*keep)
    latest = keep_greatest(raw, key, LATEST_ORDER)
    return latest.withColumn("amount_token", token_amount(F.col("amount_raw")))


# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def dedup_batch(messages: DataFrame, key: str = "event_id") -> DataFrame:
    """One message per non-null key: the last arrival, i.e. the greatest
    (timestamp, partition, offset)."""
    return keep_greatest(messages.where(F.col(key).isNotNull()), [key], ARRIVAL_ORDER)
