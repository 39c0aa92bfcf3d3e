"""Staging, enrichment and the fact model of the transfer marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import size_bucket, token_amount
from ledgerlake.operators.dedup import latest_transfers

STAGED_COLUMNS = [
    "event_id", "tx_hash", "log_index", "block_number", "block_timestamp",
    "from_address", "to_address", "amount_raw", "ingested_at",
]


def _ascii_lower(column: str) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stg_transfers(raw: DataFrame) -> DataFrame:
    """Narrow integer types, lower-case both addresses, exact decimal amount.

    Columns absent from ``raw`` (pruned by the caller) are left out."""
    staged = {
        "event_id": F.col("event_id"), "tx_hash": F.col("tx_hash"),
        "log_index": F.col("log_index").cast("int"),
        "block_number": F.col("block_number").cast("bigint"),
        "block_timestamp": F.col("block_timestamp"),
        "from_address": _ascii_lower("from_address"),
        "to_address": _ascii_lower("to_address"),
        "amount_raw": F.col("amount_raw").cast("decimal(38,0)"),
        "ingested_at": F.col("ingested_at"),
    }
    return raw.select(*[expr.alias(c) for c, expr in staged.items() if c in raw.columns])


def with_token_amount(df: DataFrame) -> DataFrame:
    """Add ``amount_token`` = amount_raw / 10^6, exact, as decimal(38,6)."""
    return df.withColumn("amount_token", token_amount(F.col("amount_raw")))


def with_size_bucket(df: DataFrame) -> DataFrame:
    """Add ``size_bucket`` by the token amount's lower bounds."""
    return df.withColumn("size_bucket", size_bucket(F.col("amount_token")))


def enriched_transfers(raw: DataFrame) -> DataFrame:
    """Staging plus token amount and size label, one row per input row."""
    return with_size_bucket(with_token_amount(stg_transfers(raw)))


def canonical_transfers(raw: DataFrame, columns=None) -> DataFrame:
    """One row per event_id (newest observation), staged with the token
    amount; ``columns`` limits what is read (see ``latest_transfers``)."""
    latest = latest_transfers(raw, columns=columns).drop("amount_token")
    return with_token_amount(stg_transfers(latest))


def fct_transfers(raw: DataFrame, dedupe: bool = True, columns=None, keep_null_amounts: bool = False) -> DataFrame:
    """The fact mart: enriched transfers without zero amounts.

    ``dedupe=False`` gives the mart without the canonical step, so replays
    stay in it, as a mart built straight from the landing table.  ``columns`` limits what
    is read for callers that use only a few columns.  ``keep_null_amounts`` leaves rows
    without an amount in, for the check that looks for them.
    """
    if dedupe:
        base = latest_transfers(raw, columns=columns).drop("amount_token")
    else:
        base = raw if columns is None else raw.select(*dict.fromkeys(["event_id", "amount_raw", *columns]))
    counts = F.col("amount_raw") != 0
    return enriched_transfers(base).where(F.coalesce(counts, F.lit(True)) if keep_null_amounts else counts)


def address_dimension(facts: DataFrame) -> DataFrame:
    """One row per address of the fact mart: activity span, what it sent and
    received, and the number of other addresses it dealt with.

    Transfers are summed per pair of addresses first, so a hot address reaches
    the second aggregation as one row per counterparty, and counterparties
    need no distinct count."""
    none = F.lit(0).cast("decimal(38,6)")

    def side(address: str, other: str, sent: int) -> Column:
        amount = F.col("amount_token")
        return F.struct(F.col(address).alias("address"), F.col(other).alias("other"),
                        F.lit(sent).alias("sent"), F.lit(1 - sent).alias("received"),
                        (amount if sent else none).alias("volume_sent"),
                        (none if sent else amount).alias("volume_received"))

    sides = facts.select("block_timestamp", F.inline(F.array(
        side("from_address", "to_address", 1), side("to_address", "from_address", 0)))).where(F.col("address").isNotNull())
    totals = [F.sum(c).cast(t).alias(c) for c, t in (
        ("sent", "bigint"), ("received", "bigint"), ("volume_sent", "decimal(38,6)"), ("volume_received", "decimal(38,6)"))]
    pairs = sides.groupBy("address", "other").agg(
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"), *totals)
    return pairs.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *totals,
        F.count_if(F.col("other") != F.col("address")).alias("counterparties"))
