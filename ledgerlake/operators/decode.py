"""Classify and decode recorded Transfer logs.

Logs are decoded with built-in expressions only: shape checks by regex, hex
by ``conv`` in guarded limbs, identity by ``sha2``.  A single ``reason``
column drives both the decoded output and the reject output, so both are
one projection over the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import hexcodec
from ledgerlake.functions.identity import event_id

# keccak256("Transfer(address,address,uint256)"), the event signature in topic 0.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

KEEP, SKIP, MALFORMED = "keep", "skip", "malformed"


def _topic(i: int) -> Column:
    return F.get(F.col("topics"), i)


def _is_transfer_topic(topic0: Column, signature: str = TRANSFER_TOPIC) -> Column:
    return F.lower(topic0).eqNullSafe(F.lit(signature.lower()))


def classify_logs(logs: DataFrame, signature: str = TRANSFER_TOPIC) -> DataFrame:
    """Label each log 'malformed' (< 3 topics), 'skip' (foreign topic 0) or 'keep'."""
    verdict = (F.when(F.size("topics") < 3, MALFORMED)
               .when(~_is_transfer_topic(_topic(0), signature), SKIP)
               .otherwise(KEEP))
    return logs.select("range_id", "transactionHash", "logIndex", verdict.alias("verdict"))


def token_contract(logs: DataFrame) -> Column:
    """The token contract: the address (ignoring case) with the most logs.

    Returned as a scalar-subquery column so the whole decode stays one lazy
    plan; the subquery is a partial aggregation over one column.
    """
    top = (logs.groupBy(F.lower("address").alias("contract")).count()
           .orderBy(F.desc("count"), F.asc("contract")).limit(1).select("contract"))
    return top.scalar()


def with_conversions(logs: DataFrame) -> DataFrame:
    """Add the converted fields once: ``_log_index``, ``_block``, ``_seconds``
    (epoch seconds or null) and ``_amount``."""
    return logs.select(
        "*",
        hexcodec.hex_to_long(F.col("logIndex")).alias("_log_index"),
        hexcodec.hex_to_long(F.col("blockNumber")).alias("_block"),
        hexcodec.hex_to_epoch_seconds(F.col("blockTimestamp")).alias("_seconds"),
        hexcodec.hex_to_decimal(F.col("data")).alias("_amount"),
    )


def decode_reason(signature: str = TRANSFER_TOPIC) -> Column:
    """Over :func:`with_conversions` output: null when the log decodes, 'skip'
    for foreign events, else the first failed rule: malformed_topics,
    bad_hex, empty_timestamp, amount_overflow."""
    ts = F.col("blockTimestamp")
    ts_present = ts.isNotNull() & (ts != "")
    # the data's own hex check runs only for the rare rows whose amount did
    # not convert, to tell bad hex from an amount of 10^38 or more
    data_not_hex = F.col("_amount").isNull() & ~F.coalesce(hexcodec.is_hex(F.col("data")), F.lit(False))
    bad_hex = (F.col("_log_index").isNull() | F.col("_block").isNull()
               | (ts_present & F.col("_seconds").isNull()) | data_not_hex)
    return (F.when(F.size("topics") < 3, "malformed_topics")
            .when(~_is_transfer_topic(_topic(0), signature), SKIP)
            .when(bad_hex, "bad_hex")
            .when(ts == "", "empty_timestamp")
            .when(F.col("_amount").isNull(), "amount_overflow"))


def with_decode_reason(logs: DataFrame, signature: str = TRANSFER_TOPIC) -> DataFrame:
    """Logs with their conversions and ``reason`` (null when they decode)."""
    return with_conversions(logs).withColumn("reason", decode_reason(signature))


def decoded_columns(tx_hash: Column, log_index: Column, block_number: Column, seconds: Column,
                    topic1: Column, topic2: Column, amount: Column) -> list[Column]:
    """The eight decoded transfer columns from converted log fields."""
    return [
        event_id(tx_hash, log_index).alias("event_id"),
        tx_hash.alias("tx_hash"),
        log_index.alias("log_index"),
        block_number.alias("block_number"),
        F.timestamp_seconds(F.coalesce(seconds, F.lit(0).cast("bigint"))).alias("block_timestamp"),
        F.lower(F.concat(F.lit("0x"), F.right(topic1, F.lit(40)))).alias("from_address"),
        F.lower(F.concat(F.lit("0x"), F.right(topic2, F.lit(40)))).alias("to_address"),
        amount.alias("amount_raw"),
    ]


def _contract_column(logs: DataFrame, contract) -> Column:
    if contract is None:
        return token_contract(logs)
    if isinstance(contract, str):
        return F.lit(contract.lower())
    return contract


def decode_transfers(logs: DataFrame, contract: str | Column | None = None,
                     signature: str = TRANSFER_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Decode Transfer logs of the token contract into typed transfer rows.

    A null block time decodes as epoch 0; an empty one, bad hex or an amount
    of 10^38 or more drops the row (see :func:`rejected_logs`).  ``keep``
    names input columns to carry along (for lineage such as ``range_id``).

    Decoding and dropping happen in one pass: each log yields a one-element
    array of its decoded row, or null, which ``inline`` turns into one row or
    none.  A ``where`` on the reason would be pushed below the conversions
    and evaluate them twice.
    """
    contract = _contract_column(logs, contract)
    converted = with_conversions(logs.where(F.lower("address") == contract))
    cols = decoded_columns(F.col("transactionHash"), F.col("_log_index"), F.col("_block"),
                           F.col("_seconds"), _topic(1), _topic(2), F.col("_amount"))
    cols += [F.col(k) for k in (keep or [])]
    row = F.when(decode_reason(signature).isNull(), F.array(F.struct(*cols)))
    return converted.select(F.inline(row))


def rejected_logs(logs: DataFrame, contract: str | Column | None = None,
                  signature: str = TRANSFER_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Token-contract logs that do not decode, with the reason (skips excluded).

    Like :func:`decode_transfers`, a single pass: each log yields a
    one-element array holding its reject row, or null."""
    contract = _contract_column(logs, contract)
    kept = with_decode_reason(logs.where(F.lower("address") == contract), signature)
    reject = F.struct(
        F.lit("chain_logs").alias("source"),
        F.concat(F.col("transactionHash"), F.lit(":"), F.col("logIndex")).alias("record"),
        F.col("reason"),
        F.col("data").alias("payload"), *(keep or []),
    )
    refused = F.col("reason").isNotNull() & (F.col("reason") != SKIP)
    return kept.select(F.inline(F.when(refused, F.array(reject))))
