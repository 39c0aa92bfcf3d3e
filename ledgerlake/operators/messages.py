"""Transfer messages: encode decoded rows, validate and convert message values.

Validation stays in the JVM and accepts exactly one strict JSON object.
``json_object_keys`` tells a missing key from a null one, which ``from_json``
cannot.  Fields are read as text so that a 38-digit amount is never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.timeutil import iso_to_timestamp
from ledgerlake.functions.hexcodec import MAX_EPOCH_SECONDS
from ledgerlake.functions.jsontext import strict_json

# The nine keys every message value must hold.
REQUIRED_KEYS = [
    "event_id", "tx_hash", "log_index", "block_number", "block_timestamp",
    "from_address", "to_address", "amount_raw", "ingested_at",
]
_TEXT_SCHEMA = ", ".join(f"{k} string" for k in REQUIRED_KEYS)
_INTEGER_FIELDS = ["log_index", "block_number", "block_timestamp"]
_STRING_FIELDS = ["event_id", "tx_hash", "from_address", "to_address"]

DEFAULT_INGESTED_AT = "2025-03-16T00:00:00"


def with_message_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the value is a valid object with all keys;
    else invalid_json, not_object or missing_key) and ``fields``, the nine
    required fields as text."""
    keys = F.json_object_keys(F.col("value"))
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    reason = (F.when(~strict_json(F.col("value")), "invalid_json")
              .when(keys.isNull(), "not_object")
              .when(F.size(F.array_except(required, keys)) > 0, "missing_key"))
    return messages.withColumn("reason", reason).withColumn(
        "fields", F.from_json(F.col("value"), _TEXT_SCHEMA))


def _as_written(key: str) -> Column:
    """A field's text, a fraction or exponent with the digits that the message has.

    The JSON reader gives 1.50 as 1.5.  The digits are those of the first number behind
    the key that has the same value; a quoted key cannot occur inside a string."""
    text = F.col(f"fields.{key}")
    numbers = F.regexp_extract_all("value", F.lit(rf'(?<!\\)"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda x: x.try_cast("double") == text.try_cast("double"))
    return F.when(text.rlike("^-?[0-9.]+(E-?[0-9]+)?\\z") & text.rlike("[.E]"), F.coalesce(F.get(same, 0), text)).otherwise(text)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid message objects: partition, offset and the nine fields as text."""
    checked = with_message_reason(messages).where(F.col("reason").isNull())
    return checked.select("partition", "offset", *[_as_written(k).alias(k) for k in REQUIRED_KEYS])


def _digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+\z")


def conversion_columns(f: Column) -> tuple[Column, list[Column]]:
    """(converts, typed columns) for a struct of the nine text fields."""
    ints = {k: F.when(_digits(f[k]), f[k].try_cast("bigint")) for k in _INTEGER_FIELDS}
    amount_digits = F.regexp_replace(f["amount_raw"], "^0+(?=.)", "")
    amount = F.when(_digits(f["amount_raw"]) & (F.length(amount_digits) <= 38),
                    amount_digits.try_cast("decimal(38,0)"))
    ingested = iso_to_timestamp(f["ingested_at"])
    seconds = ints["block_timestamp"]
    converts = F.lit(True)
    for k in _STRING_FIELDS:
        converts = converts & f[k].isNotNull()
    for k in _INTEGER_FIELDS:
        converts = converts & ints[k].isNotNull()
    converts = converts & (seconds <= MAX_EPOCH_SECONDS) & amount.isNotNull() & ingested.isNotNull()
    cols = [
        f["event_id"].alias("event_id"), f["tx_hash"].alias("tx_hash"),
        ints["log_index"].alias("log_index"), ints["block_number"].alias("block_number"),
        F.timestamp_seconds(F.when(seconds <= MAX_EPOCH_SECONDS, seconds)).alias("block_timestamp"),
        f["from_address"].alias("from_address"), f["to_address"].alias("to_address"),
        amount.alias("amount_raw"), ingested.alias("ingested_at"),
    ]
    return converts, cols


def with_conversion(messages: DataFrame) -> DataFrame:
    """Validate and convert message values in one projection.

    Adds ``reason`` (null for rows that land; else invalid_json, not_object,
    missing_key or bad_value) and the nine typed raw columns.  The record's
    key, partition, offset and broker timestamp are kept for lineage and
    for choosing the last arrival of an event."""
    checked = with_message_reason(messages)
    converts, cols = conversion_columns(F.col("fields"))
    reason = F.coalesce(F.col("reason"), F.when(~converts, F.lit("bad_value")))
    return checked.select(
        "key", "value", "partition", "offset", "timestamp",
        reason.alias("reason"), *cols)


def to_raw_rows(messages: DataFrame) -> DataFrame:
    """Typed nine-column raw rows of the converting messages, with position."""
    converted = with_conversion(messages).where(F.col("reason").isNull())
    return converted.select(*REQUIRED_KEYS, "partition", "offset")


def rejected_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages refused by validation or conversion, with the reason; ``keep`` names input
    columns to carry along."""
    converted = with_conversion(messages).where(F.col("reason").isNotNull())
    return converted.select(
        F.lit("transfer_messages").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("record"),
        "reason", F.col("value").alias("payload"), *(keep or []))


def encode_messages(decoded: DataFrame, ingested_at: str | Column = DEFAULT_INGESTED_AT,
                    keep: list[str] | None = None) -> DataFrame:
    """One message per decoded transfer: key = sender, value = JSON object of
    the seven decoded fields, the event id and the ingest time text.

    Integers (including 38-digit amounts) are written as bare JSON numbers in
    full digits; block time is written as epoch seconds.  ``keep`` names columns to carry along."""
    if not isinstance(ingested_at, Column):
        ingested_at = F.lit(ingested_at)
    value = F.to_json(F.struct(
        F.col("event_id"), F.col("tx_hash"), F.col("log_index"), F.col("block_number"),
        F.unix_seconds(F.col("block_timestamp")).alias("block_timestamp"),
        F.col("from_address"), F.col("to_address"), F.col("amount_raw"),
        ingested_at.alias("ingested_at")))
    return decoded.select("event_id", F.col("from_address").alias("key"), value.alias("value"), *(keep or []))


def published_transfers(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The decoded fields of messages that :func:`encode_messages` wrote."""
    _, columns = conversion_columns(F.col("fields"))
    return topic.withColumn("fields", F.from_json("value", _TEXT_SCHEMA)).select(*(keep or []), *columns[:-1])


def topic_partition(key: Column, partitions: int = 6) -> Column:
    """Topic partition of a key: equal keys always share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
