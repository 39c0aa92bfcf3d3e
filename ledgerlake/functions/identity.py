"""Deterministic transfer identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_id(tx_hash: Column, log_index: Column) -> Column:
    """Lower-case SHA-256 hex of ``tx_hash``, ':' and the decimal log index.

    ``concat`` (not ``concat_ws``) keeps a null input null, and the hash is
    case-sensitive in ``tx_hash`` exactly as stored.
    """
    return F.sha2(F.concat(tx_hash, F.lit(":"), log_index.cast("bigint").cast("string")), 256)
