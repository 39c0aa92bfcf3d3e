"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir

_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage and fixes the rows: later stages see the same partitions
    and values even when an executor is lost."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort.  The number of partitions is fixed, because small rows
    can stand for much work and would otherwise be merged into few tasks."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *columns).sortWithinPartitions(*columns)


def text_key(text: Column | str = "text") -> Column:
    """Tells rows with the same id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def join_by_document(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join per-document facts (keyed ``__id``, ``__key``) to documents.

    Null ids match null ids.  Every column of ``docs`` keeps its name."""
    docs = docs.withColumn("__doc_key", text_key())
    on = docs["doc_id"].eqNullSafe(facts["__id"]) & (docs["__doc_key"] == facts["__key"])
    return docs.join(facts, on, "left").drop("__doc_key", "__id", "__key")


def word_codes(words: list[bytes]) -> np.ndarray:
    """64-bit code of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_codes(codes: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """64-bit code of every run of ``size`` words, in order of its first word.

    A polynomial in an odd multiplier modulo 2**64 over mixed word codes;
    ``which`` picks one of two independent polynomials."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factor = _MULTIPLIERS[which]
    codes = mix(codes + np.uint64(which))
    out = np.zeros(n, np.uint64)
    covered, power, block, block_size = 0, np.uint64(1), codes, 1
    # Codes of runs of 1, 2, 4, ... words combine into the run of ``size`` words.
    with np.errstate(over="ignore"):
        step = factor
        rest = size
        while rest:
            if rest & 1:
                out += block[covered:covered + n] * power
                power *= step
                covered += block_size
            rest >>= 1
            if rest:
                block = block[:-block_size] + block[block_size:] * step
                step *= step
                block_size *= 2
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


#: Largest table that a join may copy to every executor.
BROADCAST_BYTES = 64 << 20


def sized_for_join(df: DataFrame, text: str) -> DataFrame:
    """``df`` marked for broadcasting if its ``text`` column and 64 bytes a row are few
    enough; otherwise as it is, for Spark to shuffle."""
    size = df.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
