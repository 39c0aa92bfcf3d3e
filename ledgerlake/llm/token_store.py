"""Token ids of a corpus as ORC files.

Rows are in ascending document order, over all files by name and within each.
ORC stores the ids as run-length and bit-packed integers in stripes that
separate tasks can read; row indexes and Bloom filters on ``doc_id`` let a
reader skip stripes and row groups that lack the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import read
from ledgerlake.llm.tokens import encoder, tokenizer_path
from ledgerlake.session import new_work_dir

#: Bytes of text that are encoded together.
BATCH_BYTES = 8_000_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 keeps_spaces: bool = True) -> None:
    """Encode every ``text`` (null: empty), append ``end_id``, write to ``path``.

    Columns: ``doc_id``, ``part`` (number of the range of documents the row is in),
    ``ids``.  Null ids come first; each row of a repeated id is kept."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("part", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
     .mapInArrow(lambda batches: _encode(batches, tokenizer, end_id, keeps_spaces), schema)
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """Rows of a token store; with ``doc_ids``, of those documents only, skipping
    stripes whose statistics or Bloom filters rule them out."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_offsets(stored: DataFrame) -> DataFrame:
    """Per stored document: ``start`` (ids of all documents before it in the
    store), ``n_tokens`` and ``ids_crc32`` of its little-endian 32-bit ids."""
    sums = stored.mapInArrow(_checksums, T.StructType([
        stored.schema["doc_id"], T.StructField("part", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())]))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum(F.size("ids")).alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")))
    earlier = (Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("base") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return sums.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_offsets(spark: SparkSession, tables_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Store the ids of all documents; each one's place, length and checksum, read back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read(spark, tables_dir, "documents"), path,
                 tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return token_offsets(read_tokens(spark, path))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
            keeps_spaces: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer, keeps_spaces).encode_all
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy()
        edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(whole)]):
            batch = whole.slice(start, end - start)
            ids, ends = encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends + np.arange(1, len(ends) + 1)], pa.int32()),
                                             pa.array(np.insert(ids, ends, end_id)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], lists],
                                             ["doc_id", "part", "ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.asarray(x.values, "<i4") for x in batch["ids"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array([len(x) for x in ids], pa.int64()),
             pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
            ["doc_id", "part", "n_tokens", "ids_crc32"])
