"""Pack tokenised documents into training sequences of a fixed capacity.

Only documents longer than a sequence are cut.  How many pieces there are of
each length decides the packing, and that histogram has at most ``capacity``
rows however large the corpus is, so one plan covers all pieces at once:

* pieces above a third of the capacity go at most two to a sequence; from the
  longest on, each is matched with the longest other one that fits;
* smaller pieces, from the longest on, fill the smallest gap that holds them.

The plan places runs of equal pieces into runs of equal sequences.  Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import read, written
from ledgerlake.llm.tokens import encoder, tokenizer_path


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows (length, rank, per sequence, sequence, offset): from ``rank`` on, pieces
    of this length go ``per sequence`` at a time to consecutive sequences, the
    first of them at ``offset``."""
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}     # gap: runs of sequences (first, number)
    sizes: list[int] = []                           # gaps in use, ascending
    plan: list[tuple[int, ...]] = []
    sequences = 0

    def place(length: int, pieces: int, each: int, first: int, offset: int) -> None:
        plan.append((length, ranks[length], each, first, offset))
        ranks[length] += pieces
        left[length] -= pieces

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, number))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        a = large[-1]
        fits = bisect_left(large, capacity - a + 1) - 1
        b = large[fits] if fits >= 0 else None
        if b == a and left[a] == 1:
            b = large[fits - 1] if fits else None
        number = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        place(a, number, 1, sequences, 0)
        if b is not None:
            place(b, number, 1, sequences, a)
        leave(capacity - a - (b or 0), sequences, number)
        sequences += number
        large = [length for length in large if left[length]]

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):                    # no gap holds it: open sequences
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            place(length, filled * each, each, first, capacity - gap)
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, number - filled)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   keeps_spaces: bool = False) -> DataFrame:
    """Pieces of all documents and their places in sequences.

    A document is the ids of its ``text`` (null: empty) and ``end_id``.  Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``;
    each row of a repeated id is packed."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType()), T.StructField("part", T.IntegerType())])
    pieces = written(docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        lambda batches: _cut(batches, tokenizer, end_id, capacity, keeps_spaces), schema), "pieces")
    counts = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    plan = plan_sequences({r["length"]: r["n"] for r in      # at most ``capacity`` rows
                           counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    same = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.join(bases, ["part", "length"])
              .withColumn("rank", F.col("base") + F.row_number().over(same) - 1).drop("part", "base"))
    return ranked.mapInArrow(lambda batches: _places(batches, plan), T.StructType(
        [*(f for f in schema if f.name != "part"), T.StructField("sequence_id", T.LongType()),
         T.StructField("offset", T.LongType())]))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"),
                          tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int,
         keeps_spaces: bool) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer, keeps_spaces).encode, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = encode(text or "") + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append(row)
                found.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
        found = np.array(found, np.int64).reshape(-1, 4)
        rows = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(rows), pa.array(found[:, 0], pa.int32()),
             *(pa.array(found[:, i]) for i in (1, 2, 3)), batch["part"].take(rows)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "part"])


def _places(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        for each in np.unique(length):
            own = length == each
            part = plan[np.searchsorted(plan[:, 0], each):np.searchsorted(plan[:, 0], each, "right")]
            run = part[np.searchsorted(part[:, 1], rank[own], "right") - 1]
            after = rank[own] - run[:, 1]
            sequence[own] = run[:, 3] + after // run[:, 2]
            offset[own] = run[:, 4] + after % run[:, 2] * each
        columns = {name: batch[name] for name in batch.schema.names if name != "rank"}
        columns |= {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}
        order = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([columns[name] for name in order], order)
