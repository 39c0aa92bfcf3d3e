"""Remove lines that repeat across documents.

Each document is split into lines; a line's key is the line without ASCII
white space at its ends and with A-Z lower-cased.  Only 128-bit key hashes
travel: they are range-partitioned by (hash, document), sorted, and streamed,
so each run of one hash lists its documents from the first occurrence on.  The
result is a compressed keep bitmap per document that loses lines; texts are
never grouped.  A hot line's run may span many partitions: each partition
decides what it can, and the few open rows at partition borders are settled by
one small aggregation.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import by_range, join_by_document, read, text_key

_KEYS = ["h1", "h2", "__id", "__key"]


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                          keep_first: bool = False) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    Lines whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents go, from every document or, with
    ``keep_first``, from everywhere but their first place (smallest id, then
    position).  Returns ``__id``, ``__key`` (tells apart texts under one id) and
    ``keep``: zlib-compressed bits, one per line, 1 to keep; lines past its end
    stay.  Rows equal in id and text are one document.  Null text is empty."""
    id_type = docs.schema["doc_id"].dataType
    lines = docs.select(F.col("doc_id").alias("__id"), text_key().alias("__key"), "text")
    schema = T.StructType([T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType()),
                           T.StructField("__id", id_type), T.StructField("__key", T.LongType()),
                           T.StructField("lines", T.ArrayType(T.IntegerType()))])
    hashed = lines.mapInArrow(lambda batches: _hash_lines(batches, min_chars), schema)
    runs = by_range(hashed, *_KEYS).mapInArrow(lambda batches: _repeats(batches, min_docs), T.StructType(
        [*schema, T.StructField("docs", T.IntegerType())]))
    same_line = Window.partitionBy("h1", "h2")
    settled = (runs.where("docs is not null")
               .withColumn("total", F.sum("docs").over(same_line))
               .withColumn("place", F.row_number().over(same_line.orderBy("__id", "__key")))
               .where(F.col("total") >= min_docs))
    if keep_first:
        settled = settled.withColumn(
            "lines", F.when(F.col("place") == 1, F.expr("slice(lines, 2, size(lines))"))
            .otherwise(F.col("lines")))
    dropped = (runs.where("docs is null").select("__id", "__key", "lines")
               .unionByName(settled.select("__id", "__key", "lines"))
               .where(F.size("lines") > 0)
               .groupBy("__id", "__key").agg(F.flatten(F.collect_list("lines")).alias("lines")))
    return dropped.mapInArrow(_bitmaps, T.StructType([
        T.StructField("__id", id_type), T.StructField("__key", T.LongType()),
        T.StructField("keep", T.BinaryType())]))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """``docs`` with the remaining lines as ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    those names; other columns and all rows stay.  Null text becomes empty."""
    docs = docs.drop("n_lines", "n_dropped")
    bitmaps = repeated_line_bitmaps(docs, min_docs, min_chars, keep_first)
    joined = join_by_document(docs, bitmaps.withColumnRenamed("keep", "__keep"))
    schema = T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(lambda batches: _keep_lines(batches), schema)


def document_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found in ten or more documents go; digest of what each keeps."""
    kept = drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes, places = [], bytearray(), []
        for row, text in enumerate(batch["text"].to_pylist()):
            found: dict[bytes, list[int]] = {}
            for place, line in enumerate((text or "").encode().lower().split(b"\n")):
                found.setdefault(line.strip(), []).append(place)
            for key, where in found.items():
                if key and (min_chars <= 1 or len(key.decode()) >= min_chars):
                    rows.append(row)
                    hashes += xxhash.xxh3_128_digest(key)
                    places.append(where)
        pairs = np.frombuffer(bytes(hashes), np.int64).reshape(-1, 2)
        rows = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), batch["__id"].take(rows),
             batch["__key"].take(rows), pa.array(places, pa.list_(pa.int32()))],
            [*_KEYS, "lines"])


def _repeats(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows of frequent lines in one sorted partition.

    A run of one hash that reaches ``min_docs`` documents yields its first row
    open, with ``docs = min_docs``, and the others settled (``docs`` null).  A
    shorter run yields nothing, unless it touches a border of the partition: it
    may go on beyond, so its rows stay open and count one document each."""
    held: list[pa.RecordBatch] = []     # the short run that the last batch ended in
    running = last = None               # hash of the long run it ended in; its last row
    at_border = True
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        ids = table["__id"].combine_chunks().dictionary_encode("encode")
        hashes = np.column_stack([table["h1"].to_numpy(), table["h2"].to_numpy()])
        rows = np.column_stack([hashes, table["__key"].to_numpy(), ids.indices.to_numpy()])
        fresh = np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]
        if not held and last is not None and table.slice(0, 1).select(_KEYS).to_pylist() == last:
            fresh &= np.cumsum(fresh) > 1       # more copies of a row already counted
        last = table.slice(len(table) - 1).select(_KEYS).to_pylist()
        table, hashes = table.filter(pa.array(fresh)), hashes[fresh]
        if not len(table):
            continue
        starts = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]).any(axis=1)])
        lengths = np.diff(np.r_[starts, len(hashes)])
        long = lengths >= min_docs
        goes_on = running is not None and (hashes[0] == running).all()
        long[0] |= goes_on
        docs = np.where(np.repeat(long, lengths), 0, -1)        # -1: leave out
        docs[starts[long]] = min_docs
        if goes_on:
            docs[0] = 0
        elif at_border and running is None and not long[0]:
            docs[:lengths[0]] = 1
        running = hashes[-1] if long[-1] else None
        held = []
        if not long[-1]:
            held = table.slice(starts[-1]).to_batches()
            docs[starts[-1]:] = -1
        at_border &= len(starts) == 1 and not long[-1]
        yield from _with_docs(table, docs)
    for batch in held:
        yield from _with_docs(pa.Table.from_batches([batch]), np.ones(len(batch), np.int64))


def _with_docs(table: pa.Table, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
    docs = pa.array(docs, pa.int32(), mask=docs == 0)
    table = table.append_column("docs", docs)
    yield from table.filter(pc.fill_null(pc.greater(docs, -1), True)).to_batches()


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch["lines"]:
            places = np.asarray(places.values)
            keep = np.ones((places.max() // 8 + 1) * 8, bool)
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["__id"], batch["__key"], pa.array(maps, pa.binary())],
                                         ["__id", "__key", "keep"])


def _keep_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, keep in zip(batch["text"].to_pylist(), batch["__keep"].to_pylist()):
            lines = (text or "").split("\n")
            counts.append(len(lines))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                lines = [x for x, bit in zip(lines, bits) if bit] + lines[len(bits):]
            dropped.append(counts[-1] - len(lines))
            texts.append("\n".join(lines))
        columns = {name: batch[name] for name in batch.schema.names if name != "__keep"}
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
