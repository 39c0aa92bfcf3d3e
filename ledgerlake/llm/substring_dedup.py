"""Remove long word passages that an earlier document already holds.

A window is ``size`` consecutive words.  Every window has a minimiser, its
smallest run of ``minimiser`` words under a hash; equal windows have equal
minimisers, and neighbouring windows mostly share theirs.  So consecutive
windows with one minimiser travel together, as one packed string of words, to
the minimiser's bucket, where sorting finds each window's first document.

Minimisers that only one document has are left out before any words travel.
Buckets are ranges of (minimiser, document), so a passage that many documents
share spreads over partitions; windows of a bucket that a partition border
cuts are settled by an aggregation over window codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import by_range, join_by_document, read, text_key, window_codes, word_codes, written

_BUCKET = ["minimiser", "__id", "__key", "start"]


def repeated_spans(docs: DataFrame, size: int = 50, minimiser: int = 12) -> DataFrame:
    """Word spans of each document that a document with a smaller id holds.

    Words are separated by ASCII white space and compared as they are.  Returns
    ``__id``, ``__key`` (tells apart texts under one id) and ``spans``, an array of
    (first word, end) structs that may overlap.  Null texts have no words; rows
    with equal or null ids do not shorten one another, and a null id counts as
    the smallest."""
    id_type = docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").alias("__id"), text_key().alias("__key"), "text")
    ident = [T.StructField("__id", id_type), T.StructField("__key", T.LongType())]
    found = docs.mapInArrow(lambda batches: _minimisers(batches, size, minimiser), T.StructType(
        [T.StructField("minimiser", T.LongType()), *ident]))
    shared = (found.groupBy("minimiser").agg(F.min("__id").alias("low"), F.max("__id").alias("high"),
                                             F.count_if(F.col("__id").isNull()).alias("unnamed"))
              .where("low < high or unnamed > 0 and high is not null").select("minimiser"))
    wanted = (found.join(shared, "minimiser").groupBy("__id", "__key")
              .agg(F.collect_set("minimiser").alias("__shared")))
    sources = join_by_document(docs.withColumnRenamed("__id", "doc_id").drop("__key"), wanted)
    sources = (sources.where("__shared is not null")
               .select(F.col("doc_id").alias("__id"), text_key().alias("__key"), "text", "__shared"))
    packed = sources.mapInArrow(lambda batches: _pack(batches, size, minimiser), T.StructType(
        [T.StructField("minimiser", T.LongType()), *ident, T.StructField("start", T.IntegerType()),
         T.StructField("words", T.BinaryType())]))
    settled = written(by_range(packed, *_BUCKET).mapInArrow(
        lambda batches: _first_documents(batches, size), T.StructType(
            [*ident, T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
             T.StructField("code1", T.LongType()), T.StructField("code2", T.LongType())])), "passages")
    window = ["code1", "code2"]
    cut = settled.where("code1 is not null")
    first = (cut.groupBy(*window).agg(F.min(F.struct(F.col("__id").alias("id"))).alias("first"),
                                      F.max(F.struct(F.col("__id").alias("id"))).alias("last"))
             .where("first < last").select(*window, "first"))
    late = cut.join(first, window).where(F.struct(F.col("__id").alias("id")) > F.col("first"))
    return (settled.where("code1 is null").select("__id", "__key", "start", "end")
            .unionByName(late.select("__id", "__key", "start", "end"))
            .groupBy("__id", "__key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def drop_repeated_passages(docs: DataFrame, size: int = 50, minimiser: int = 12) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept words, joined by one space.

    Adds ``n_words`` and ``n_removed``, replacing columns of those names; all rows
    and other columns stay.  Null text becomes empty."""
    docs = docs.drop("n_words", "n_removed")
    spans = repeated_spans(docs, size, minimiser).withColumnRenamed("spans", "__spans")
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return join_by_document(docs, spans).mapInArrow(_cut, schema)


def document_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words found in an earlier document go; digest of the rest."""
    kept = drop_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _runs(words: list[bytes], size: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end and minimiser code of each run of windows that share one."""
    codes = window_codes(word_codes(words), minimiser)
    windows = len(words) - size + 1
    within = size - minimiser + 1
    place = np.lib.stride_tricks.sliding_window_view(codes, within).argmin(axis=1) + np.arange(windows)
    found = codes[place].view(np.int64)
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    return starts, np.r_[starts[1:], windows], found[starts]


def _minimisers(batches: Iterator[pa.RecordBatch], size: int,
                minimiser: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row, text in enumerate(batch["text"].to_pylist()):
            words = (text or "").encode().split()
            if len(words) >= size:
                found.append(np.unique(_runs(words, size, minimiser)[2]))
                rows.append(np.full(len(found[-1]), row))
        rows = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found)), batch["__id"].take(rows), batch["__key"].take(rows)],
            ["minimiser", "__id", "__key"])


def _pack(batches: Iterator[pa.RecordBatch], size: int, minimiser: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch["text"].to_pylist()):
            words = text.encode().split()
            starts, ends, codes = _runs(words, size, minimiser)
            shared = np.isin(codes, np.asarray(batch["__shared"][row].values))
            starts, ends, codes = starts[shared], ends[shared], codes[shared]
            strings = [b" ".join(words[a:b + size - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
            rows = pa.array(np.full(len(starts), row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes), batch["__id"].take(rows), batch["__key"].take(rows),
                 pa.array(starts, pa.int32()), pa.array(strings, pa.binary())], [*_BUCKET, "words"])


def _first_documents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans that an earlier document has; for cut buckets, also coded single windows."""
    held, at_border = [], True
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        bucket = table["minimiser"].to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        first = int(np.searchsorted(bucket, bucket[0], "right")) if at_border else 0
        if at_border:                       # this bucket may have begun in the partition before
            yield from _cut_bucket(table.slice(0, first), size)
        if first < last:
            yield from _late_spans(table.slice(first, last - first), size)
        if at_border and first == len(table):
            held = []
        else:
            held, at_border = table.slice(last).to_batches(), False
    for batch in held:
        yield from _cut_bucket(pa.Table.from_batches([batch]), size)


def _windows(table: pa.Table, size: int) -> tuple[np.ndarray, ...]:
    """Row, first word and two codes of every window in packed strings."""
    strings = table["words"].to_pylist()
    codes = word_codes(b" ".join(strings).split())
    counts = np.array([words.count(b" ") + 1 for words in strings])
    firsts = np.cumsum(counts) - counts
    # Windows over all strings end to end; those that run into the next string are left out.
    rows = np.repeat(np.arange(len(strings)), counts - size + 1)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts - size + 1) - (counts - size + 1), counts - size + 1)
    at = firsts[rows] + within
    starts = table["start"].to_numpy()[rows] + within
    return rows, starts, window_codes(codes, size)[at], window_codes(codes, size, 1)[at]


def _cut_bucket(table: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
    """Part of a bucket that other partitions may hold more of."""
    for part in table.to_batches(max_chunksize=5000):
        yield from _late_spans(pa.Table.from_batches([part]), size, is_cut=True)


def _late_spans(table: pa.Table, size: int, is_cut: bool = False) -> Iterator[pa.RecordBatch]:
    """Spans of windows that an earlier document in ``table`` has.

    With ``is_cut``, the windows of each first document come out with their codes, to be
    compared with those of other partitions."""
    rows, starts, one, two = _windows(table, size)
    # Rows come by minimiser, then document, so the first of equal windows is the earliest.
    order = np.lexsort((rows, two, one))
    one, two = one[order], two[order]
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
    first = rows[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    ids = table["__id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    is_late = ids[first] != ids[rows[order]]
    if is_cut:
        own = order[~is_late]
        yield from _spans(table, rows[own], starts[own], starts[own] + size,
                          one[~is_late].view(np.int64), two[~is_late].view(np.int64))
    late = np.sort(order[is_late])
    rows, starts = rows[late], starts[late]
    begin = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(rows)])
    end = np.r_[begin[1:], len(rows)][:len(begin)] - 1
    yield from _spans(table, rows[begin], starts[begin], starts[end] + size, None, None)


def _spans(table: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           one: np.ndarray | None, two: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    taken = table.select(["__id", "__key"]).take(pa.array(rows))
    code = [pa.nulls(len(rows), pa.int64()) if x is None else pa.array(x) for x in (one, two)]
    yield from pa.table([*taken.columns, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), *code],
                        names=["__id", "__key", "start", "end", "code1", "code2"]).to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["__spans"]):
            words = (text or "").encode().split()
            counts.append(len(words))
            if spans.is_valid:
                keep = np.ones(len(words), bool)
                for start, end in zip(*(spans.values.field(i).to_pylist() for i in (0, 1))):
                    keep[start:end] = False
                words = [word for word, kept in zip(words, keep.tolist()) if kept]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        columns = {name: batch[name] for name in batch.schema.names if name != "__spans"}
        columns |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
