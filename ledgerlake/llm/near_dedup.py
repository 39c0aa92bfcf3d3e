"""Group documents that are nearly the same.

1. A sketch of fixed size counts how many documents have each shingle (five
   consecutive words) and gives every shingle an inverse document frequency.
2. Improved consistent weighted sampling draws a signature per document, in
   which two documents agree as often as their TF-IDF weighted shingles
   overlap.  As many samples again are drawn by shingle counts alone, the measure
   of step 3: frequent shingles weigh little in TF-IDF, so copies in a large
   group may agree in few of the first.  Bands of three samples put likely pairs
   into buckets.
3. Each text first takes part in its few largest buckets only, where most links of
   a group show.  There it is compared with the bucket's leaders: the texts
   that were like no leader before them.  A pair is linked when the weighted
   Jaccard similarity of its shingles, weighted by their counts, reaches the
   threshold.  Counts alone weigh here: in a large group of near copies the
   shared shingles are frequent, and their low TF-IDF would hide the likeness.
4. Linked texts form classes by connected components.
5. Links may be left: in the other buckets, or hidden by a leader, as a text like no
   leader may still be like a text that has one.  So where any bucket holds several
   classes, the texts outside its largest class are compared with all its texts of
   other classes, and classes that turn out to be linked become one.  Then no two texts that share a bucket and
   reach the threshold are in different classes.

Exact copies count once from step 2 on.  Buckets are ranges of (bucket, turn),
so a group of any size spreads over tasks; leaders of buckets that a partition
border cuts meet in a second, small pass.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import by_range, mix, read, window_codes, word_codes, written

SKETCH_BITS = 18
BANDS, ROWS = 12, 3
#: Largest buckets of a text in which links are looked for first.
FIRST_BUCKETS = 2
#: Texts of one bucket that one task compares with those outside the bucket's largest class.
BLOCK_TEXTS = 2048
_POOL_BITS = 13
#: Shingles signed at once: enough to make numpy's calls cheap, few enough for the processor's cache.
_SIGNED_TOGETHER = 1 << 14


def near_duplicate_classes(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``text_id``, ``is_first``.

    ``class_id`` is the smallest ``doc_id`` of the class, ``text_id`` a digest of the
    text, ``is_first`` marks the document that gives the class its id.  Case of A-Z and the
    kind of white space do not matter for likeness.  Texts without words are alike only
    when equal; null text is empty.  Texts with fewer than ``words`` words are one shingle.  Null ids are kept; a class of null ids
    only has a null ``class_id``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(_inverse_frequencies(docs, words))
    texts = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_id"), "text")
    signed = written(texts.mapInArrow(lambda batches: _signatures(batches, words, weights.value),
                                      f"{_field(docs)}, text_id binary, bands array<bigint>"), "signatures")
    bands = signed.select("text_id", F.explode("bands").alias("bucket"))
    # Of buckets with the same texts, told by sums of their hashes, one is enough.
    code = F.xxhash64("text_id")
    shared = (bands.groupBy("bucket").agg(
        F.min("text_id").alias("low"), F.max("text_id").alias("high"),
        F.sum(F.shiftrightunsigned(code, 32)).alias("sum_1"), F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("sum_2"),
        F.count("*").alias("size"))
        .where("low < high").groupBy("low", "high", "sum_1", "sum_2", "size").agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size"))
    largest_first = F.reverse(F.array_sort(F.collect_set(F.struct("size", "bucket"))))
    buckets = (bands.join(shared, "bucket").groupBy("text_id")
               .agg(largest_first.getField("bucket").alias("buckets")))
    one_each = signed.groupBy("text_id").agg(F.min("doc_id").alias("__id"))
    wanted = written(buckets.join(one_each, "text_id"), "buckets")
    # Texts take turns in an order of each bucket's own, so that most links which the leaders of one
    # bucket hide are found in another.
    turn = F.xxhash64("bucket", "text_id")
    members = (_with_shingles(texts, wanted.withColumn("buckets", F.slice("buckets", 1, FIRST_BUCKETS)), words)
               .select(F.explode("buckets").alias("bucket"), "text_id", "shingles")
               .withColumn("turn", turn))
    schema = "a binary, b binary, bucket bigint, shingles binary"
    first = written(by_range(members, "bucket", "turn").mapInArrow(
        lambda batches: _links(batches, similarity, True), schema), "links")
    leaders = first.where("b is null").select("bucket", F.col("a").alias("text_id"), "shingles")
    second = (leaders.repartition("bucket").sortWithinPartitions("bucket", turn)
              .mapInArrow(lambda batches: _links(batches, similarity, False), schema))
    groups = connected_components(first.where("b is not null").unionByName(second).select("a", "b"))
    hidden = _links_between(texts, wanted, groups, words, similarity)
    joined = connected_components(hidden).select(F.col("text_id").alias("group"), F.col("group").alias("__joined"))
    grouped = (signed.select("doc_id", "text_id").join(groups, "text_id", "left")
               .withColumn("group", F.coalesce("group", "text_id")).join(joined, "group", "left")
               .withColumn("group", F.coalesce("__joined", "group")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first_of = grouped.groupBy("group").agg(F.min(order).alias("first"))
    return grouped.join(first_of, "group").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "text_id", (order == F.col("first")).alias("is_first"))


def keep_one_per_class(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: its first document.

    Columns stay as they are; of rows equal in id and text, any one stays."""
    first = (near_duplicate_classes(docs, words, similarity).where("is_first")
             .select(F.col("doc_id").alias("__doc_id"), F.col("text_id").alias("__text_id")))
    keyed = docs.withColumn("__text", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    on = keyed["doc_id"].eqNullSafe(first["__doc_id"]) & (keyed["__text"] == first["__text_id"])
    return keyed.join(first, on, "left_semi").dropDuplicates(["doc_id", "__text"]).drop("__text")


def connected_components(links: DataFrame) -> DataFrame:
    """``text_id`` and ``group`` (its component's smallest member) for links ``a``, ``b``.

    Alternates between pointing each node's larger neighbours, then its smaller
    ones, at its smallest neighbour until nothing changes; each round is written
    to the shared folder.  Minima are aggregated, so hubs need no large task."""
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a > b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        after = written(small.select("a", F.col("low").alias("b"))
                        .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                        .where("a > b").distinct(), "edges")
        # Stars only: no node both points and is pointed at.
        done = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        edges = after
        if done and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("text_id"), F.col("b").alias("group")).distinct())


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = near_duplicate_classes(read(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id")


def _field(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _with_shingles(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``text_id``, ``buckets`` and ``shingles`` of each text in ``wanted`` (``text_id``, ``__id``: the
    document to take it from, ``buckets``)."""
    wanted = wanted.withColumnRenamed("text_id", "__text_id")
    places = wanted.schema["buckets"].dataType.simpleString()
    same = (texts["text_id"] == wanted["__text_id"]) & texts["doc_id"].eqNullSafe(wanted["__id"])
    return (texts.join(wanted, same).select("text_id", "buckets", "text")
            .mapInArrow(lambda batches: _shingle_sets(batches, words),
                        f"text_id binary, buckets {places}, shingles binary"))


def _links_between(texts: DataFrame, wanted: DataFrame, groups: DataFrame,
                   words: int, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``groups`` with texts that share a bucket and are alike.

    A bucket of one group needs no look.  Of the others, each block of a bucket's texts
    meets all texts outside the bucket's largest group, so a bucket of any size
    spreads over tasks."""
    placed = (wanted.join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
              .select("text_id", "__id", "group", F.explode("buckets").alias("bucket")))
    mixed = (placed.groupBy("bucket", "group").count().groupBy("bucket")
             .agg(F.max(F.struct("count", "group")).alias("largest"), F.sum("count").alias("texts"), F.count("*").alias("groups"))
             .where("groups > 1")
             .select("bucket", F.col("largest.group").alias("largest"),
                     F.ceil(F.col("texts") / BLOCK_TEXTS).alias("blocks")))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    listed = F.col("group") != F.col("largest")
    blocks = F.when(listed, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    places = F.transform(blocks, lambda block: F.struct(
        "bucket", block.alias("block"), "group", listed.alias("listed"), (block == own).alias("asks")))
    apart = written(placed.join(mixed, "bucket").groupBy("text_id", "__id").agg(
        F.flatten(F.collect_list(places)).alias("buckets")), "apart")
    order = ["bucket", "block", F.desc("listed"), "text_id"]
    return (_with_shingles(texts, apart, words).select("text_id", "shingles", F.explode("buckets").alias("at"))
            .select("text_id", "shingles", "at.*")
            .repartition("bucket", "block").sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _joins(batches, similarity), "a binary, b binary"))


def _shingles(text: str, words: int) -> np.ndarray:
    codes = word_codes(text.encode().lower().split())
    return window_codes(codes, min(words, len(codes))) if len(codes) else codes


def _inverse_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Weight of each of 2**SKETCH_BITS shingle buckets.

    A bucket counts the documents with any of its shingles.  On average that is a
    fixed share of all documents, so weights mean the same at every corpus size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << SKETCH_BITS, np.int64), 0
        for whole in batches:
            rows += len(whole)
            for start in range(0, len(whole), 500):
                found = [np.unique(_shingles(text, words) >> np.uint64(64 - SKETCH_BITS))
                         for text in whole["text"].slice(start, 500).to_pylist()]
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([np.r_[counts, rows].tobytes()], pa.binary())], ["counts"])

    sketches = docs.select("text").mapInArrow(count, "counts binary").rdd
    total = sketches.map(lambda row: np.frombuffer(row[0], np.int64)).treeAggregate(
        np.zeros(1, np.int64), np.add, np.add)
    total = total + np.zeros((1 << SKETCH_BITS) + 1, np.int64)
    return (1 + np.log((total[-1] + 1) / (total[:-1] + 1)).clip(0)).astype(np.float32)


def _signatures(batches: Iterator[pa.RecordBatch], words: int,
                weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    samples = BANDS * ROWS
    random = np.random.default_rng(7)
    # Each sample looks up a shingle's random numbers in a pool of its own.
    r = random.gamma(2, 1, (samples, 1 << _POOL_BITS)).astype(np.float32)
    log_c = np.log(random.gamma(2, 1, r.shape)).astype(np.float32)
    beta = random.random(r.shape, np.float32)
    odd, plain = random.integers(1, 1 << 63, (2, samples), np.uint64) * np.uint64(2) + np.uint64(1)
    shift, band = np.uint64(64 - _POOL_BITS), np.arange(2 * BANDS, dtype=np.uint64)

    def sign(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Bands of each of the texts, given as their shingles with counts."""
        found, counts = (np.concatenate(part) for part in zip(*sets))
        sizes = np.array([len(codes) for codes, _ in sets])
        starts = np.cumsum(sizes) - sizes
        log_weight = np.log(counts * weights[found >> np.uint64(64 - SKETCH_BITS)]).astype(np.float32)
        drawn = np.empty((2 * samples, len(sets)), np.uint64)
        for k in range(samples):
            slot = (found * odd[k]) >> shift
            rk, bk = r[k][slot], beta[k][slot]
            level = np.floor(log_weight / rk + bk)
            value = log_c[k][slot] - rk * (level - bk + 1)
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
            at = least[np.searchsorted(least, starts)]      # the first of equal ones in each text
            drawn[k] = found[at] + (level[at].astype(np.int64) & 0xFFFF).astype(np.uint64) * odd[k]
        copies, held = _each_copy(found, counts), np.add.reduceat(counts, starts)
        for k, factor in enumerate(plain, samples):
            drawn[k] = np.minimum.reduceat(copies * factor, np.cumsum(held) - held)
        rows = mix(drawn.T).reshape(len(sets), 2 * BANDS, ROWS)
        return mix(mix(mix(rows[..., 0] + band) + rows[..., 1]) + rows[..., 2]).view(np.int64)

    with np.errstate(over="ignore"):
        for whole in batches:
            for batch in (whole.slice(start, 500) for start in range(0, len(whole), 500)):
                signed, sets, waiting = [], [], 0
                has_words = np.zeros(len(batch), np.int64)
                for row, text in enumerate(batch["text"].to_pylist()):
                    codes, counts = np.unique(_shingles(text, words), return_counts=True)
                    if len(codes):
                        has_words[row] = 1
                        sets.append((codes, counts))
                        waiting += len(codes)
                    if waiting >= _SIGNED_TOGETHER:
                        signed.append(sign(sets))
                        sets, waiting = [], 0
                if sets:
                    signed.append(sign(sets))
                values = np.concatenate(signed).ravel() if signed else np.empty(0, np.int64)
                ends = np.r_[0, np.cumsum(has_words * 2 * BANDS)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_id"], pa.ListArray.from_arrays(ends, pa.array(values))],
                    ["doc_id", "text_id", "bands"])


def _each_copy(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A code for every copy of a shingle, so the overlap of two sets is that of the counts."""
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(codes, counts) + copy.astype(np.uint64))


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles as 32-bit codes, one for each copy."""
    for batch in batches:
        sets = []
        for text in batch["text"].to_pylist():
            codes, counts = np.unique(_shingles(text, words), return_counts=True)
            sets.append((_each_copy(codes, counts) >> np.uint64(32)).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([batch["text_id"], batch["buckets"], pa.array(sets, pa.binary())],
                                         ["text_id", "buckets", "shingles"])


class _Listed:
    """Shingle sets, listed by shingle, to find those that are like another one."""

    def __init__(self, similarity: float):
        self.similarity, self.having, self.sizes = similarity, {}, array("q")

    def alike(self, own: list[int]) -> np.ndarray:
        """Numbers of the listed sets that ``own`` is like."""
        if not self.sizes:
            return np.empty(0, np.int64)
        posted = b"".join([self.having[shingle] for shingle in own if shingle in self.having])
        common = np.bincount(np.frombuffer(posted, "<u4"), minlength=len(self.sizes))
        return np.flatnonzero(common >= self.similarity * (len(own) + np.array(self.sizes) - common))

    def add(self, own: list[int]) -> None:
        number = len(self.sizes).to_bytes(4, "little")
        for shingle in own:
            self.having.setdefault(shingle, bytearray()).extend(number)
        self.sizes.append(len(own))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for part in (batch.slice(i, 500) for i in range(0, len(batch), 500))
            for row in part.to_pylist())


def _links(batches: Iterator[pa.RecordBatch], similarity: float,
           pieces: bool) -> Iterator[pa.RecordBatch]:
    """Links of each text to every leader of its bucket that it is like.

    With ``pieces``, the leaders of the partition's first and last bucket, which may
    go on in other partitions, also come out, with ``b`` null and their shingles."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("bucket", pa.int64()),
                        ("shingles", pa.binary())])
    first, leaders = True, []

    def cut() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": a, "b": None, "bucket": own, "shingles": x}
                                           for a, x, own in leaders], schema)

    for bucket, members in groupby(_rows(batches), key=lambda row: row["bucket"]):
        if leaders and pieces and first:
            yield cut()
        first &= not leaders
        leaders, listed, found = [], _Listed(similarity), []
        for row in members:
            own = np.frombuffer(row["shingles"], "<u4").tolist()
            alike = listed.alike(own)
            found += [{"a": row["text_id"], "b": leaders[leader][0], "bucket": bucket} for leader in alike]
            if not len(alike):
                listed.add(own)
                leaders.append((row["text_id"], row["shingles"], bucket))
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)
    if leaders and pieces:
        yield cut()


def _joins(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that have texts alike, one for each time that two groups become one.

    Rows come by block, listed texts first.  A text that asks is compared with the
    listed texts before it; each text asks in one block only."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])
    for _, members in groupby(_rows(batches), key=lambda row: (row["bucket"], row["block"])):
        listed, groups, into, found = _Listed(similarity), [], {}, []

        def last(group: bytes) -> bytes:
            while group in into:
                group = into[group]
            return group

        for row in members:
            own = np.frombuffer(row["shingles"], "<u4").tolist()
            for other in listed.alike(own) if row["asks"] else ():
                a, b = last(row["group"]), last(groups[other])
                if a != b:
                    into[max(a, b)] = min(a, b)
                    found.append({"a": a, "b": b})
            if row["listed"]:
                listed.add(own)
                groups.append(row["group"])
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)
