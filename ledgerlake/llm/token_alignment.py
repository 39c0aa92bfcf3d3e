"""Align the tokens of two tokenizers by the bytes that they stand for.

Both tokenizers split a text's bytes.  Where tokens of both end at one byte, the text is
cut into groups; tokens whose bytes overlap are linked.  Most groups hold one token of
each side with the same bytes, so an array over the first vocabulary names the partner
of each id beforehand, and such links are counted in a vector of that length.  Only the
other pairs are shuffled to be counted.

Special tokens' strings inside a text are plain text.  Null and empty texts, and texts
that a tokenizer does not give back byte for byte, have no tokens.  Every row is a
document of its own, repeated rows too.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from ledgerlake.llm.common import BROADCAST_BYTES, read, written
from ledgerlake.llm.tokens import tokenizer_path

#: Characters of text that are encoded together.
BATCH_CHARS = 4_000_000
#: Different pairs that a task counts before it hands them on.
MAX_PAIRS = 2_000_000

#: How byte-level vocabularies split a text into words before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others,
    in order, as the characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair:
    """Both tokenizers, the bytes of their ids, and each first id's partner."""

    def __init__(self, first: str, second: str):
        self._second = SentencePieceProcessor(model_file=second)
        tokenizer, byte = Tokenizer.from_file(first), _byte_of_character()
        special = {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
        ids = {bytes(map(byte.get, name)): i for name, i in tokenizer.get_vocab().items() if i not in special}
        size = len(ids) + len(special)
        data = {i: piece for piece, i in ids.items()} | special
        self.first_bytes = [data[i] for i in range(size)]
        # Such a vocabulary numbers its pieces in the order in which they merge.
        self._first = Encoding("first", pat_str=_WORDS, mergeable_ranks=ids, special_tokens={})
        self.second_bytes = [self._piece_bytes(i) for i in range(self._second.get_piece_size())]
        whole = {x: i for i, x in enumerate(self.second_bytes) if not self._second.is_byte(i)}
        single = {x: i for i, x in enumerate(self.second_bytes) if self._second.is_byte(i)}
        self.partner = np.array([whole.get(x, single.get(x, -1)) for x in self.first_bytes], np.int64)
        self._sizes = [np.array(list(map(len, x)), np.int64) for x in (self.first_bytes, self.second_bytes)]
        # Each id's text in a digest, by what follows: its own side, or the next part.
        self._written = [f"{i}{after}".encode() for after in ",|" for i in range(size)]
        self._offset = len(self._written)
        self._written += [f"{i}{after}".encode() for after in ",;" for i in range(len(self.second_bytes))]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both sides for ``" " + text``, or None if the pieces have other bytes."""
        for text, second in zip(texts, self._second.encode(texts, num_threads=1)):
            spaced = " " + text
            # Byte-level tokens always give the text back; pieces may not.
            same = text and b"".join(map(self.second_bytes.__getitem__, second)) == spaced.encode()
            yield (self._first.encode_to_numpy(spaced).astype(np.int64), np.array(second, np.int64)) if same else None

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, str]:
        """First and second id of every link, the number of groups, and the groups' digest."""
        ends = [size[ids].cumsum() for ids, size in zip((a, b), self._sizes)]
        both = np.sort(np.concatenate(ends), kind="stable")
        shared = both[1:] == both[:-1]
        cuts = both[1:][shared]
        # Between two neighbouring ends lie bytes of one token of each side: one link.
        borders = both[np.r_[~shared, True]]
        links = [ids[np.searchsorted(end, borders)] for ids, end in zip((a, b), ends)]
        group = [np.searchsorted(cuts, end) for end in ends]
        last = [cuts[at] == end for at, end in zip(group, ends)]
        # A group's second ids follow all its first ids.
        before = np.searchsorted(group[1], group[0]), np.searchsorted(group[0], group[1], "right")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before[0]] = a + len(self.first_bytes) * last[0]
        order[np.arange(len(b)) + before[1]] = self._offset + b + len(self.second_bytes) * last[1]
        joined = b"".join(map(self._written.__getitem__, order.tolist()))[:-1]
        return *links, len(cuts), hashlib.sha256(joined).hexdigest()


@functools.lru_cache(maxsize=1)
def tokenizer_pair(first: str, second: str) -> Pair:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs the tasks side by side
    return Pair(first, second)


#: What is known of each document, with its types in Arrow and in Spark.
_SIZES = {"n_a": (pa.int64(), "long"), "n_b": (pa.int64(), "long"), "n_groups": (pa.int64(), "long"),
          "n_links": (pa.int64(), "long"), "groups_sha256": (pa.string(), "string")}
_LINKS = {"partnered": (pa.list_(pa.int32()), "array<int>"), "partnered_links": (pa.list_(pa.int64()), "array<long>"),
          "pairs": (pa.list_(pa.int64()), "array<long>"), "pair_links": (pa.list_(pa.int64()), "array<long>")}


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document: sizes, the groups' digest, and its different linked ids.

    ``partnered`` holds first ids linked to their partner, ``pairs`` the other pairs as
    first * 2**32 + second; the columns beside them say how many links each has.
    ``row`` tells the documents apart once the result is written."""
    facts = _SIZES | _LINKS
    schema = ", ".join([f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}",
                        *(f"{name} {kind}" for name, (_, kind) in facts.items())])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = tokenizer_pair(first, second), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            parts = np.cumsum(list(map(len, texts))) // BATCH_CHARS
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
            for start, end in zip(edges, edges[1:]):
                columns = zip(*(_facts(pair, ids) for ids in pair.encode(texts[start:end])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row + start, row + end), pa.int64()), batch["doc_id"].slice(start, end - start),
                     *(pa.array(list(x), kind) for x, (kind, _) in zip(columns, facts.values()))],
                    ["row", "doc_id", *facts])
            row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def _facts(pair: Pair, ids: tuple[np.ndarray, np.ndarray] | None) -> tuple:
    if ids is None:
        return 0, 0, 0, 0, "", [], [], [], []
    a, b, groups, digest = pair.align(*ids)
    partnered = pair.partner[a] == b
    return (len(ids[0]), len(ids[1]), groups, len(a), digest, *np.unique(a[partnered], return_counts=True),
            *np.unique((a[~partnered] << 32) + b[~partnered], return_counts=True))


def count_pairs(aligned: DataFrame, vocabulary: int) -> tuple[np.ndarray, DataFrame]:
    """In how many documents each linked pair is: a vector over the first vocabulary for
    partners, and a table (``pair``, ``docs``) for the others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partners, others, held = np.zeros(vocabulary, np.int64), [], 0

        def rows(pairs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], ["pair", "docs"])

        for batch in batches:
            partners += np.bincount(batch["partnered"].flatten().to_numpy(), minlength=vocabulary)
            others.append(batch["pairs"].flatten().to_numpy())
            held += len(others[-1])
            if held > MAX_PAIRS:
                yield rows(*np.unique(np.concatenate(others), return_counts=True))
                others, held = [], 0
        if others:
            yield rows(*np.unique(np.concatenate(others), return_counts=True))
        seen = np.flatnonzero(partners)
        yield rows(-1 - seen, partners[seen])       # negative: the first id of a partnered pair

    counts = written(aligned.select("partnered", "pairs").mapInArrow(counted, "pair long, docs long")
                     .groupBy("pair").agg(F.sum("docs").alias("docs")), "pair_counts")
    vector = np.zeros(vocabulary, np.int64)
    known = counts.where("pair < 0").toArrow()      # at most one row per first id
    vector[-1 - known["pair"].to_numpy()] = known["docs"].to_numpy()
    return vector, counts.where("pair >= 0")


def with_link_counts(aligned: DataFrame, partners: np.ndarray, pairs: DataFrame,
                     broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Sizes and digest of each document with ``n_best``, its links whose pair is in the most
    documents of all pairs of the first id, and ``count_sum``, those numbers over all its links."""
    first = F.shiftright("pair", 32).cast("int")
    top = pairs.groupBy(first.alias("a")).agg(F.max("docs").alias("docs")).toArrow()    # at most one row per first id
    most = partners.copy()
    most[top["a"].to_numpy()] = np.maximum(most[top["a"].to_numpy()], top["docs"].to_numpy())
    spark = aligned.sparkSession
    shared = spark.sparkContext.broadcast((partners, most))
    kept = ["row", "doc_id", *_SIZES]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            ids, links = (batch[name].flatten().to_numpy() for name in ("partnered", "partnered_links"))
            ends = np.r_[0, np.cumsum(pc.list_value_length(batch["partnered"]).to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (links * (counts[ids] == best[ids]), links * counts[ids])]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, sums)],
                                             [*kept, "best", "total"])

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("total")).schema
    levels = spark.createDataFrame(pa.table({"a": np.arange(len(most), dtype=np.int32), "most": most}))
    known = pairs.join(F.broadcast(levels), first == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("is_best"))
    if pairs.count() * 24 <= broadcast_bytes:
        known = F.broadcast(known)
    others = (aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("x"))
              .select("row", F.col("x.pairs").alias("pair"), F.col("x.pair_links").alias("links")).join(known, "pair")
              .groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("other_best"),
                                  F.sum(F.col("links") * F.col("docs")).alias("other_total")))
    added = [(F.col(name) + F.coalesce(f"other_{name}", F.lit(0))).alias(out) for name, out in (("best", "n_best"), ("total", "count_sum"))]
    return aligned.select(*kept, "partnered", "partnered_links").mapInArrow(summed, schema).join(others, "row", "left").select(
        "doc_id", *_SIZES, *added)


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Aligned tokens of all documents, with how common their links are."""
    aligned = written(align_documents(docs, first, second), "aligned_tokens")
    return with_link_counts(aligned, *count_pairs(aligned, len(tokenizer_pair(first, second).partner)))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level vocabulary and a word-piece vocabulary split every document."""
    return align(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
