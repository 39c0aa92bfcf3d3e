"""Score texts for toxicity with two language models of one shape.

One model learns how toxic texts spell their words, the other how ordinary ones do.
Both predict each character of a word from up to five before it, with Kneser-Ney
smoothing: a fixed discount comes off every count and goes to a shorter context.  The
shorter contexts are shared: they hold, for both classes together, how many different
longer ones they ended.  So an expression that is rare in a class leans on what all
texts have, and one that both classes lack says nothing about either.

A toxic text is mostly ordinary words, so its model mixes a small share of the toxic
words into the ordinary ones.  A text's figure is the mean logarithm of how much likelier
each word is that way, which long and short texts have alike.  A few set-aside labels turn
that figure into a score from 0 to 1.

Null and empty texts have no words and get the score of a text without evidence.
Without labels of both classes, every text does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import BROADCAST_BYTES, join_by_document, read, text_key, written
from ledgerlake.llm.quality import held_out

#: Characters in the longest context and its character, then in the shared shorter ones.
ORDERS = (6, 4, 2)
DISCOUNT = 0.75
#: Chance of a character that no text has.
UNSEEN = 0.001
#: Share of toxic words in a toxic text.
TOXIC_SHARE = 0.01
#: The figure at which a text is as likely toxic as not, before any label is seen.
USUAL_BORDER = 0.02
#: Words that a worker holds at a time, and pieces that it counts before it hands them on.
MAX_HELD = 250_000
#: Bytes of text whose words a worker lists at a time; a longer text is listed alone.
LISTED_BYTES = 1 << 18
#: Bytes a row of the model takes in a worker.
ROW_BYTES = 12

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``LISTED_BYTES``: words take many times the room of their text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // LISTED_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def _pieces(word: str) -> list[str]:
    """Each character of a word, and its end, behind the context that predicts it."""
    marked, size = f"<{word}>", ORDERS[0]
    return [marked[max(0, i - size):i] for i in range(2, len(marked) + 1)]


def _key(pieces: list[str]) -> np.ndarray:
    """The codes that Spark's ``xxhash64`` gives."""
    return np.fromiter((xxhash.xxh64_intdigest(x.encode(), 42) for x in pieces), np.uint64, len(pieces)).view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, found = (Counter(), Counter()), (Counter(), Counter())

    def pieces() -> pa.RecordBatch:
        names = list(found[0].keys() | found[1].keys())
        rows = pa.RecordBatch.from_pydict({"piece": pa.array(names, pa.string()), **{
            name: pa.array([of[x] for x in names], pa.int64()) for name, of in zip(("ordinary", "toxic"), found)}})
        for counts in found:
            counts.clear()
        return rows

    def cut() -> Iterator[pa.RecordBatch]:
        for own, into in zip(words, found):
            for word, n in own.items():
                for piece in _pieces(word):
                    into[piece] += n
                if len(into) > MAX_HELD:
                    yield pieces()
            own.clear()

    for batch in _in_parts(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["__label"].to_pylist()):
            words[label].update(words_of(text))
        if sum(map(len, words)) > MAX_HELD:
            yield from cut()
    yield from cut()
    yield pieces()


def _piece_counts(labelled: DataFrame) -> DataFrame:
    """How often both classes have each piece; ``labelled`` holds ``text`` and ``__label``."""
    found = labelled.select("text", "__label").mapInArrow(_counted, "piece string, ordinary long, toxic long")
    return found.groupBy("piece").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _context() -> Column:
    return F.expr("left(piece, length(piece) - 1)")


def _shared_chances(pieces: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Chance of a piece's last character after the others, from the number of different
    longer pieces that end with it; ``pieces`` holds each longer one once."""
    counts = pieces.groupBy(F.right("piece", F.lit(orders[0])).alias("piece")).agg(F.count("*").alias("n"))
    together = Window.partitionBy(_context())
    counts = counts.withColumn("all", F.sum("n").over(together)).withColumn("kinds", F.count("*").over(together))
    if orders[1:]:
        shorter = _shared_chances(counts.select("piece"), orders[1:])
        counts = counts.withColumn("end", F.right("piece", F.lit(orders[1]))).join(
            shorter.select(F.col("piece").alias("end"), F.col("chance").alias("backoff")), "end")
    else:
        counts = counts.withColumn("backoff", F.lit(UNSEEN))
    return counts.select("piece", (
        (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("backoff"))
        / F.col("all")).alias("chance"))


def fit(labelled: DataFrame) -> DataFrame:
    """The two models as one table: ``key`` of a piece and ``ratio``, the logarithm of how much
    likelier toxic texts have its last character there.  A context followed by a zero
    character stands for all characters that neither class has after it."""
    counts = written(_piece_counts(labelled), "toxicity_counts")
    shared = _shared_chances(counts.select("piece"), ORDERS[1:]).select(
        F.col("piece").alias("end"), F.col("chance").alias("backoff"))
    together = Window.partitionBy(_context())
    known = counts.withColumn("end", F.right("piece", F.lit(ORDERS[1]))).join(shared, "end")
    for name in ("ordinary", "toxic"):
        known = (known.withColumn(f"{name}_all", F.sum(name).over(together))
                 .withColumn(f"{name}_kinds", F.count_if(F.col(name) > 0).over(together)))

    def chance(name: str, seen: Column, backoff: Column) -> Column:
        own = (seen + DISCOUNT * F.col(f"{name}_kinds") * backoff) / F.col(f"{name}_all")
        return F.when(F.col(f"{name}_all") > 0, own).otherwise(backoff)

    def ratio(seen, backoff: Column) -> Column:
        return F.log(chance("toxic", seen("toxic"), backoff) / chance("ordinary", seen("ordinary"), backoff))

    pieces = known.select(F.xxhash64("piece").alias("key"), ratio(
        lambda name: F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)), F.col("backoff")).alias("ratio"))
    totals = [f"{name}_{what}" for name in ("ordinary", "toxic") for what in ("all", "kinds")]
    contexts = known.select(_context().alias("context"), *totals).distinct().select(
        F.xxhash64(F.concat("context", F.lit("\0"))).alias("key"),
        ratio(lambda name: F.lit(0.0), F.lit(1.0)).alias("ratio"))
    return written(pieces.unionByName(contexts).groupBy("key").agg(F.avg("ratio").cast("float").alias("ratio")),
                   "toxicity_model")


def _evidence(ratios: np.ndarray) -> np.ndarray:
    """How much likelier a word is in a toxic text, of which only a share is toxic wording."""
    return np.logaddexp(np.log1p(-TOXIC_SHARE), np.log(TOXIC_SHARE) + ratios)


class _Words:
    """Evidence of words, worked out once for each word that a worker meets."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        self._keys, self._ratios, self._known = keys, ratios, {}

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        keys = _key(pieces)
        at = np.searchsorted(self._keys, keys).clip(max=max(0, len(self._keys) - 1))
        return (self._keys[at] == keys, self._ratios[at]) if len(self._keys) else (np.zeros(len(keys), bool),) * 2

    def sums(self, texts: list[list[str]]) -> list[float]:
        new = list(set(chain.from_iterable(texts)).difference(self._known))
        if new:
            if len(self._known) + len(new) > MAX_HELD:
                self._known.clear()
                new = list(set(chain.from_iterable(texts)))
            pieces = [_pieces(word) for word in new]
            flat = list(chain.from_iterable(pieces))
            found, ratios = self._look_up(flat)
            ratios = np.where(found, ratios, 0.0)
            lacking = np.flatnonzero(~found)
            seen, backoff = self._look_up([flat[i][:-1] + "\0" for i in lacking])
            ratios[lacking] = np.where(seen, backoff, 0.0)
            starts = np.cumsum([0, *map(len, pieces[:-1])])
            self._known.update(zip(new, _evidence(np.add.reduceat(ratios, starts)).tolist()))
        return [sum(map(self._known.__getitem__, words)) / (len(words) + 1) for words in texts]


def _scored(batches: Iterator[pa.RecordBatch], keys: np.ndarray, ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    known = _Words(keys, ratios)
    for batch in _in_parts(batches):
        sums = known.sums([words_of(text) for text in batch["text"].to_pylist()])
        yield batch.append_column("__evidence", pa.array(sums, pa.float64()))


def with_evidence(docs: DataFrame, model: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with ``__evidence``, the mean over a text's words.

    Every worker gets the model if it takes no more than ``broadcast_bytes``; a larger one
    is joined to the different words of all texts, with the same result."""
    if model.count() * ROW_BYTES > broadcast_bytes:
        return _joined_evidence(docs, model)
    table = model.orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy().astype(np.int64), table["ratio"].to_numpy().astype(np.float32)))
    schema = T.StructType([*docs.schema, T.StructField("__evidence", T.DoubleType())])

    return docs.mapInArrow(lambda batches: _scored(batches, *shared.value), schema)


def _joined_evidence(docs: DataFrame, model: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "__key", "text"))):
                words = Counter(words_of(text))
                n = len(words)
                yield pa.RecordBatch.from_pydict({
                    "__id": pa.array([doc] * n, batch["doc_id"].type), "__key": pa.array([key] * n, pa.int64()),
                    "word": pa.array(list(words), pa.string()), "n": pa.array(list(words.values()), pa.int64())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, word in zip(batch["code"].to_pylist(), batch["word"].to_pylist()):
                pieces = _pieces(word)
                yield pa.RecordBatch.from_pydict({"code": np.full(len(pieces), code), "key": _key(pieces),
                                                  "context": _key([x[:-1] + "\0" for x in pieces])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    once = docs.select("doc_id", text_key().alias("__key"), "text").dropDuplicates(["doc_id", "__key"])
    pairs = written(once.mapInArrow(listed, f"__id {id_type}, __key long, word string, n long"), "toxicity_words")
    pairs = pairs.withColumn("code", F.xxhash64("word"))     # a long word has as many pieces as characters
    pieces = pairs.select("code", "word").distinct().mapInArrow(cut, "code long, key long, context long")
    backoff = model.select(F.col("key").alias("context"), F.col("ratio").alias("backoff"))
    ratio = F.coalesce("ratio", "backoff", F.lit(0.0)).cast("double")
    words = pieces.join(model, "key", "left").join(backoff, "context", "left").groupBy("code").agg(F.sum(ratio).alias("ratio"))
    evidence = F.log(F.lit(1 - TOXIC_SHARE) + TOXIC_SHARE * F.exp("ratio"))
    facts = pairs.drop("word").join(words, "code").groupBy("__id", "__key").agg(
        (F.sum(F.col("n") * evidence) / (F.sum("n") + 1)).alias("__evidence"))
    return join_by_document(docs, facts).fillna(0.0, ["__evidence"])


def _strength() -> Column:
    """Evidence on a scale where equal steps are equal ratios; 0 at the usual border."""
    return F.log((F.greatest("__evidence", F.lit(0.0)) + USUAL_BORDER / 4) / (USUAL_BORDER * 1.25))


def border(strength: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a text's strength to its score.

    Few labels hardly move it from its usual place."""
    x = np.c_[strength, np.ones(len(strength))]
    usual = np.array([2.0, 0.0])
    weights = usual.copy()
    for _ in range(50):
        chances = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        down = x.T @ (labels - chances) - (weights - usual)
        curve = (x * (chances * (1 - chances))[:, None]).T @ x + np.eye(2)
        weights = weights + np.linalg.solve(curve, down).clip(-1, 1)
    return max(float(weights[0]), 0.1), float(weights[1])


def score(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, column: str = "toxic",
          max_border_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for toxic texts.

    The language models count the words of all documents in ``labels`` (``doc_id`` and 0 or 1)
    but a fixed fifth.  That fifth, at most ``max_border_rows`` of it, places the curve."""
    labels = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
              .groupBy("doc_id").agg(F.max(column).cast("int").alias("__label")))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    texts = labelled_docs.select("doc_id", "text")
    learned = labels.where(~aside)
    if labels.count() * 16 <= BROADCAST_BYTES:
        learned = F.broadcast(learned)
    model = fit(texts.join(learned, "doc_id"))
    placing = labels.where(aside).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_border_rows)
    seen = with_evidence(texts.join(F.broadcast(placing), "doc_id"), model).select(
        _strength().alias("strength"), "__label").toPandas()
    slope, offset = border(seen["strength"].to_numpy(float), seen["__label"].to_numpy(float))
    found = with_evidence(docs.drop("score"), model)
    return found.withColumn("score", 1 / (1 + F.exp(-(slope * _strength() + offset)))).drop("__evidence")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(~held_out())
    return score(docs, docs, labels).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
