"""Score text quality with an additive model of pairwise interactions.

A text is described by a few shares and ratios (letters, symbols, repeats,
lengths).  Each feature is cut into bins and has a table with one number per
bin; some pairs of features have a table over both.  A score is the logistic
function of the sum of the looked-up numbers, so scoring is a few vectorised
additions and every feature's effect can be read from its table.

Training visits the features in turn, again and again: each visit fits a tree
of at most two levels to the current errors over that feature's bins and adds
a fraction of it to the table.  The pairs are boosted after the single features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import read

FEATURES = ["log_length", "upper_share", "digit_share", "symbol_share", "punctuation_share",
            "bar_share", "word_length", "repeat_share", "distinct_share", "line_words", "repeated_lines"]

#: Byte classes: 0 other, 1 A-Z, 2 a-z and non-ASCII, 3 digits, 4 usual punctuation, 5 bar, 6 other symbols.
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = 6
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = 1, 2, 2, 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_CLASS[ord("|")] = 5


def describe(text: str) -> list[float]:
    """The features of a text; an empty one has zeros."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    _, upper, lower, digits, points, bars, symbols = np.bincount(
        _CLASS[np.frombuffer(data, np.uint8)], minlength=7).tolist()
    letters, visible, n = upper + lower, len(data), len(words)
    lines = text.split("\n")
    return [np.log(visible), upper / max(1, letters), digits / visible, symbols / visible, points / n,
            bars / n, letters / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            sum(len(set(words[i:i + 1000])) for i in range(0, n, 1000)) / n,    # comparable at any length
            n / len(lines), 1 - len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature, and tables for pairs."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x, "right") for edges, x in zip(self.edges, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + sum(table[x] for table, x in zip(self.tables, bins))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
        max_bins: int = 24, n_pairs: int = 8, ridge: float = 5.0) -> AdditiveModel:
    """Boost tables for single features, then for the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.empty(0)
             for x in features.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def errors(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, at in zip(model.tables, bins):
            step = rate * _tree(*errors(at, len(table)), ridge, levels=2)
            table += step
            total += step[at]

    places, gains = {}, {}
    for a, b in combinations(range(len(edges)), 2):
        shape = len(model.tables[a]), len(model.tables[b])
        places[a, b] = at = bins[a] * shape[1] + bins[b]
        gains[a, b] = _quarters(*(x.reshape(shape) for x in errors(at, shape[0] * shape[1])), ridge)[0]
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * _quarters(*(x.reshape(table.shape) for x in errors(places[pair], table.size)), ridge)[1]
            table += step
            total += step.ravel()[places[pair]]
    return model


def _tree(error: np.ndarray, weight: np.ndarray, ridge: float, levels: int) -> np.ndarray:
    """A tree over ordered bins: the value of its leaf for each bin."""
    if levels and len(error) > 1:
        e, w = np.cumsum(error), np.cumsum(weight) + ridge
        gain = e[:-1] ** 2 / w[:-1] + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + 2 * ridge)
        cut = int(gain.argmax()) + 1
        return np.r_[_tree(error[:cut], weight[:cut], ridge, levels - 1),
                     _tree(error[cut:], weight[cut:], ridge, levels - 1)]
    return np.full(len(error), error.sum() / (weight.sum() + ridge))


def _quarters(error: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """One cut on each axis: the gain, and the value of its quarter for each cell."""
    if min(error.shape) < 2:
        return 0.0, np.zeros(error.shape)
    e, w = (x.cumsum(0).cumsum(1) for x in (error, weight))

    def parts(x: np.ndarray) -> list[np.ndarray]:
        inner, right, below = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        return [inner, right - inner, below - inner, x[-1, -1] - right - below + inner]

    values = [a / (b + ridge) for a, b in zip(parts(e), parts(w))]
    gain = sum(a * value for a, value in zip(parts(e), values))
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    table = np.empty(error.shape)
    table[:row + 1, :column + 1], table[:row + 1, column + 1:] = values[0][row, column], values[1][row, column]
    table[row + 1:, :column + 1], table[row + 1:, column + 1:] = values[2][row, column], values[3][row, column]
    return float(gain[row, column]), table


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, column: str = "quality") -> AdditiveModel:
    """Fit on ``labels`` (``doc_id`` and 0 or 1) and the texts of those documents.

    At most ``max_rows`` labels are used, a fixed pseudo-random choice; only their
    features and labels reach the driver.  Without labels every score is 0.5."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
              .groupBy("doc_id").agg(F.max(column).alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = _described(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select(
        "__features", "__label").toPandas()
    features = np.array(rows["__features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)                  # the same sums whatever order rows arrive in
    return fit(features[order], rows["__label"].to_numpy(float)[order])


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for better texts.  Null text is empty."""
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([describe(text or "") for text in batch["text"].to_pylist()], float)
            yield batch.append_column("score", pa.array(model.score(features.reshape(-1, len(FEATURES)))))

    return docs.mapInArrow(scored, schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> AdditiveModel:
    docs = read(spark, tables_dir, "documents") if docs is None else docs
    return train(docs, read(spark, tables_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return score(docs, quality_model(spark, tables_dir)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def _described(docs: DataFrame) -> DataFrame:
    kept = docs.drop("text").schema
    names = kept.names
    schema = T.StructType([*kept, T.StructField("__features", T.ArrayType(T.DoubleType()))])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [list(map(float, describe(text or ""))) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names),
                                              pa.array(features, pa.list_(pa.float64()))],
                                             [*names, "__features"])

    return docs.mapInArrow(described, schema)
