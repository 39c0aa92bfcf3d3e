"""Exact top-k search by inner product over quantised vectors.

The index lists, for each dimension, the vectors with a given impact (absolute
quantised value) there.  Impacts fall into tiers, each half as high as the one
before.  A search adds up the contributions of one tier after the other, the
highest impacts first.  What the tiers still to come can add to a score is at
most the product of the two vectors' lengths there.  Once that bound leaves only
a few vectors that could be among the best k, those are scored in full; if it
never does, all tiers are added and the scores are exact anyway.

Queries and vectors meet in cells: a block of queries with a block of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
#: Few enough candidates per query to score each in full.
_RESCORE_SHARE = 0.02


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries`` (both: ``vec_id``, ``embedding``).

    Components x count as floor(scale * x); the score is their inner product.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  A query does not find its own id.  Vectors that are null or hold
    null or non-finite components take no part, nor do null ids; of rows with one id
    the smallest vector counts; vectors of different lengths do not match."""
    vectors, queries = _usable(vectors), _usable(queries)
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    numbered = "explode(sequence(0L, {}L - 1))"
    cell = ["size", "block", "query_block"]
    left = vectors.withColumns({
        "size": F.size("embedding"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)),
        "query_block": F.expr(numbered.format(query_blocks))})
    right = queries.withColumns({
        "size": F.size("embedding"), "query_block": F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)),
        "block": F.expr(numbered.format(blocks))})
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        lambda own, asked: _search(own, asked, k, scale), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _quantised(table: pa.Table, scale: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.astype(np.float64)).reshape(len(table), -1)


def _tiers(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings by falling impact, and each vector's length in the later tiers."""
    impact, tiers = np.abs(values), []
    high = impact.max(initial=0)
    upper = np.inf
    for lower in (high / 2, high / 4, high / 8, high / 16, -1):
        tiers.append((np.where((impact > lower) & (impact <= upper), values, 0),
                      np.sqrt(np.where(impact <= lower, values, 0) ** 2 @ np.ones(values.shape[1]))))
        upper = lower
    return tiers


def _search(own: pa.Table, asked: pa.Table, k: int, scale: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(own) or not len(asked):
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    ids, query_ids = own["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    values, queries = _quantised(own, scale), _quantised(asked, scale)
    lengths = np.sqrt(queries ** 2 @ np.ones(queries.shape[1]))
    scores = np.zeros((len(queries), len(values)))
    scores[query_ids[:, None] == ids] = -np.inf
    possible = np.isfinite(scores)
    kth = max(0, len(ids) - k - 1)
    for postings, later in _tiers(values):
        scores += queries @ postings.T
        bound = lengths[:, None] * later * (1 + 1e-9)
        floor = np.partition(scores - bound, kth, axis=1)[:, kth]
        possible = (scores + bound >= floor[:, None]) & np.isfinite(scores)
        if possible.mean() <= _RESCORE_SHARE:
            break
    out = []
    for row, query in enumerate(queries.astype(np.int64)):
        members = np.flatnonzero(possible[row])
        exact = values[members].astype(np.int64) @ query
        best = np.lexsort((ids[members], -exact))[:k]
        out.append((np.full(len(best), query_ids[row]), ids[members[best]], exact[best]))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*out)], names=names)
