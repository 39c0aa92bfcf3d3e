"""Toxicity scores: held-out accuracy, both ways to look words up, and odd rows."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import toxicity


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad; a third has a few words with a stem of their own and new endings."""
    pick = random.Random(11)
    ends = ["".join(pick.choices("aeioulnrst", k=3)) for _ in range(60)]
    usual = [a + b for a in ("ma", "ter", "lon", "sig", "pra") for b in ends]
    rows = []
    for i in range(600):
        words = pick.choices(usual, k=pick.randint(5, 200))
        if i % 3 == 0:
            for _ in range(1 + len(words) // 30):
                words[pick.randrange(len(words))] = "Grobix" + pick.choice(ends)
        rows.append((i, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, "word " * 50_000), (903, "g" * 100_000), (903, "!!")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "kept") for row in texts], "doc_id long, text string, score string").repartition(4).cache()


def test_toxic_texts_are_found_by_unseen_expressions(docs):
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = toxicity.score(docs, docs, labels.where("doc_id % 5 > 0"))
    scores = {r.doc_id: r.score for r in found.collect()}
    held = [i for i in range(600) if i % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.97
    assert found.count() == docs.count() and all(0 <= x <= 1 for x in scores.values()) and scores[900] == scores[901] < 0.5


def test_without_labels_all_scores_are_equal(docs):
    nothing = docs.selectExpr("doc_id", "null as toxic")
    assert toxicity.score(docs, docs, nothing).select("score").distinct().count() == 1
    assert toxicity.score(docs.where("false"), docs.where("false"), nothing.where("false")).count() == 0


def test_a_joined_model_gives_the_same_evidence(docs):
    model = toxicity.fit(docs.where("doc_id < 600").withColumn("__label", (F.col("doc_id") % 3 == 0).cast("int")))
    plain = docs.drop("score")
    sent, joined = ({(r.doc_id, r.text): r["__evidence"] for r in toxicity.with_evidence(plain, model, limit).collect()} for limit in (1 << 30, 0))
    assert sent.keys() == joined.keys() and all(abs(sent[k] - joined[k]) < 1e-6 for k in sent)


def test_no_context_gives_its_characters_more_than_all(spark):
    words = spark.createDataFrame([("abab abba", 0), ("abcd bb", 1)], "text string, __label int")
    pieces = toxicity._piece_counts(words)
    shared = toxicity._shared_chances(pieces.select("piece"), (4, 2)).withColumn("context", toxicity._context())
    totals = shared.groupBy("context").agg(F.sum("chance").alias("all")).collect()
    assert totals and all(0 < r["all"] <= 1 + 1e-9 for r in totals)


def test_codes_are_those_of_spark(spark):
    pieces = ["", "a", "<größe", "x" * 50]
    codes = [r[0] for r in spark.createDataFrame([(x,) for x in pieces], "x string").select(F.xxhash64("x")).collect()]
    assert toxicity._key(pieces).tolist() == codes


@pytest.mark.parametrize("work", [toxicity._counted, lambda batches: toxicity._scored(batches, np.arange(9), np.ones(9))])
def test_a_batch_of_many_words_takes_little_memory(work):
    texts = [" ".join(f"{i * 100 + j:x}" for j in range(100)) for i in range(1500)]     # made-up words
    batch = pa.record_batch({"text": texts, "__label": [i % 2 for i in range(len(texts))]})
    tracemalloc.start()
    rows = sum(map(len, work(iter([batch]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= len(texts) and peak < 75e6
