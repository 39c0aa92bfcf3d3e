"""Every stage of the corpus pipeline on made-up documents with clashing columns."""

import random
import tempfile

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def feed(spark):
    """A folder with labels and benchmark items, and documents with what each stage drops."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(3, 8))) for _ in range(500)]
    salad = lambda n: " ".join(pick.choices(words, k=n)) + "."
    texts = {i: f"{salad(60)}\n{salad(40)}" for i in range(200)}
    texts |= {i: "BUY!! $$$ NOW!! ### " * pick.randint(3, 30) for i in range(200, 260)}
    texts |= {i: f"{salad(50)}\nall rights reserved by all" for i in range(300, 315)}
    item = salad(30)
    texts |= {400: texts[0], 401: texts[1] + " more", 402: f"{salad(40)} {item} {salad(9)}", 403: None, 404: ""}
    folder = tempfile.mkdtemp(prefix="corpus-")
    labels = [(i, int(i < 200), 0) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, x, "s", "n", "d") for i, x in texts.items()],
                                 "doc_id long, text string, score string, n_lines string, n_dropped string")
    return folder, docs, texts


def test_each_stage_drops_its_own_kind(spark, feed):
    folder, docs, texts = feed
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("quality", "line_dedup", "near_dedup", "decontamination"):
        made = stages[name](spark, docs, folder)
        assert made.columns == docs.columns
        rows = made.collect()
        assert {(r.score, r.n_lines, r.n_dropped) for r in rows} == {("s", "n", "d")}
        kept[name] = {r.doc_id: r.text for r in rows}
    clean = set(range(200))
    assert kept["quality"].keys() & set(range(260)) == clean
    assert sum("all rights" in (x or "") for x in kept["line_dedup"].values()) == 1 and kept["line_dedup"].keys() >= clean
    assert texts.keys() - kept["near_dedup"].keys() >= {400, 401} and kept["near_dedup"].keys() >= clean
    assert texts.keys() - kept["decontamination"].keys() == {402}


def test_a_size_column_follows_the_text(spark, feed):
    folder, docs, _ = feed
    made = corpus_pipeline.drop_boilerplate_lines(spark, docs.selectExpr("*", "cast(-1 as bigint) as n_chars"), folder)
    assert made.where("text is not null and n_chars != length(text)").count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, feed):
    folder, docs, _ = feed
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed >= set(range(200)) and not packed & {400, 401, 402, *range(200, 260)}
