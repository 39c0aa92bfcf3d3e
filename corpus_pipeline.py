"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with the columns it got; the last one returns packed pieces.  Results are
written between stages, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, line_dedup, near_dedup, packing, quality
from ledgerlake.llm.common import read, written
from ledgerlake.llm.tokens import tokenizer_path

MIN_QUALITY = 0.3


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with columns renamed that a stage would overwrite."""
    return docs.withColumnsRenamed({name: f"__{name}" for name in names if name in docs.columns})


def _restored(kept: DataFrame, docs: DataFrame, *names: str) -> DataFrame:
    """``kept`` with the columns that ``docs`` has."""
    return kept.drop(*names).withColumnsRenamed({f"__{name}": name for name in names}).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    model = quality.quality_model(spark, tables_dir, docs)
    scored = quality.score(_set_aside(docs, "score"), model)
    return _restored(scored.where(F.col("score") >= MIN_QUALITY), docs, "score")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A line found in ten or more documents stays only in its first place.

    Documents that lose every word this way go."""
    made = "n_lines", "n_dropped"
    kept = line_dedup.drop_repeated_lines(_set_aside(docs, *made), min_docs=10, keep_first=True)
    kept = _restored(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs, *made)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_dedup.keep_one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
