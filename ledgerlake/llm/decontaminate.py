"""Find passages of benchmark items in training documents.

A phrase is searched through a positional inverted index: for each term, the
documents and positions that have it.  The rarest term of a phrase is looked up
first, and its positions, moved back by the term's place in the phrase, are the
only places where the phrase can start.  A posting keeps the words around it, so
the other terms' lists are intersected right there.  Only terms that are some
phrase's rarest are posted; their counts cover the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import join_by_document, read, sized_for_join, text_key, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are made of letters and digits and of anything outside ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """Words of a text as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SEPARATOR}+"), "")


def term_of(word: Column) -> Column:
    """A word with A-Z lower-cased; other letters keep their case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, _UPPER, _LOWER))


def only_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``word`` is one of ``terms``, which are matched by 64-bit codes:
    that is much faster than comparing strings, and phrases are compared in full later."""
    coded = sized_for_join(terms.select("term", F.xxhash64("term").alias("code")), "term")
    return df.withColumn("code", F.xxhash64(term_of(F.col("word")))).join(coded, "code").drop("code", "word")


def phrases_of(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``phrase``: every ``size`` consecutive words of an item's text, or
    all of them if they are fewer.  Items without words have no phrase."""
    words = items.select("item_id", F.transform(words_of(F.col("text")), term_of).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, size))).alias("phrase")).distinct()


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Where each of ``terms`` (column ``term``) occurs: ``__id``, ``__key`` (tells apart
    texts under one id), ``term``, ``position`` from 0, and ``around``, the words from
    ``reach`` before the position (or the first word) to ``reach`` after it.

    Every document also has one posting of the empty term, at its number of words."""
    terms = terms.unionByName(terms.sparkSession.range(1).select(F.lit("").alias("term")))
    words = docs.select(F.col("doc_id").alias("__id"), text_key().alias("__key"),
                        F.concat(words_of(F.col("text")), F.array(F.lit(""))).alias("words"))
    placed = words.select("__id", "__key", "words", F.posexplode("words").alias("position", "word"))
    from_word = F.greatest(F.col("position") - reach, F.lit(0))
    around = F.slice("words", from_word + 1, F.col("position") - from_word + reach + 1)
    return only_terms(placed, terms).select("__id", "__key", "term", "position",
                                       F.transform(around, term_of).alias("around"))


def occurrences(docs: DataFrame, phrases: DataFrame, size: int, within: int | None = None) -> DataFrame:
    """Places of ``phrases`` (``item_id``, ``phrase`` of at most ``size`` words) in ``docs``.

    Returns ``__id``, ``__key``, ``item_id``, ``start`` and ``length`` in words, and one row per
    document with ``length`` 0 and its number of words as ``start``.  With ``within``, a
    phrase also occurs where all its words lie, in any order, at most ``within``
    words from its rarest one; the place is then that word's."""
    reach = max(size - 1, within or 0)
    vocabulary = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = only_terms(docs.select(F.explode(words_of(F.col("text"))).alias("word")), vocabulary).groupBy("term").count()
    placed = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("place", "term"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term"))
    known = written(placed.join(counts, "term", "left").groupBy("item_id", "phrase").agg(rarest.alias("rarest"))
                    .where("rarest.count > 0")
                    .select("item_id", "phrase", F.col("rarest.place").alias("place"),
                            F.col("rarest.term").alias("term")), "phrases")
    found = written(postings(docs, known.select("term").distinct(), reach), "postings")
    first = F.least(F.col("position"), F.lit(reach)) - F.col("place") + 1
    exact = (first > 0) & (F.slice("around", F.greatest(first, F.lit(1)), F.size("phrase")) == F.col("phrase"))
    here = found.join(known, "term")
    places = here.where(exact).select("__id", "__key", "item_id", (F.col("position") - F.col("place")).alias("start"),
                                      F.size("phrase").alias("length"))
    if within is not None:
        near = F.slice("around", F.greatest(F.least(F.col("position"), F.lit(reach)) - within, F.lit(0)) + 1,
                       F.least(F.col("position"), F.lit(within)) + within + 1)
        places = places.unionByName(here.where(~exact & (F.size(F.array_except("phrase", near)) == 0)).select(
            "__id", "__key", "item_id", F.col("position").alias("start"), F.lit(1).alias("length")))
    sizes = found.where("term = ''").select(
        "__id", "__key", F.lit(None).cast(phrases.schema["item_id"].dataType).alias("item_id"),
        F.col("position").alias("start"), F.lit(0).alias("length"))
    return places.unionByName(sizes)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """What each document shares with ``items`` (``item_id``, ``text``).

    Returns ``__id``, ``__key``, ``n_words``, ``n_hit`` (words inside a shared phrase) and
    ``item_ids`` (sorted as strings; items without an id hit, but are not listed).  Rows equal in id and text are one document."""
    found = occurrences(docs, phrases_of(items, size), size)
    per_start = found.groupBy("__id", "__key", "start", (F.col("length") == 0).alias("total")).agg(
        F.max("length").alias("length"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    covered = F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.col("start") + i)
    per_doc = per_start.groupBy("__id", "__key").agg(
        F.max(F.when(F.col("total"), F.col("start"))).cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(~F.col("total"), covered))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    return per_doc


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a phrase of ``size`` words of an item."""
    hits = contamination(docs, items, size).where("n_hit > 0").select(
        "__id", "__key", F.lit(True).alias("__hit"))
    return join_by_document(docs, hits).where("__hit is null").drop("__hit")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(F.col("__id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
