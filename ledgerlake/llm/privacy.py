"""Find and remove personal data, and the terms that would give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Removing them is not always enough: a name that the corpus has only beside
one address reveals it.  So the documents that have both a term and a found value, out
of those that have the term, tell how much information about the value the term leaves
open, and how much it gives.  Terms that disclose too much are found too, wherever they
stand in a document with the value.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import join_by_document, read, text_key, written
from ledgerlake.llm.decontaminate import SEPARATOR, term_of, words_of

#: Patterns take the leftmost match; each starts only where a run of its characters starts or
#: the last match ended, and repeats groups without backtracking, to stay linear in long texts.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_LETTER = SEPARATOR.replace("[", "[^", 1)
#: Between a word and what is no word.
_BORDER = f"(?<={SEPARATOR})(?={_LETTER})|(?<={_LETTER})(?={SEPARATOR})"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _located(text: Column, pattern: str, found: Column, kind: int) -> Column:
    """Spans of ``found``, all matches of ``pattern``, in code points, end exclusive."""
    steps = F.zip_with(F.split(text, pattern), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value")))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(steps, none, add, lambda seen: F.slice(seen["spans"], 1, F.size(found)))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def _is_valid(span: Column) -> Column:
    """Checks that a pattern cannot express; digits are counted without separators."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n = F.length(digits)
    doubled = lambda i: F.substr(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
    luhn = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0),
                       lambda total, i: total + F.floor(doubled(i) / 10).cast("int") + doubled(i) % 10) % 10 == 0
    parts = F.forall(F.split(span["value"], r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike(
        r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(span["kind"] == 1, parts).when(span["kind"] == 2, n.between(13, 19) & luhn)
            .when(span["kind"] == 3, n.between(9, 15)).otherwise(True))


def find_by_pattern(docs: DataFrame) -> DataFrame:
    """``__id``, ``__key`` (tells apart texts under one id), ``text`` and ``spans`` (kind: place in
    ``KINDS``, start, end, value) by kind, then start.  Kinds may overlap one another; null
    text is empty."""
    docs = docs.select(F.col("doc_id").alias("__id"), text_key().alias("__key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    needs = {"email": "@", "phone": "+"}
    found = {f"__{kind}": F.when(F.contains("text", F.lit(needs.get(kind, ""))), F.regexp_extract_all(
        "text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")) for kind, pattern in PATTERNS.items()}
    spans = F.concat(*[F.filter(_located(F.col("text"), pattern, F.col(f"__{kind}"), i), _is_valid)
                       for i, (kind, pattern) in enumerate(PATTERNS.items())])
    return docs.withColumns(found).select("__id", "__key", "text", spans.alias("spans"))


def revealing_terms(docs: DataFrame, found: DataFrame, open_bits: float = 1.0, given_bits: float = 3.0) -> DataFrame:
    """Words of documents with found values that give a value away: ``row`` and ``term``.

    ``found`` has ``row``, ``text`` and ``spans`` of those documents.  Whole documents count.  A term
    reveals a value if it leaves at most ``open_bits`` of information about the value open and
    gives at least ``given_bits``.  One more document, without the value, is added to those that
    have the term, so that small counts do not prove too much."""
    terms = lambda text: F.explode(F.array_distinct(F.transform(F.filter(
        words_of(F.col(text)), lambda word: F.length(word) >= 3), term_of))).alias("term")
    spread = docs.select(terms("text")).groupBy(F.xxhash64("term").alias("code")).agg(F.count("*").alias("having"))

    values = found.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("value"))
    # Values that the same documents hold are revealed by the same terms; one group stands for them.
    holders = values.groupBy("value").agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("row")).alias("group"))
    held = written(values.join(holders, "value").select("row", "group", "holders").distinct(), "held-values")

    # A term in many more documents than any value beside it can reveal none.
    most = held.groupBy("row").agg(F.max("holders").alias("most"))
    words = found.select("row", terms("text")).join(most, "row").withColumn("code", F.xxhash64("term"))
    rare = words.join(spread, "code").where(F.col("having") + 1 <= F.col("most") * 2 ** open_bits)
    pairs = written(rare.select("row", "term", "having").join(held, "row"), "values-and-terms")
    share = F.col("both") / (F.col("having") + 1)
    telling = pairs.groupBy("group", "term", "having", "holders").agg(F.count("*").alias("both")).where(
        (share >= 2 ** -open_bits) & (share * docs.count() >= F.col("holders") * 2 ** given_bits))
    return pairs.join(telling.select("group", "term"), ["group", "term"]).select("row", "term").distinct()


def _term_spans(found: DataFrame, terms: DataFrame) -> DataFrame:
    """All places of each row's ``terms``: ``row`` and ``terms``, an array of spans."""
    texts = found.join(terms.select("row").distinct(), "row", "left_semi")
    pieces = texts.select("row", F.posexplode(F.split("text", _BORDER)).alias("i", "piece"))
    before = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumn("end", F.sum(F.length("piece")).over(before).cast("int")).withColumn("term", term_of(F.col("piece")))
    return placed.join(terms, ["row", "term"]).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.lit(4).alias("kind"), (F.col("end") - F.length("piece")).alias("start"), "end", F.col("piece").alias("value")))).alias("terms"))


def find_personal_data(docs: DataFrame, open_bits: float = 1.0, given_bits: float = 3.0) -> DataFrame:
    """All spans of each document: ``__id``, ``__key``, ``spans``; every row is a document."""
    some = F.size("spans") > 0
    found = written(find_by_pattern(docs).select("__id", "__key", "spans", F.when(some, F.col("text")).alias("text"),
                                                 F.monotonically_increasing_id().alias("row")), "personal-data")
    holding = found.where(some).select("row", "text", "spans")
    terms = _term_spans(holding, written(revealing_terms(docs, holding, open_bits, given_bits), "revealing-terms"))
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    return found.join(terms, "row", "left").select("__id", "__key", F.concat(
        "spans", F.coalesce(apart, F.array().cast(_SPANS))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``; of overlapping spans the
    first one names the kind and all are removed."""
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(seen: Column, span: Column) -> Column:
        kept = F.concat(F.substr(text, seen["at"] + 1, span["start"] - seen["at"]), F.get(labels, span["kind"]))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.when(
            span["start"] >= seen["at"], F.concat(seen["text"], kept)).otherwise(seen["text"]).alias("text"))

    return F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                       lambda seen: F.concat(seen["text"], F.substr(text, seen["at"] + 1)))


def remove_personal_data(docs: DataFrame, open_bits: float = 1.0, given_bits: float = 3.0) -> DataFrame:
    """``docs`` with every found span generalised to its kind; all rows and columns stay."""
    found = find_personal_data(docs, open_bits, given_bits).where(F.size("spans") > 0).dropDuplicates(["__id", "__key"])
    joined = join_by_document(docs, found.withColumnRenamed("spans", "__spans"))
    text = F.when(F.col("__spans").isNotNull(), redacted(F.col("text"), F.col("__spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).drop("__spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select(F.col("__id").alias("doc_id"), *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(told(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))
