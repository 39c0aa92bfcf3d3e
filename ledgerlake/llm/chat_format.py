"""Format chats as training strings with a loss mask.

A message is a list of typed parts.  Each part is visited by its type: text goes
in as it is, escaped; an image, a recording or a document becomes a numbered
placeholder, and what it stands for is recorded with the number of tokens that
it will expand to.  Everything is built from column expressions.

Each turn reads ``<turn ROLE>CONTENT</turn>`` and a newline.  ``&``, ``<`` and ``[`` inside
texts and roles are written as entities, so no text can imitate a control string,
and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens per unit of an attachment: image tiles, seconds of sound, pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PARTS = "array<struct<type:string,text:string,uri:string,units:int>>"
_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), (">", "&gt;")]
_END = "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, entity in _ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescaped(text: Column) -> Column:
    for plain, entity in reversed(_ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text (null: empty) as the only part of a message."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                    F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units"))
    return F.array(part).cast(PARTS)


def format_chats(messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` of messages (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss`` (start and length in code
    points of the contents that are learned) and ``attachments`` (number, turn, type,
    uri, tokens; in order).  Messages come by turn, ties by role and parts; null turns
    come first.  A null role or part is empty; parts of an unknown type are attachments
    of no tokens.  Equal rows are separate messages; null ids are one chat."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", F.col("parts").cast("string"))
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    is_text = lambda part: part["type"] == "text"
    attached = F.filter("parts", lambda part: part["type"].isNotNull() & ~is_text(part))
    rows = (messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
            .withColumn("attached", attached)
            .withColumn("place", F.row_number().over(by_turn))
            .withColumn("number", F.coalesce(F.sum(F.size("attached")).over(before), F.lit(0))))
    contents = F.transform("parts", lambda part, i: F.when(is_text(part), escaped(F.coalesce(part["text"], F.lit(""))))
                           .when(part["type"].isNotNull(), F.concat(
                               F.lit("<"), escaped(part["type"]), F.lit(" "), F.col("number") + F.size(F.filter(
                                   F.slice("parts", 1, i), lambda p: p["type"].isNotNull() & ~is_text(p))), F.lit(">")))
                           .otherwise(""))
    rows = (rows.withColumn("head", F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")))
            .withColumn("content", F.concat_ws("", contents))
            .withColumn("string", F.concat("head", "content", F.lit(_END)))
            .withColumn("start", F.coalesce(F.sum(F.length("string")).over(before), F.lit(0)) + F.length("head")))
    tokens = lambda part: F.coalesce(part["units"], F.lit(1)) * F.coalesce(
        F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])[part["type"]], F.lit(0))
    records = F.transform("attached", lambda part, i: F.struct(
        (F.col("number") + i).alias("number"), F.col("turn"), part["type"].alias("type"),
        part["uri"].alias("uri"), tokens(part).alias("tokens")))
    turn = F.struct("place", "string", F.when(F.col("role").isin(*loss_roles), F.struct(
        "start", F.length("content").alias("length"))).alias("loss"), records.alias("attachments"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.concat_ws("", "turns.string").alias("formatted"),
        F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss"),
        F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and contents of a formatted chat, restored."""
    turns = F.split(F.regexp_replace(formatted, f"{_END}$", ""), _END)
    return F.transform(turns, lambda turn: F.struct(
        unescaped(F.substring_index(F.substr(turn, F.lit(7)), ">", 1)).alias("role"),
        unescaped(F.substr(turn, F.instr(turn, ">") + 1)).alias("content")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, restored."""
    return F.concat_ws("", F.transform(loss, lambda span: unescaped(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"]))))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages (``conv_id``, ``turn``, ``role``, ``text``) and read them back."""
    chats = format_chats(messages.withColumn("parts", text_parts(F.col("text"))))
    turns = F.transform(read_turns(F.col("formatted")),
                        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n")))
    learned = read_loss_text(F.col("formatted"), F.col("loss"))
    return chats.select("conv_id", "n_turns", F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
