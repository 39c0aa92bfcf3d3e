"""Repair the structure of chats at the least cost.

A sound chat is an optional system turn and then pairs of a user turn and an assistant
turn.  Turns can be kept, given to the user or assistant, deleted, or inserted empty.
Blank turns and repeats of an earlier turn must go; a turn cut off in mid-sentence that
stays costs extra.

The search walks the edits depth first with a stack of its own.  Beforehand, a pass from
the last turn to the first finds the least cost of the rest for each place and state, so
a branch is left as soon as it cannot beat the best repair found.  A table keeps the cost
at which each place and state was last reached; a later arrival that is no cheaper is
left too.  Edits are tried in the order of their letters, so of equally cheap repairs the
one with the first audit in that order wins.

Rows without ``turn`` come first.  Rows with the same ``turn`` go by role and text, null
ones first.  A null role or text is an empty one; a null ``conv_id`` is a chat of its own.
One task decides a chat's edits; it keeps a few hundred bytes for each turn, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a turn cut off in mid-sentence stays.
CUT_OFF = 3

BLANK, REPEATED, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

#: What may follow: after nothing, a system turn, a user turn, an assistant turn.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLANS = {"conv_id": pa.int64()} | dict.fromkeys(_COUNTS, pa.int64()) | {"audit": pa.string()}
_TURNS = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
_DIGESTS = {"conv_id": pa.int64(), "repaired_sha256": pa.string()}


def fault(text: str, repeated: bool) -> str:
    """The first fault of a turn."""
    visible = text.rstrip(" \t\n\v\f\r")
    if not visible:
        return BLANK
    return REPEATED if repeated else SOUND if visible[-1] in ".!?" else TRUNCATED


def _edits(turn: tuple[str, str] | None, state: str) -> Iterator[tuple[str, str, int]]:
    """Edits before or of a turn, in the order of their letters: letter, next state, cost."""
    given = _NEXT[state][-1]        # the one role that an empty or reassigned turn can take
    if turn is not None:
        yield DELETE, state, COSTS[DELETE]
    yield INSERT, given, COSTS[INSERT]
    if turn is not None and turn[1] not in (BLANK, REPEATED):
        extra = CUT_OFF * (turn[1] == TRUNCATED)
        if turn[0] and turn[0] in _NEXT[state]:
            yield KEEP, turn[0], COSTS[KEEP] + extra
        yield REROLE, given, COSTS[REROLE] + extra


def _least_rest(turns: list[tuple[str, str]]) -> list[dict[str, int]]:
    """For each place and state, the least cost of all edits from there on."""
    least: list[dict[str, int]] = [{}] * (len(turns) + 1)
    for at in range(len(turns), -1, -1):
        turn = turns[at] if at < len(turns) else None
        if turn is None:
            here = {state: 0 if state in _ENDS else 1 << 60 for state in _NEXT}
        else:
            here = {state: min((cost + least[at + 1][after] for letter, after, cost in _edits(turn, state)
                                if letter != INSERT), default=1 << 60) for state in _NEXT}
        for _ in _NEXT:             # insertions lead from state to state
            for state in _NEXT:
                here[state] = min(here[state], COSTS[INSERT] + here[_NEXT[state][-1]])
        least[at] = here
    return least


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the best repair; a turn is its role's first letter and its fault."""
    least = _least_rest(turns)
    best, audit = least[0][""] + 1, ""      # some repair costs exactly the least
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]     # place, state, cost, length of the path before, letter
    while stack:
        at, state, cost, before, letter = stack.pop()
        if cost + least[at][state] >= best or reached.get((at, state), 1 << 60) <= cost:
            continue
        reached[at, state] = cost
        del path[before:]
        path.append(letter)
        if at == len(turns) and state in _ENDS:
            best, audit = cost, "".join(path)
            continue
        turn = turns[at] if at < len(turns) else None
        stack += [(at + (letter != INSERT), after, cost + price, len(path), letter)
                  for letter, after, price in reversed(list(_edits(turn, state)))]
    return best, audit


def _plan(rows: Iterable[tuple]) -> tuple:
    """Faults, cost and audit of one chat, from its rows in order."""
    turns, numbers, seen = [], [None, None, 0], set()
    for _, turn, role, text in rows:
        if turn is not None and turn != numbers[1]:
            numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        turns.append((role[:1], fault(text, key in seen)))
        seen.add(key)
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    faults = [name for _, name in turns]
    return gaps, *map(faults.count, (BLANK, REPEATED, TRUNCATED)), illegal, *cheapest_edits(turns)


def _ordered(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def _batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), columns.values())], list(columns))


def _spark(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in columns.items())


def _clean(chats: DataFrame) -> DataFrame:
    return chats.select(*(F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
                        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))


def plan_repairs(chats: DataFrame) -> DataFrame:
    """One row per chat: missing turn numbers, rows by first fault, neighbours whose roles do
    not fit, and the cheapest repair's cost and audit (one letter an edit, in order)."""
    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(_ordered(batches, "conv_id", "turn", "role", "text"), lambda row: row[0])
        return _batches(((chat, *_plan(rows)) for chat, rows in chats), _PLANS)

    return (_clean(chats).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(planned, _spark(_PLANS)))


def repaired_turns(chats: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired chats: ``conv_id``, ``place`` from 0, ``role``, ``text`` and
    the ``edit`` that made them.  A chat's turns follow each other within a partition."""
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(_ordered(batches, "conv_id", "turn", "role", "text", "audit"), lambda row: row[0])
        return _batches(((chat, place, *turn) for chat, rows in chats for place, turn in enumerate(_apply(rows))), _TURNS)

    # The audit comes before its chat's turns, so no chat is ever held whole.
    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    return (first.unionByName(_clean(chats).withColumn("audit", F.lit(None).cast("string"))).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .mapInArrow(repaired, _spark(_TURNS)))


def _apply(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn that remains; the first row holds the audit."""
    state = ""
    for edit in next(rows)[4]:
        role, text = ("", "") if edit == INSERT else next(rows)[2:4]
        if edit != DELETE:
            state = role[:1] if edit == KEEP else _NEXT[state][-1]
            yield role if edit == KEEP else _ROLES[state], text, edit


def repair_digests(chats: DataFrame) -> DataFrame:
    """The plan of every chat with ``repaired_sha256``, the SHA-256 of its repaired
    ``role:text`` lines."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(_ordered(batches, "conv_id", "role", "text"), lambda row: row[0])
        return _batches(((chat, _digest(rows)) for chat, rows in chats), _DIGESTS)

    plans = written(plan_repairs(chats), "chat_repairs")
    digests = repaired_turns(chats, plans).mapInArrow(digested, _spark(_DIGESTS)).withColumnRenamed("conv_id", "__id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("__id")), "left").select(
        *_PLANS, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))


def _digest(rows: Iterator[tuple]) -> str:
    digest, between = hashlib.sha256(), ""
    for _, role, text in rows:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return digest.hexdigest()
