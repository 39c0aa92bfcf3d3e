"""Chat repair against an exhaustive search, on made-up chats."""

import hashlib
import heapq
import random
import re

from ledgerlake.llm import chat_repair


def cheapest(turns):
    """Cost and audit of the best repair by uniform-cost search over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles[-2:]):
            return cost, audit
        options = [("I", at, role, 3) for role in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            options.append(("D", at + 1, "", 4))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("K", at + 1, role, extra)] if role in ("s", "u", "a") else []
                options += [("R", at + 1, new, 3 + extra) for new in "ua"]
        for edit, after, role, price in options:
            if not role or (roles[-1:] + role in ("su", "ua", "au") if roles else role in "su"):
                heapq.heappush(heap, (cost + price, audit + edit, after, roles + role))


def test_edits_are_the_cheapest_and_first_of_these():
    pick = random.Random(7)
    for _ in range(3000):
        turns = [(pick.choice(["s", "u", "a", "t", ""]), pick.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(pick.randint(0, 8))]
        assert chat_repair.cheapest_edits(turns) == cheapest(turns), turns


def test_long_chats_take_time_in_proportion():
    turns = [("ua"[i % 2], "truncated" if i % 7 == 0 else "") for i in range(50_001)]
    cost, audit = chat_repair.cheapest_edits(turns)
    assert len(audit) in (50_001, 50_002) and cost == 3 * 7143 + 3


def test_chats_are_repaired(spark):
    # Made-up turns: repeats, blanks, missing numbers, nulls, other columns.
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes."),
            (2, None, "assistant", "First."), (2, 3, "user", " \n"), (2, 4, "assistant", "cut off"),
            (3, 0, None, None), (None, 0, "user", "x" * 100_000 + "."), (None, 1, "assistant", "A\nb!")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'n' as audit", "1 as cost")
    plans = chat_repair.plan_repairs(chats)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    second = cheapest([("a", ""), ("u", "blank"), ("a", "truncated")])
    assert got == {1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 1, 0, *second),
                   3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = [(r.conv_id, r.place, r.role, r.text) for r in chat_repair.repaired_turns(chats, plans).collect()]
    assert [t for t in turns if t[0] == 1] == [(1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes.")]
    digests = {r.conv_id: r.repaired_sha256 for r in chat_repair.repair_digests(chats).collect()}
    lines = lambda chat: "\n".join(f"{role}:{text}" for c, _, role, text in turns if c == chat)
    assert digests == {chat: hashlib.sha256(lines(chat).encode()).hexdigest() for chat in (1, 2, 3, None)}
    assert chat_repair.repair_digests(chats.where("false")).count() == 0
