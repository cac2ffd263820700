"""Conversation repair against an exhaustive search over small conversations."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from crease.llm.conversation_repair import audit_conversations, cheapest_edits, conversation_report, repaired_turns


def exhaustive(turns):
    """Least cost, then least text, over every way to edit; ``turns`` are (initial, fault)."""

    @cache
    def best(at, before, inserted):
        options = [(0, "")] if at == len(turns) and before in ("", "a") else []
        after = "a" if before == "u" else "u"
        if inserted < 3:
            cost, rest = best(at, after, inserted + 1)
            options.append((5 + cost, "I" + rest))
        if at < len(turns):
            initial, fault = turns[at]
            cost, rest = best(at + 1, before, 0)
            options.append((2 + cost, "D" + rest))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                cost, rest = best(at + 1, after, 0)
                options.append((1 + extra + cost, "R" + rest))
                if initial == after or (initial == "s" and before == ""):
                    cost, rest = best(at + 1, initial, 0)
                    options.append((extra + cost, "K" + rest))
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(7)
    faults = ("", "blank", "duplicate", "truncated")
    for size in [*range(12)] * 25 + [13, 25, 40] * 25:
        turns = [(rng.choice("sua?" if rng.random() < 0.3 else "ua"), rng.choice(faults if rng.random() < 0.4 else ("",))) for _ in range(size)]
        coded = bytes(4 * faults.index(f) + "?sua".index(i) for i, f in turns)
        assert cheapest_edits(coded) == exhaustive(tuple(turns)), turns


def test_conversations(spark):
    # made-up chat turns
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi."), (1, 5, "user", "Hello!"), (1, None, "user", " \t"),
        (2, 3, "assistant", "An answer."), (2, 3, "assistant", "An answer."), (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "tool", "Me."),
        (5, 1, "user", "Why?"), (5, 2, "assistant", "Because of"),
    ]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in conversation_report(docs, ids).collect()}
    assert got == {
        1: (2, 1, 1, 0, 1, 4, "DKKKD"), 2: (0, 0, 1, 0, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_report(docs, ids).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello!\nassistant:Hi.").hexdigest()
    assert digests[None] == hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest()
    assert digests[4] == digests[2] == hashlib.sha256(b"").hexdigest()
    kept = repaired_turns(docs, audit_conversations(docs)).where("conv_id = 1").orderBy("position").collect()
    assert [(r.position, r.role, r.edit) for r in kept] == [(0, "system", "K"), (1, "user", "K"), (2, "assistant", "K")]


def test_one_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0 OR id % 1000 = 1, 'user', 'assistant') AS role", "concat('Made up ', id, '.') AS text", "0 AS copy")
    (row,) = conversation_report(turns, turns).collect()
    assert (row.cost, row.illegal, len(row.audit)) == (60, 120, 60_000)
    assert conversation_report(turns.limit(0), turns.limit(0)).count() == 0
