"""Repairing the order of turns in conversations with the cheapest edits.

A conversation should hold an optional system turn, then user and assistant
turns in pairs.  Iterative-deepening A* finds the edits that restore this: a
depth-first search tries them in ASCII order under a cost bound that rises by
one until a path ends well, so the first such path is the cheapest, and of
equals the least in ASCII order.  A table of failed states spares repeated
searches.  Long conversations are searched in short runs from the last to the
first, since all that a run needs to know of the ones behind it is what they
cost after each kind of turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.sinks import storage_root

RUN = 12  # turns searched at once
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # what an edit costs, and a truncated turn that stays
#: Where a conversation stands: at its start, or behind a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: What is missing at the end, from each of those.
ENDINGS = ("", "II", "I", "")

_AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_TURNS = "conv_id bigint, position bigint, role string, text string, edit string"


def following(state: int) -> int:
    """The kind of turn that has to come next."""
    return ASSISTANT if state == USER else USER


def fits(state: int, kind: int) -> bool:
    """Whether a turn of this kind may stay where it is."""
    return kind == following(state) or (state == START and kind == SYSTEM)


def cheapest(run: bytes, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """The cheapest edits of a run: their cost with what follows, their initials, and the state behind them.

    A turn is one number: its kind, and four times its fault (1 blank, 2
    duplicate, 3 truncated).  ``after`` is what the rest costs from each state.
    """
    least = [min(after)]
    for turn in reversed(run):
        least.append(least[-1] + (DELETE if turn > 3 else 0))  # never more than the true cost
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(at: int, state: int, left: int) -> tuple[str, int] | None:
        if at == len(run):
            return ("", state) if after[state] <= left else None
        if least[at] > left or failed.get((at, state), -1) >= left:
            return None
        fault, kind = divmod(run[at], 4)
        edits = [("D", DELETE, at + 1, state), ("I", INSERT, at, following(state))]
        if fault in (0, 3):
            stays = TRUNCATED if fault else 0
            edits += [("K", stays, at + 1, kind)] if fits(state, kind) else []
            edits.append(("R", REROLE + stays, at + 1, following(state)))
        for initial, cost, then, reached in edits:
            if cost <= left and (found := walk(then, reached, left - cost)):
                return initial + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while not (found := walk(0, state, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: bytes, search: Callable = cheapest) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest edits of a whole conversation."""
    runs = [turns[i : i + RUN] for i in range(0, len(turns), RUN)] or [b""]
    after, cost, choices = tuple(INSERT * len(x) for x in ENDINGS), 0, []
    for run in reversed(runs[1:]):
        choices.append([search(run, state, after) for state in range(4)])
        low = min(x[0] for x in choices[-1])
        after, cost = tuple(x[0] - low for x in choices[-1]), cost + low
    own, edits, state = search(runs[0], START, after)
    parts = [edits]
    for choice in reversed(choices):
        _, edits, state = choice[state]
        parts.append(edits)
    return cost + own, "".join(parts) + ENDINGS[state]


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with a space in place of nulls, and a hash of the text that orders turns with one number."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.xxhash64(text).alias("text_id"), text.alias("text"),
    )


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text_id")


def _code() -> Column:
    kind = F.substring("role", 1, 1)
    earlier = Window.partitionBy("conv_id", "role", "text_id").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("blank"), 1).when(F.row_number().over(earlier) > 1, 2).when(~F.col("ended"), 3).otherwise(0)
    return 4 * fault + F.when(kind == "s", SYSTEM).when(kind == "u", USER).when(kind == "a", ASSISTANT).otherwise(0)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text) and the cheapest edits that mend it.

    A turn is blank, a duplicate (role and text stood earlier) or truncated (no
    closing mark at its end), whichever comes first.  ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours that may not follow each other.
    ``audit`` has one initial per edit: blank and duplicate turns are deleted,
    others kept, given the role that fits, or deleted, and empty turns inserted.
    A null is one space, so a null text is blank and a null role fits nowhere.
    Turns without a number come first; those with the same one are ordered by
    role and text.  Turns without a conversation form one of their own.  One
    byte a turn is all that a task remembers of a conversation.
    """
    marked = _plain(turns).select(
        "conv_id", "turn", "role", "text_id",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
    )
    coded = _ordered(marked.withColumn("code", _code())).select("conv_id", "turn", "code")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = lru_cache(maxsize=1 << 16)(cheapest)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            codes, first, last, numbers = bytearray(), None, None, 0
            for _, turn, code in own:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            faults, kinds = bytes(c >> 2 for c in codes), bytes(c & 3 for c in codes)
            illegal = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(kinds, kinds[1:]))
            gaps = 0 if first is None else last - first + 1 - numbers
            found.append((conv_id, gaps, *map(faults.count, (1, 2, 3)), illegal, *cheapest_edits(bytes(codes), search)))
            if len(found) == 1000:
                yield _batch(found, _AUDIT)
                found = []
        if found:
            yield _batch(found, _AUDIT)

    return coded.mapInArrow(task, _AUDIT)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns as the edits in ``audits`` (conv_id, audit) leave them: (conv_id, position, role, text, edit).

    A conversation's turns stay together and in order within their partition.
    They stream past its edits, so its length does not matter.
    """
    heads = audits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit(0).cast("bigint").alias("text_id"), F.lit("").alias("text"), "audit")
    both = _ordered(heads.unionByName(_plain(turns).withColumn("audit", F.lit(None).cast("string"))).withColumn("rest", F.col("audit").isNull()), "rest")

    def mended(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            state, position = START, 0
            audit = next(own)[3]
            for edit in audit:
                _, role, text, _ = (conv_id, "", "", None) if edit == "I" else next(own)
                if edit != "D":
                    if edit == "K":
                        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    else:
                        state = following(state)
                        role = ROLES[state]
                    yield conv_id, position, role, text, edit
                    position += 1

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found, size = [], 0
        for row in mended(rows):
            found.append(row)
            size += 100 + len(row[3])
            if size > 1 << 20:
                yield _batch(found, _TURNS)
                found, size = [], 0
        if found:
            yield _batch(found, _TURNS)

    return both.select("conv_id", "role", "text", "audit").mapInArrow(task, _TURNS)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation in ``repaired_turns``, written as ``role:text`` lines."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(own):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield _batch([(conv_id, digest.hexdigest())], "conv_id bigint, repaired_sha256 string")

    return repaired.select("conv_id", "role", "text").mapInArrow(task, "conv_id bigint, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest for each of ``conversations`` (conv_id), also those without turns."""
    storage_root(turns.sparkSession)
    audits = audit_conversations(turns).checkpoint()
    digests = transcript_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "digest_of")
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    found = ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("digest_of")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
