"""Code lengths of texts under a context-tree-weighted byte model, beside a word unigram model.

Bytes are predicted bit by bit.  Every bit of a byte has its own binary context
tree over the bytes before it, with Krichevsky-Trofimov estimates at each node,
and the prediction mixes all depths by how well each explained the training
texts.  No context is left out.  The tree is a table of bytes with what stood
before them.  Contexts that end in the same two bytes are weighed in one task,
and the few shorter ones in the driver.  Once the counts are fixed, every entry
has one probability, so scoring a text adds up table entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.text_arrays import NOT_SPACE, slices, utf8, word_hashes, words
from crease.sources.sinks import storage_root

DEPTH = 5  # bytes of context
SHORT = 2  # contexts of so many bytes split the tree among tasks
FREQUENT_GRAMS = 2_000_000  # the most frequent bytes in context travel with the tasks; others are joined
FREQUENT_WORDS = 500_000  # words from this share of all tokens travel with the tasks; others are joined
SMOOTHING = 0.1
END_WORD = np.uint64(1)  # stands for the end of a text among the word hashes
_START, _END = b"\n", b"\xff"  # what precedes a text, and the byte, never in UTF-8, that ends it


class _Tally:
    """Counts of 64-bit keys, merged as they come."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = np.empty(0, np.int64), np.empty(0, np.int64), []

    def add(self, keys: np.ndarray, times: int) -> None:
        """Count every key ``times`` (0: it only has to be known)."""
        found, counts = np.unique(keys, return_counts=True)
        self.waiting.append((found, counts * times))
        if len(self.waiting) == 8:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(n for _, n in self.waiting)])
        self.keys, which = np.unique(keys, return_inverse=True)
        self.counts, self.waiting = np.bincount(which, counts, len(self.keys)).astype(np.int64), []
        return self.keys, self.counts


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of a slice's texts, and one that ends each, with the DEPTH bytes before it; and where each text begins.

    The byte is the lowest of a number's bytes and the one right before it the
    highest, so that shorter contexts are prefixes of longer ones.
    """
    data, offsets = utf8(batch.column("text"))
    raw, pad = data.tobytes(), _START * DEPTH
    stream = np.frombuffer(b"".join([pad + raw[a:b] + _END for a, b in zip(offsets[:-1], offsets[1:], strict=True)]), np.uint8)
    codes = stream[DEPTH:].astype(np.int64)
    for k in range(1, DEPTH + 1):
        codes |= stream[DEPTH - k : -k].astype(np.int64) << 8 * (DEPTH + 1 - k)
    first = offsets + np.arange(len(offsets))
    pads = first[1:-1, None] + np.arange(DEPTH) + DEPTH * np.arange(len(first) - 2)[:, None]
    return np.delete(codes, pads.ravel()), first


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's words, an end after each text, and where each text's tokens begin."""
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets, NOT_SPACE)
    tokens = np.insert(word_hashes(data, found), found.first[1:], END_WORD)
    return tokens.view(np.int64), found.first + np.arange(len(found.first))


def corpus_counts(docs: DataFrame, learned: Column) -> DataFrame:
    """Rows (word, key, n) for each word and each byte in context of ``docs``; only ``learned`` texts add to ``n``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, tokens = _Tally(), _Tally()
        for batch in slices(batches):
            for times in (0, 1):
                own = batch.filter(pc.equal(batch.column("learned"), bool(times)))
                if own.num_rows:
                    grams.add(_grams(own)[0], times)
                    tokens.add(_tokens(own)[0], times)
        for word, tally in ((False, grams), (True, tokens)):
            keys, counts = tally.merge()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), word)), pa.array(keys[part]), pa.array(counts[part])], ["word", "key", "n"])

    partial = docs.select(F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(task, "word boolean, key bigint, n bigint")
    return partial.groupBy("word", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back to x."""
    high = x + 8
    series = (high - 0.5) * np.log(high) - high + 0.5 * math.log(2 * math.pi) + 1 / (12 * high) - 1 / (360 * high**3) + 1 / (1260 * high**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Bits(NamedTuple):
    """The nodes of one depth that predict one bit: each stands for a context and the byte's bits before that one."""

    names: np.ndarray
    first: np.ndarray  # entry of the tree's table where each node begins
    of_entry: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


class State(NamedTuple):
    """What reaches a node from shorter contexts: the prediction so far, the weight left, and the last estimate."""

    mixed: np.ndarray
    left: np.ndarray
    estimate: np.ndarray


class ContextTree:
    """Contexts of ``low`` to ``high`` bytes, from a sorted table of bytes in context and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, low: int, high: int) -> None:
        self.low, self.high, self.keys, self.counts, self.up = low, high, {high: keys}, {high: counts}, {}
        for depth in range(high, low, -1):
            shorter = (keys >> 16 << 8) | (keys & 255)
            keys, self.up[depth] = np.unique(shorter, return_inverse=True)
            counts = np.bincount(self.up[depth], counts, len(keys))
            self.keys[depth - 1], self.counts[depth - 1] = keys, counts

    def bits(self, depth: int, bit: int) -> Bits:
        keys, counts = self.keys[depth], self.counts[depth]
        names = keys >> (8 - bit)
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        ones = np.add.reduceat(counts * (keys >> (7 - bit) & 1), first).astype(float)
        of_entry = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        return Bits(names[first], first, of_entry, np.add.reduceat(counts, first) - ones, ones)

    def weigh(self, bit: int, leaves: np.ndarray | None = None) -> tuple[list[Bits], list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Nodes by depth, the shorter context of each, and the logs of their own and weighted probabilities.

        ``leaves`` are the weighted ones of the deepest contexts, if they go on elsewhere.
        """
        nodes = [self.bits(depth, bit) for depth in range(self.low, self.high + 1)]
        shorter = [np.empty(0, int)] + [above.of_entry[self.up[self.low + i + 1][below.first]] for i, (above, below) in enumerate(zip(nodes[:-1], nodes[1:], strict=True))]
        own = [_log_kt(x.zeros, x.ones) for x in nodes]
        weighted = [own[-1] if leaves is None else leaves]
        for i in range(len(nodes) - 2, -1, -1):
            below = np.bincount(shorter[i + 1], weighted[0], len(own[i]))
            weighted.insert(0, np.logaddexp(own[i], below) + math.log(0.5))
        return nodes, shorter, own, weighted

    def predict(self, bit: int, state: State | None = None, leaves: np.ndarray | None = None) -> tuple[Bits, State]:
        """What reaches the deepest nodes, whose own estimate then takes the weight that is left.

        A context that never occurred predicts like the one a byte shorter.
        """
        nodes, shorter, own, weighted = self.weigh(bit, leaves)
        size = len(own[0])
        mixed, left, estimate = state or (np.zeros(size), np.ones(size), np.full(size, 0.5))
        for i, node in enumerate(nodes[:-1]):
            estimate = np.where(node.zeros + node.ones > 0, (node.ones + 0.5) / (node.zeros + node.ones + 1), estimate)
            stop = np.exp(own[i] - weighted[i] + math.log(0.5))
            mixed, left = mixed + left * stop * estimate, left * (1 - stop)
            mixed, left, estimate = (x[shorter[i + 1]] for x in (mixed, left, estimate))
        return nodes[-1], State(mixed, left, estimate)

    def log10(self, states: list[State]) -> np.ndarray:
        """The log10 probability of every byte in context."""
        total, keys = np.zeros(len(self.keys[self.high])), self.keys[self.high]
        for bit, state in enumerate(states):
            node, (mixed, left, estimate) = self.predict(bit, state)
            own = np.where(node.zeros + node.ones > 0, (node.ones + 0.5) / (node.zeros + node.ones + 1), estimate)
            one = np.clip(mixed + left * own, 1e-12, 1 - 1e-12)[node.of_entry]
            total += np.log10(np.where(keys >> (7 - bit) & 1, one, 1 - one))
        return total


def byte_probabilities(grams: DataFrame) -> DataFrame:
    """Rows (key, n, log10) for ``grams`` (key, n): the probability of each byte after its context, all depths mixed."""
    branches = grams.groupBy(F.expr(f"shiftright(key, {8 * (DEPTH - SHORT + 1)})"))

    def read(table: pa.Table) -> ContextTree:
        keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(keys)
        return ContextTree(keys[order], counts[order], SHORT, DEPTH)

    def weigh(table: pa.Table) -> pa.Table:
        tree = read(table)
        parts = [(np.full(len(tree.keys[SHORT]), 8), tree.keys[SHORT], tree.counts[SHORT])]
        for bit in range(8):
            nodes, _, _, weighted = tree.weigh(bit)
            parts.append((np.full(len(weighted[0]), bit), nodes[0].names, weighted[0]))
        bits, names, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.table({"bit": pa.array(bits, pa.int32()), "name": pa.array(names, pa.int64()), "value": pa.array(values, pa.float64())})

    # at most 2^16 contexts of two bytes, with 2^8 nodes each
    tops = branches.applyInArrow(weigh, "bit int, name bigint, value double").toArrow().sort_by([("bit", "ascending"), ("name", "ascending")])
    bits, names, values = (tops.column(c).to_numpy() for c in ("bit", "name", "value"))
    short = {int(bit): (names[bits == bit], values[bits == bit]) for bit in np.unique(bits)}
    reached = []
    if short:
        top = ContextTree(*short[8], 0, SHORT)
        reached = [(short[bit][0], top.predict(bit, leaves=short[bit][1])[1]) for bit in range(8)]

    def mix(table: pa.Table) -> pa.Table:
        tree = read(table)
        at = [np.searchsorted(names, tree.bits(SHORT, bit).names) for bit, (names, _) in enumerate(reached)]
        states = [State(*(x[i] for x in state)) for i, (_, state) in zip(at, reached, strict=True)]
        return pa.table({"key": tree.keys[DEPTH], "n": tree.counts[DEPTH], "log10": tree.log10(states)})

    return branches.applyInArrow(mix, "key bigint, n bigint, log10 double")


def most_frequent(grams: DataFrame, most: int = FREQUENT_GRAMS) -> DataFrame:
    """At most ``most`` of ``grams``, those with the highest counts ``n``."""
    level = F.floor(8 * F.log2(F.col("n") + 1)).cast("int")
    kept, lowest = 0, 1 << 30
    for row in grams.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most:
            break
        lowest = row.level
    return grams.where(level >= lowest)


class Lookup:
    """Values by key: most keys are found where their hash points, the others by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = (keys, values) if len(keys) else (np.array([-1]), np.array([0.0]))
        self.empty, self.shift = not len(keys), np.uint64(62 - len(keys).bit_length())
        self.places = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.places[self.hashed(self.keys)] = np.arange(len(self.keys), dtype=np.int32)

    def hashed(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each sought key, 0 if there is none, and whether there is one."""
        at = self.places[self.hashed(sought)]
        other = np.flatnonzero(self.keys[at] != sought)
        at[other] = np.minimum(np.searchsorted(self.keys, sought[other]), len(self.keys) - 1)
        seen = (self.keys[at] == sought) & (not self.empty)
        return np.where(seen, self.values[at], 0), seen


def _collected(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and values of a table of two columns."""
    keys, values = (c.to_numpy() for c in entries.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def _kept_lists(values: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept values of each row, of which ``first`` tells where they begin."""
    ends = np.append(0, np.cumsum(kept))[first]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[kept]))


def text_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of every text of ``docs`` under models of those for which ``learned`` holds.

    ``score`` is that of the byte model, ``bits_per_byte`` its code length;
    ``base_score`` adds up smoothed word frequencies, the end of a text being a
    word too.  A null text is empty.  Rows with a repeated or no id keep their
    own rows.  Without training texts every byte and word is equally unlikely.
    """
    storage_root(docs.sparkSession)
    counts = corpus_counts(docs, learned).checkpoint()
    grams = byte_probabilities(counts.where("NOT word").select("key", "n")).checkpoint()
    known = counts.where("word AND n > 0").select("key", "n")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    keys, logs = _collected(known.where(F.col("n") * FREQUENT_WORDS >= total).select("key", F.log10(F.col("n") + SMOOTHING)))
    gram_keys, gram_logs = _collected(most_frequent(grams).select("key", F.col("log10").cast("float")))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        word_table, gram_table = Lookup(keys, logs), Lookup(gram_keys, gram_logs)
        for batch in slices(batches):
            tokens, first = _tokens(batch)
            word_logs, seen = word_table.find(tokens)
            codes, begin = _grams(batch)
            byte_logs, common = gram_table.find(codes)
            add = lambda values, at: pa.array(np.diff(np.append(0, np.cumsum(values, dtype=float))[at]))
            columns = [
                pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(np.append(0, np.cumsum(seen))[first])),
                add(word_logs, first), _kept_lists(tokens, ~seen, first), add(byte_logs, begin), _kept_lists(codes, ~common, begin), pa.array(np.diff(begin)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_seen", "sum_log", "rare", "byte_log", "rare_bytes", "bytes"])
            row += batch.num_rows

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_seen bigint, sum_log double, rare array<bigint>, byte_log double, rare_bytes array<bigint>, bytes bigint"
    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(task, schema).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("key")).join(known, "key", "left")
    log10_count = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    words_left = rare.groupBy("row").agg(F.sum(log10_count).alias("rare_log"), F.count("n").alias("rare_seen"))
    bytes_left = scored.select("row", F.explode("rare_bytes").alias("key")).join(grams, "key").groupBy("row").agg(F.sum("log10").alias("rare_byte_log"))
    everything = F.log10(F.lit(total + SMOOTHING * (distinct + 1)))
    score = F.col("byte_log") + F.coalesce("rare_byte_log", F.lit(0.0))
    return scored.join(words_left, "row", "left").join(bytes_left, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_seen") + F.coalesce("rare_seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("sum_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * everything).alias("base_score"),
        score.alias("score"),
        (-score * F.lit(math.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


def held_out_fold(doc_id: Column | str = "doc_id") -> Column:
    """A tenth of the documents, by a checksum of their id; rows without an id are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 10 == 0, F.lit(False))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under models trained on nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = text_scores(docs, ~held_out_fold())
    return scores.select("doc_id", held_out_fold().alias("held_out"), *scores.columns[1:])
