"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted in quotient filters.  A phrase is the ids of its words side
by side.  An invertible permutation spreads these numbers evenly: its high bits,
the quotient, choose a block, and all of its bits are kept as the remainder, so
that nothing is lost.  Every task fills its own sorted blocks, which are merged
across tasks.  Pairs of words are counted first.  Longer phrases count only where
all their pairs are frequent, for a phrase is never more frequent than a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.text_arrays import mixed, slices, utf8, word_hashes, words
from crease.sources.sinks import storage_root

LONGEST = 4
FREQUENT = 30
COVERED_PERCENT = 80  # a phrase goes if so many of its occurrences lie in one longer phrase
TOP = 2000
BLOCK_WORDS = 400_000  # one more filter block for every so many words of text
FILTER_BITS = 26  # the bit field that tells frequent parts apart has 2^26 bits, whatever the corpus
HELD_PHRASES = 2_000_000  # phrases a task gathers before it merges and hands on its blocks

_BYTE = np.arange(256)
_ENDS_PIECE = np.isin(_BYTE, [*b".,;:!?", *range(0x0A, 0x0E)])
_IN_WORD = ~(_ENDS_PIECE | np.isin(_BYTE, [0x20, 0x09]))


class Piece(NamedTuple):
    """The words of a slice of texts: ids, which tell languages apart, and the number of the piece that holds each."""

    ids: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def read_words(batch: pa.RecordBatch) -> Piece:
    """Split a slice of (lang_id, text) into pieces and words."""
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets, _IN_WORD)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
    marks = np.append(0, np.cumsum(_ENDS_PIECE[data]))
    langs = batch.column("lang_id").to_numpy().view(np.uint64)
    return Piece(mixed(word_hashes(data, found) + langs[rows]), marks[found.starts] + rows, found.starts, found.ends, data)


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64(F.coalesce(F.col("lang").cast("string"), F.lit("und"))).alias("lang_id"), F.coalesce("lang", F.lit("und")).cast("string").alias("lang"), F.col("text").cast("string"))


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, id, word, n) for every word of every language."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            read = read_words(batch)
            ids, first, counts = np.unique(read.ids, return_index=True, return_counts=True)
            raw = read.data.tobytes().lower()
            spelled = [raw[a:b].decode() for a, b in zip(read.starts[first].tolist(), read.ends[first].tolist(), strict=True)]
            offsets = utf8(batch.column("text"))[1]
            langs = batch.column("lang").take(pa.array(np.searchsorted(offsets, read.starts[first], "right") - 1))
            yield pa.RecordBatch.from_arrays([langs, pa.array(ids.view(np.int64)), pa.array(spelled, pa.string()), pa.array(counts)], ["lang", "id", "word", "n"])

    partial = _prepared(docs).mapInArrow(task, "lang string, id bigint, word string, n bigint")
    return partial.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def bit_field(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each value of ``keys`` (key), placed by its highest ``bits``.  Its size is fixed."""
    place = F.shiftrightunsigned("key", 64 - bits) + 1  # buckets count from 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    field = np.zeros(2**bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = (row.bucket - 1) * len(row.bits)
        field[at : at + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return field


def _has(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - (len(field) * 8).bit_length() + 1)).astype(np.int64)
    return (field[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def permuted(phrases: np.ndarray, back: bool = False) -> np.ndarray:
    """Spread phrases (rows of word ids) evenly by their first number; ``back`` undoes it.

    The first id is shifted by a hash of the others, which stay as they are.
    """
    shift = np.zeros(len(phrases), np.uint64)
    for k in range(phrases.shape[1] - 1, 0, -1):
        shift = mixed(shift + phrases[:, k] + np.uint64(k))
    found = phrases.copy()
    found[:, 0] = phrases[:, 0] - shift if back else phrases[:, 0] + shift
    return found


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort permuted phrases and add up the counts of equal ones."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    same = keys[1:, 0] == keys[:-1, 0]
    if (same & (keys[1:] != keys[:-1]).any(axis=1)).any():  # different phrases with one first number
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _flat(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().view(np.int64)))


def phrase_counts(docs: DataFrame, sizes: tuple[int, ...], parts: np.ndarray, blocks: int, least: int = FREQUENT) -> DataFrame:
    """Phrases (words, n) of the given ``sizes`` that occur ``least`` times or more.

    Only phrases whose parts are in the bit field ``parts`` are counted: single
    words for pairs, pairs for longer ones.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {size: [] for size in sizes}

        def block_rows(size: int) -> pa.RecordBatch:
            keys, counts = merged(np.concatenate([k for k, _ in held[size]]), np.concatenate([n for _, n in held[size]]))
            quotients = (keys[:, 0] >> np.uint64(32)).astype(np.int64) * blocks >> 32
            cuts = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1]))
            ends = np.append(cuts, len(keys))
            remainders = pa.ListArray.from_arrays(pa.array(ends * size, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            numbers = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(cuts), size, np.int32)), pa.array(quotients[cuts]), remainders, numbers], ["size", "block", "remainders", "counts"])

        for batch in slices(batches):
            read = read_words(batch)
            ids, pieces = read.ids, read.pieces
            if min(sizes) == 2:
                known = _has(parts, ids)
                pairs = known[1:] & known[:-1]
            else:
                pairs = _has(parts, _pair_keys(ids))
            pairs &= pieces[1:] == pieces[:-1]
            for size in sizes:
                good = pairs.copy()
                for k in range(1, size - 1):
                    good = good[:-1] & pairs[k:] if len(good) else good
                at = np.flatnonzero(good)
                if len(at):
                    rows = permuted(np.stack([ids[at + k] for k in range(size)], axis=1))
                    held[size].append(merged(rows, np.ones(len(rows), np.int64)))
                if sum(len(k) for k, _ in held[size]) > HELD_PHRASES:
                    yield block_rows(size)
                    held[size] = []
        for size in sizes:
            if held[size]:
                yield block_rows(size)

    def merge(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        keys = table.column("remainders").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, size)
        keys, counts = merged(keys, table.column("counts").combine_chunks().flatten().to_numpy())
        kept = counts >= least
        return pa.table({"words": _flat(permuted(keys[kept], back=True)), "n": pa.array(counts[kept])})

    filled = _prepared(docs).select("lang_id", "text").mapInArrow(task, "size int, block bigint, remainders array<bigint>, counts array<bigint>")
    return filled.groupBy("size", "block").applyInArrow(merge, "words array<bigint>, n bigint")


def _pair_keys(ids: np.ndarray) -> np.ndarray:
    return permuted(np.stack([ids[:-1], ids[1:]], axis=1))[:, 0] if len(ids) > 1 else np.empty(0, np.uint64)


def _pair_field(pairs: DataFrame) -> np.ndarray:
    """The bit field of frequent pairs, by their permuted first number."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("words").flatten().to_numpy().view(np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(permuted(rows)[:, 0].view(np.int64))], ["key"])

    return bit_field(pairs.select("words").mapInArrow(task, "key bigint"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, top: int = TOP, least: int = FREQUENT) -> DataFrame:
    """Each language's best phrases of two to four words in ``docs`` (text, lang).

    Punctuation and line ends cut texts into pieces; a phrase lies within one.
    ``a`` is how often it occurs, ``n`` the language's words.  A phrase is cut
    in two where that scores lowest; ``l`` and ``r`` are how often the two parts
    occur, and the score is 2,000,000 * a / (l + r), rounded down.  Phrases that
    mostly occur inside one longer phrase are left out.  ``rank`` orders by
    score, then ``a``, then the phrase.  A null text has no words, and documents
    without a language share ``und``.
    """
    storage_root(docs.sparkSession)
    found = word_counts(docs).checkpoint()
    totals = found.groupBy("lang").agg(F.sum("n").alias("all_words")).checkpoint()
    blocks = 1 + (totals.agg(F.sum("all_words")).first()[0] or 0) // BLOCK_WORDS
    known = found.where(F.col("n") >= least)
    pairs = phrase_counts(docs, (2,), bit_field(known.select(F.col("id").alias("key"))), blocks, least).checkpoint()
    longer = phrase_counts(docs, tuple(range(3, LONGEST + 1)), _pair_field(pairs), blocks, least).checkpoint()

    phrases = pairs.unionByName(longer)
    counts = phrases.unionByName(known.select(F.array("id").alias("words"), "n"))
    size = F.size("words")
    cut = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right")
    )
    part = lambda name, n: counts.select(F.col("words").alias(name), F.col("n").alias(n))
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0))) DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    scored = cut.join(part("left", "l"), "left").join(part("right", "r"), "right").groupBy("words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    covered = longer.select("n", F.explode(spans).alias("words")).groupBy("words").agg(F.max("n").alias("longer"))
    is_covered = 100 * _exact("longer") >= COVERED_PERCENT * _exact("a")
    own = scored.join(covered, "words", "left").where(~F.coalesce(is_covered, F.lit(False)))

    names = known.select("id", "lang", "word")
    placed = own.withColumn("id", F.element_at("words", 1)).join(names.select("id", "lang"), "id")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    ranked = placed.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelled = ranked.select("lang", "words", "a", "cut", F.posexplode("words").alias("at", "id")).join(names.select("id", "word"), "id")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    written = spelled.groupBy("lang", "words", "a", "cut").agg(phrase.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return written.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )


def mine_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language over the whole corpus."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
