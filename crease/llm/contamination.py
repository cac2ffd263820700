"""Benchmark passages in a corpus, found with a positional inverted index.

The index is a table of segments.  A segment covers the documents of one slice
of text and holds, for every indexed term, the positions where it stands.  A
phrase is found by taking the postings of its rarest term in the segment and
looking up each other term at its own offset, all phrases at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.text_arrays import ALPHANUMERIC, slices, utf8, word_hashes, words
from crease.sources.sinks import storage_root

WINDOW_WORDS = 13
NEARBY_WORDS = 20
BLOCK_BYTES = 1 << 20  # benchmark text searched for at once; more of it is searched block by block

_SEGMENT = "segment bigint, doc_ids array<bigint>, text_ids array<bigint>, lengths array<int>, terms binary, counts binary, postings binary"
_MATCHES = "segment bigint, ordinal int, item string, hits array<int>"


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def build_index(docs: DataFrame) -> DataFrame:
    """Index the words of ``docs`` (doc_id, text): runs of ASCII digits, letters and non-ASCII characters.

    ``text_ids`` are hashes of the texts, ``lengths`` are the documents' words; ``terms``, in order, have
    ``counts`` postings each, which are word numbers in the segment.  Store the
    table to search it more than once.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            found = words(data, offsets, ALPHANUMERIC)
            terms = word_hashes(data, found)
            # one free number between documents keeps phrases inside them
            numbers = np.arange(len(terms)) + np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            order = np.argsort(terms, kind="stable")
            terms, counts = np.unique(terms, return_counts=True)
            columns = (terms, "<u8"), (counts, "<i4"), (numbers[order], "<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment]),
                    pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([batch.column("text_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(found.first)], pa.list_(pa.int32())),
                    *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in columns),
                ],
                _names(_SEGMENT),
            )
            segment += 1

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id")).mapInArrow(task, _SEGMENT)


class Phrases:
    """The different word windows of benchmark items, by length, and the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        data, offsets = utf8(pa.array([text for _, text in items], pa.string()))
        found = words(data, offsets, ALPHANUMERIC)
        terms = word_hashes(data, found)
        holders: dict[tuple[int, ...], set[str]] = {}
        for (item, _), start, end in zip(items, found.first[:-1], found.first[1:], strict=True):
            for at in range(start, max(start + 1, end - window + 1)) if end > start else ():
                holders.setdefault(tuple(terms[at : min(end, at + window)].tolist()), set()).add(item)
        self.by_length = []
        for length in sorted({len(x) for x in holders}):
            own = [x for x in holders if len(x) == length]
            self.by_length.append((np.array(own, np.uint64), [sorted(holders[x]) for x in own]))


def _occurrences(windows: np.ndarray, keys: np.ndarray, lists: tuple, near: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (window, word number): exact occurrences, or with ``near`` the rarest terms that have all others close by.

    ``keys`` are the segment's postings as term rank * 2^32 + word number, in
    order; ``lists`` the terms and where the postings of each begin.
    """
    terms, first = lists
    ranks = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    sizes = np.where(terms[ranks] == windows, np.diff(first)[ranks], 0)
    alive = np.flatnonzero(sizes.min(axis=1) > 0)
    ranks, order = ranks[alive], np.argsort(sizes[alive], axis=1, kind="stable")
    rows = np.arange(len(alive))
    rarest = ranks[rows, order[:, 0]]
    counts = np.diff(first)[rarest]
    row = np.repeat(rows, counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[rarest][row]
    start = (keys[at] & 0xFFFFFFFF) - (order[row, 0] if near is None else 0)
    row, start = row[start >= 0], start[start >= 0]
    for k in range(1, windows.shape[1]):
        offset = order[row, k]
        base = ranks[row, offset] << 32
        if near is None:
            sought = base + start + offset
            at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            held = keys[at] == sought
        else:
            at = np.minimum(np.searchsorted(keys, base + np.maximum(0, start - near)), len(keys) - 1)
            held = (keys[at] >= base + np.maximum(0, start - near)) & (keys[at] <= base + start + near)
        row, start = row[held], start[held]
    return alive[row], start


def search(index: DataFrame, phrases: Phrases, nearby: int = NEARBY_WORDS) -> DataFrame:
    """Find ``phrases`` in the documents of ``index``.

    One row per document and item of which some phrase has all its words within
    ``nearby`` words of its rarest one, in any order.  ``hits`` are the numbers
    of the document's words inside exact occurrences, if there are any.
    """

    def found_in(row: dict) -> Iterator[tuple]:
        terms, counts = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["counts"], "<i4")
        if not len(terms):
            return
        first = np.append(0, np.cumsum(np.array(row["lengths"]) + 1))
        lists = terms, np.append(0, np.cumsum(counts))
        keys = (np.repeat(np.arange(len(terms)), counts) << 32) + np.frombuffer(row["postings"], "<i4")
        hits: dict[tuple[int, str], list[np.ndarray]] = {}
        for windows, holders in phrases.by_length:
            for near in (None, nearby):
                which, at = _occurrences(windows, keys, lists, near)
                ordinal = np.searchsorted(first, at, "right") - 1
                if near is not None:  # one entry per document and window tells enough
                    pairs = np.unique(np.stack([which, ordinal]), axis=1)
                    which, ordinal, at = *pairs, None
                covered = None if at is None else (at - first[ordinal])[:, None] + np.arange(windows.shape[1])
                for i, (w, d) in enumerate(zip(which.tolist(), ordinal.tolist(), strict=True)):
                    for item in holders[w]:
                        own = hits.setdefault((d, item), [])
                        if covered is not None:
                            own.append(covered[i])
        for (d, item), own in hits.items():
            yield row["segment"], d, item, np.unique(np.concatenate(own)).tolist() if own else []

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32())]
        for batch in batches:
            for i in range(batch.num_rows):
                rows = list(found_in(batch.slice(i, 1).to_pylist()[0]))
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _names(_MATCHES))

    return index.drop("doc_ids", "text_ids").mapInArrow(task, _MATCHES)


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Iterator[Phrases]:
    """The items' phrases in blocks of bounded size.  Items without id, text or words have none."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // block_bytes
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield Phrases([(r.item_id, r.text) for r in block.distinct().collect()], window)


def contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How much of each document lies inside benchmark passages of 13 words, or whole shorter items.

    One row per row of ``docs``: a hash of its text, word and hit counts, the items found (ids in
    string order), the items whose words stand close together in any order,
    and whether at least a twentieth of the words are hit.  A null text has no
    words.  Documents without an id or with a repeated one keep their own rows.
    The benchmark is searched for in blocks of about ``block_bytes``; Spark's
    driver never holds more than one of them.
    """
    storage_root(docs.sparkSession)
    index = build_index(docs).checkpoint()
    found = [search(index, block).checkpoint() for block in benchmark_blocks(benchmark, block_bytes=block_bytes)]
    matches = reduce(DataFrame.unionByName, found)
    items = F.array_sort(F.collect_set(F.when(F.size("hits") > 0, F.col("item"))))
    hit = matches.groupBy("segment", "ordinal").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("bigint").alias("n_hit"),
        items.alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"),
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_ids", "lengths")).alias("ordinal", "doc")).select(
        "segment", "ordinal", "doc.doc_ids", "doc.text_ids", F.col("doc.lengths").cast("bigint").alias("n_words")
    )
    none = F.array().cast("array<string>")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hit, ["segment", "ordinal"], "left").select(
        F.col("doc_ids").alias("doc_id"), F.col("text_ids").alias("text_id"), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the stored benchmark, with a digest of the items found."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return contamination(read("documents"), read("benchmark")).select(
        "doc_id", "n_words", F.col("n_hit").cast("bigint"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones.  Each row is judged by its own text, whatever its id."""
    found = contamination(docs, benchmark).where("contaminated").select("text_id").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(found, F.xxhash64("row.text") == F.col("text_id"), "left_anti").select("row.*")
