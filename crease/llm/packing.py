"""Packing documents into training windows beside their lexical neighbours.

Documents are first ordered by the rarest terms that they share with others, so
that related ones come together from all over the corpus.  Every task cuts its
stretch of that order into shards of bounded size.  A shard has its own BM25
inverted index over token ids.  A seed document opens a window, the index ranks
the unused documents against it, and they fill the window in that order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.text_arrays import slices, utf8
from crease.llm.word_tokens import TextEncoder
from crease.sources.sinks import storage_root

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 1_000_000
PLACED_BY = 3  # terms that place a document; the second and third split what a frequent first one gathers
_K1, _B = 1.2, 0.75

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class LexicalIndex:
    """BM25 postings of one shard: for each term the items that hold it and its weight there."""

    def __init__(self, items: list[np.ndarray]) -> None:
        lengths = np.array([len(x) for x in items])
        self.size = len(items)
        keys = np.concatenate(items).astype(np.int64) * self.size + np.repeat(np.arange(self.size), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.items = keys // self.size, keys % self.size
        self.terms, self.first = np.unique(terms, return_index=True)
        self.first = np.append(self.first, len(terms))
        held = np.diff(self.first)
        rarity = np.maximum(0, np.log((self.size - held + 0.5) / (held + 0.5)))
        norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        self.weights = np.repeat(rarity, held) * counts * (_K1 + 1) / (counts + norm[self.items])
        order = np.argsort(self.items, kind="stable")
        self.own, self.own_first = order, np.searchsorted(self.items[order], np.arange(self.size + 1))
        self.term_of = np.repeat(np.arange(len(held)), held)

    def ranked(self, item: int) -> np.ndarray:
        """Other items by their score for the item's terms, best first."""
        own = self.own[self.own_first[item] : self.own_first[item + 1]]
        terms = self.term_of[own[self.weights[own] > 0]]
        held = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(held)
        postings = np.repeat(self.first[terms] - ends + held, held) + np.arange(ends[-1] if len(ends) else 0)
        scores = np.bincount(self.items[postings], self.weights[postings], self.size)
        scores[item] = 0
        best = np.flatnonzero(scores)
        return best[np.argsort(-scores[best], kind="stable")]


def packed(lengths: np.ndarray, index: LexicalIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Fill windows from the items: yields (item, start, length, sequence, offset).

    The longest unused item is the seed.  Its neighbours that fit are taken
    whole, best first; then the best one left is cut to fill the rest, and its
    remainder stays for later windows.  Without a neighbour, the longest unused
    items take their place, so that only a shard's last window has room left.
    """
    order = np.argsort(-lengths, kind="stable")
    left, taken = lengths.copy(), np.zeros(len(lengths), np.int64)
    sequence = at = 0
    while True:
        while at < len(order) and not left[order[at]]:
            at += 1
        if at == len(order):
            return
        seed, used = order[at], 0

        def put(item: int, room: int) -> tuple[int, int, int, int, int]:
            n = min(int(left[item]), room)
            row = (int(item), int(taken[item]), n, sequence, window - room)
            left[item] -= n
            taken[item] += n
            return row

        row = put(seed, window)
        yield row
        used = row[2]
        if used < window:
            near = index.ranked(seed)
            near = near[left[near] > 0]
            for item in near:
                if left[item] <= window - used:
                    row = put(item, window - used)
                    yield row
                    used += row[2]
                    if used == window:
                        break
            rest = iter(near[left[near] > 0])
            behind = at
            while used < window:
                item = next(rest, None)
                if item is None:
                    while behind < len(order) and not left[order[behind]]:
                        behind += 1
                    if behind == len(order):
                        break
                    item = order[behind]
                row = put(item, window - used)
                yield row
                used += row[2]
        sequence += 1


def encoded(docs: DataFrame, tokenizer_json: str, kind: str) -> DataFrame:
    """Rows (doc_id, ids) of ``docs``: each whole text's token ids and its end, as numbers of the NumPy type ``kind``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in slices(batches):
            ids = [x.astype(kind).tobytes() for x in encoder.encode(*utf8(batch.column("text")), END_ID)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(task, "doc_id bigint, ids binary")


def holders(tokens: DataFrame, kind: str, vocabulary: int) -> np.ndarray:
    """How many documents of the whole corpus hold each token id."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                found[np.unique(np.frombuffer(ids, kind))] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    rows = tokens.select("ids").mapInArrow(task, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["id"]] = rows["n"]
    return counts


def placed(tokens: DataFrame, kind: str, held: np.ndarray) -> DataFrame:
    """``tokens`` in the order of the rarest terms that each document shares with another."""
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(np.where(held > 1, held, held.max(initial=0) + 1), kind="stable")] = np.arange(len(held))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for ids in batch.column("ids").to_pylist():
                own = np.sort(rank[np.unique(np.frombuffer(ids, kind))])[:PLACED_BY].tolist()
                places.append(sum(r << 21 * (PLACED_BY - 1 - i) for i, r in enumerate(own)))
            yield batch.append_column("place", pa.array(places, pa.int64()))

    return tokens.mapInArrow(task, "doc_id bigint, ids binary, place bigint").repartitionByRange("place").sortWithinPartitions("place")


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece of a document: its ids (little-endian 32-bit numbers),
    where they start in the document and in the sequence.  A null text is
    empty, and an empty text is its end token alone.  Rows that repeat an id
    are packed one by one.  Sequence ids are unique, not consecutive.
    ``tokenizer_json`` is the content of a ``tokenizers`` file.
    """
    storage_root(docs.sparkSession)
    vocabulary = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), END_ID + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    tokens = encoded(docs, tokenizer_json, kind).checkpoint()
    ordered = placed(tokens, kind, holders(tokens, kind, vocabulary))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(x) for x in ids])
            whole = lengths // window * window
            rows = []
            for item in np.flatnonzero(whole):
                for start in range(0, whole[item], window):
                    rows.append((item, start, window, sequence, 0))
                    sequence += 1
            kept = np.flatnonzero(lengths > whole)
            if len(kept):
                index = LexicalIndex([ids[i][whole[i] :] for i in kept])
                base = sequence
                for item, start, n, seq, offset in packed((lengths - whole)[kept], index, window):
                    rows.append((kept[item], start + whole[kept[item]], n, base + seq, offset))
                    sequence = base + seq + 1
            item, start, n, seq, offset = map(np.array, zip(*rows, strict=True))
            pieces = [ids[i][s : s + k].tobytes() for i, s, k in zip(item, start, n, strict=True)]
            columns = [pa.array([doc_ids[i] for i in item], pa.int64()), start, n, pa.array(pieces, pa.binary()), lengths[item], seq, offset]
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns], names)

        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                own = np.frombuffer(raw, kind).astype("<u4")
                doc_ids.append(doc_id)
                ids.append(own)
                size += len(own)
                if size >= SHARD_TOKENS:
                    yield shard()
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield shard()

    return ordered.select("doc_id", "ids").mapInArrow(task, PIECES)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of packed sequences, with a checksum in place of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
