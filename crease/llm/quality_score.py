"""A text-quality classifier on random-indexing word vectors.

Every hashed word has a fixed sparse random index vector.  Its word vector is
the sum of its neighbours' index vectors over the whole corpus.  A document is
the mean of its words' vectors and of their products with the next word's, and a small network with one hidden layer turns
that into a probability, which a temperature fitted on held-back rows calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.text_arrays import slices, token_words, utf8, word_hashes

BUCKETS = 1 << 14  # hashed vocabulary: bounds the word vectors whatever the corpus holds
DIMENSIONS = 32
NONZERO = 4  # entries of an index vector
TRAINING_ROWS = 20_000  # labelled documents that the network learns from, at most
HIDDEN = 32
POOLED_BYTES = 1 << 18  # text whose word vectors are held at once
KEPT_FROM = 0.7
_COMMON = 1e-3  # words above this share of all words weigh less and less

_SUMS = [f"v{k}" for k in range(DIMENSIONS)]


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the places of its nonzero entries, and their signs."""
    rng = np.random.default_rng(7)
    places = np.argsort(rng.random((BUCKETS, DIMENSIONS)), axis=1)[:, :NONZERO]
    return places, rng.choice([-1, 1], (BUCKETS, NONZERO))


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a slice, and each row's first word."""
    data, offsets = utf8(batch.column("text"))
    found = token_words(data, offsets)
    return (word_hashes(data, found) % np.uint64(BUCKETS)).astype(np.int64), found.first


def word_sums(docs: DataFrame) -> DataFrame:
    """Per bucket the number of its words in ``docs`` and the sum of their neighbours' index vectors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        sums, counts = np.zeros(BUCKETS * DIMENSIONS), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            ids, first = _buckets(batch)
            counts += np.bincount(ids, minlength=BUCKETS)
            joined = np.ones(len(ids), bool)
            joined[first[first < len(ids)]] = False  # no neighbour across documents
            right = np.flatnonzero(joined)
            for word, neighbour in ((ids[right], ids[right - 1]), (ids[right - 1], ids[right])):
                for k in range(NONZERO):
                    at = word * DIMENSIONS + places[neighbour, k]
                    sums += np.bincount(at, signs[neighbour, k], BUCKETS * DIMENSIONS)
        seen = np.flatnonzero(counts)
        table = sums.reshape(BUCKETS, DIMENSIONS)[seen].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[seen], *table.T)], ["bucket", "n", *_SUMS])

    schema = ", ".join(f"{c} bigint" for c in ("bucket", "n", *_SUMS))
    partial = docs.select(F.col("text").cast("string")).mapInArrow(task, schema)
    return partial.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("n", *_SUMS)))


def word_vectors(sums: DataFrame) -> np.ndarray:
    """Unit word vectors by bucket, weighted down for common words; the table has at most BUCKETS rows."""
    rows = sums.toPandas()
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(rows):
        vectors = rows[_SUMS].to_numpy(float)
        vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
        table[rows["bucket"]] = vectors * (_COMMON / (_COMMON + rows[["n"]].to_numpy() / rows["n"].sum()))
    return table


def document_vectors(batch: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each row, and the mean product of two neighbours, which tells repeated words.

    A text without words has zeros.
    """
    ids, first = _buckets(batch)
    own = vectors[ids]
    both = np.zeros((len(ids) + 1, 2 * vectors.shape[1]), np.float32)
    both[:-1, : vectors.shape[1]] = own
    both[1:-1, vectors.shape[1] :] = own[1:] * own[:-1]
    both[first[:-1], vectors.shape[1] :] = 0
    counts = np.diff(first)[:, None]
    return np.where(counts > 0, np.add.reduceat(both, first[:-1]), 0).astype(float) / np.maximum(1, counts)


class Network(NamedTuple):
    """One hidden layer; ``temperature`` divides the last layer's output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum(0, (x - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.003) -> Network:
    """Train by Adam on four fifths of the rows and fit the temperature on the rest.

    Without rows every probability is one half; with one label only, it nears that label.
    """
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
    if not len(y):
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), layers)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(x[used].mean(0), x[used].std(0) + 1e-6, layers)
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            inputs = (x[rows] - net.mean) / net.scale
            hidden = np.maximum(0, inputs @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows, None]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for i, g in enumerate((inputs.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                layers[i] -= rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if not len(held):
        return net
    logits = net.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean()
    return net._replace(temperature=min(np.geomspace(0.25, 8, 60), key=loss))


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) from 0 to 1, learning from ``labels`` (doc_id, quality 0 or 1).

    Word vectors gather all documents; the network learns from at most ``rows``
    labelled ones, chosen by hash.  Only texts are inputs.  Null and empty
    texts score as texts without words, and labels without an id or a value
    are left out.
    """
    vectors = word_vectors(word_sums(docs))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, POOLED_BYTES):
            x = document_vectors(batch, vectors)
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], ["quality", "x"])

    sample = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(pooled, "quality double, x array<double>").toPandas()
    x = np.array(sample["x"].tolist()).reshape(-1, 2 * DIMENSIONS)
    network = fit_network(x, sample["quality"].to_numpy(float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, POOLED_BYTES):
            score = network.probability(document_vectors(batch, vectors))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(scored, "doc_id bigint, score double")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts of a corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out to measure them."""
    held_out = in_fold(4, 2)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
