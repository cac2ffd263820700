"""Near-duplicate documents found with SetSketch registers.

A register holds the minimum of an exponential hash over a document's word
shingles, rounded to a power of BASE and truncated.  Minima merge, and two
documents agree in a register about as often as they share shingles.  Bands of
neighbouring registers bring likely partners together.  Each band's documents
are compared with its first one; where that leaves a band in several parts, the
parts are compared with each other.  The likelihood of all registers together,
given both sizes, dismisses pairs that are surely too different, and the full
sets confirm every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.ngram_join import shingle_sets
from crease.llm.text_arrays import mixed, slices
from crease.sources.sinks import storage_root

SHINGLE_WORDS = 4
PERCENT = 80  # of the union that two linked sets share, at least
BANDS, ROWS = 45, 4  # a pair at 80 % agrees in no band once in 10^10 times
BASE = 1.001
LEVELS = 2**16 - 2
SURE = 23.0  # a pair is dismissed if its registers are e^23 times likelier at another similarity
TILE_SETS = 400  # sets of each side that one task compares
PAIRS = 20_000  # pairs whose registers are compared at once

_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of sets of 64-bit hashes, one row each; an empty set has zeros.

    The least product of a set's hashes with a register's own factor is a
    uniform minimum; its logarithm turns it into an exponential one.
    """
    found = np.zeros((len(sets), BANDS * ROWS), np.uint16)
    filled = np.flatnonzero([len(x) > 0 for x in sets])
    if len(filled):
        hashes = np.concatenate([sets[i] for i in filled])
        first = np.append(0, np.cumsum([len(sets[i]) for i in filled]))[:-1]
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(hashes * factor, first).astype(float)
            waited = -np.log1p(-np.minimum((least + 1) / 2.0**64, 1 - 2.0**-53))
            found[filled, k] = np.clip(np.floor(1 - np.log(waited) / math.log(BASE)), 0, LEVELS + 1)
    return found


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether each pair of register rows may belong to sets that share ``percent`` % of their union.

    Given both sizes, the similarity decides how often one side's register is
    larger, smaller or equal.  The counts of the three are compared at the
    limit and at the similarity that suits them best.
    """
    larger, smaller = (left > right).sum(axis=-1), (left < right).sum(axis=-1)
    equal = left.shape[-1] - larger - smaller
    share = n_left / (n_left + n_right)
    grid = np.append(np.linspace(0, percent / 100, 41), np.linspace(percent / 100, 1, 11)[1:])
    most = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    best, linked = np.full(larger.shape, -np.inf), np.full(larger.shape, -np.inf)
    for similarity in grid:
        more, fewer = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
        value = larger * np.log(more) + smaller * np.log(fewer) + equal * np.log(np.maximum(1 - more - fewer, 1e-9))
        best = np.maximum(best, value)
        if similarity >= percent / 100:
            linked = np.maximum(linked, value)
    return (linked >= best - SURE) & (100 * most >= percent - 1e-6)


def sketches(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the size, a hash and the registers of its shingle set."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, length)
            rows = registers(sets)
            ids = [int(mixed(x.sum(keepdims=True)).view(np.int64)[0]) if len(x) else None for x in sets]
            columns = [batch.column("doc_id"), batch.column("text_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(ids, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in rows], pa.binary())], ["doc_id", "text_id", "n", "set_id", "registers"])

    return docs.mapInArrow(task, "doc_id bigint, text_id bigint, n bigint, set_id bigint, registers binary")


def _stars(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between each band's first set and its others."""
    hubs = members.groupBy("band").agg(F.min("set_id").alias("hub"))
    pairs = members.join(hubs, "band").where("set_id <> hub").select("set_id", "hub").distinct()
    one, other = (sets.select(F.col("set_id").alias(i), F.col("n").alias(f"n_{i}"), F.col("registers").alias(f"r_{i}")) for i in ("a", "b"))
    both = pairs.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).join(one, "a").join(other, "b")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            size = lambda name: batch.column(name).to_numpy().astype(float)
            if batch.num_rows:
                kept = plausible(read("r_a"), read("r_b"), size("n_a"), size("n_b"), percent)
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    likely = both.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(task, "a bigint, b bigint")
    shingles = lambda i: sets.select(F.col("set_id").alias(i), F.col("shingles").alias(f"s_{i}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    enough = 100 * common >= percent * (F.size("s_a") + F.size("s_b") - common)
    return likely.join(shingles("a"), "a").join(shingles("b"), "b").where(enough).select("a", "b")


def _tile_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the parts of one tile: likely pairs are confirmed until they are in one part."""
    part, ids, left, right = (table.column(c).to_numpy(zero_copy_only=False) for c in ("part", "set_id", "is_left", "is_right"))
    lists = table.column("shingles").combine_chunks()
    sets = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    rows = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(len(ids), -1)
    sizes, found = np.array([len(x) for x in sets], float), []
    open_pairs = left[:, None] & right & (part[:, None] != part)
    open_pairs &= ~(open_pairs.T & np.tri(len(ids), dtype=bool))  # of two orders one is enough
    pairs = np.argwhere(open_pairs)
    for start in range(0, len(pairs), PAIRS):
        one, other = pairs[start : start + PAIRS].T
        likely = plausible(rows[one], rows[other], sizes[one], sizes[other], percent)
        one, other = one[likely], other[likely]
        for k in np.argsort((rows[one] != rows[other]).sum(axis=1), kind="stable"):
            i, j = one[k], other[k]
            if part[i] != part[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    found.append((ids[i], ids[j]))
                    part = np.where(part == part[j], part[i], part)
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _between_parts(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that share a band and are not connected yet.

    The largest part of a band may be huge, so its sets only meet the rest,
    spread over as many tasks as they need.  The rest meet each other as well.
    """
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("root", "set_id"))
    parts = placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("size"))
    bands = parts.groupBy("band").agg(F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("all"), F.count(F.lit(1)).alias("parts"))
    rest = F.col("all") - F.col("main.size")
    split = bands.where("parts > 1 AND all > 2").select(  # two sets were compared already
        "band", F.col("main.part").alias("main"), F.ceil(rest / TILE_SETS).alias("rows"), F.ceil(F.col("main.size") / TILE_SETS).alias("columns")
    )
    own = placed.join(split, "band").withColumn("is_main", F.col("part") == F.col("main"))
    count = F.when(F.col("is_main"), F.col("columns")).otherwise(F.col("rows"))
    block = F.pmod(F.xxhash64("set_id", "band"), count)
    all_rows = F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)
    # a tile has one block of the rest on its left, and one of the rest or of the largest part on its right
    right = F.transform(all_rows, lambda i: F.struct(i.alias("row"), F.when(F.col("is_main"), F.col("rows") + F.col("block")).otherwise(F.col("block")).alias("column")))
    across = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rows") + F.col("columns") - 1), lambda j: F.struct(F.col("block").alias("row"), j.alias("column")))
    cells = F.when(F.col("is_main"), right).otherwise(F.array_distinct(F.concat(right, across)))
    tiles = own.withColumn("block", block).select("band", "set_id", "part", "is_main", "block", "rows", F.explode(cells).alias("tile")).select(
        "band", "set_id", "part", "tile.*",
        (~F.col("is_main") & (F.col("block") == F.col("tile.row"))).alias("is_left"),
        (F.col("tile.column") == F.when(F.col("is_main"), F.col("rows") + F.col("block")).otherwise(F.col("block"))).alias("is_right"),
    ).where(F.col("column") >= F.col("row"))
    full = tiles.join(sets.select("set_id", "registers", "shingles"), "set_id")
    return full.groupBy("band", "row", "column").applyInArrow(lambda table: _tile_links(table, percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its shingles, its component and whether it is kept.

    Documents are linked if they share ``percent`` % of their different
    shingles of ``length`` words; ``component_id`` is the smallest id that links
    lead to, and that document is kept.  A shorter text is one shingle.  Texts
    without words, nulls among them, link with nothing and are kept.  Repeated
    ids keep their rows.  Rows without an id take part, but give their component
    no id unless all of its rows lack one.
    """
    storage_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id"))
    rows = sketches(texts, length).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first")
    classes = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        first, F.first("n").alias("n"), F.first("registers").alias("registers"), F.min(F.struct("text_id", "doc_id")).alias("sample")
    ).checkpoint()
    values = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring(F.col("registers"), k * 2 * ROWS + 1, F.lit(2 * ROWS))))
    bands = classes.select("set_id", F.explode(values).alias("band"))
    members = bands.join(bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "band").select("band", "set_id").checkpoint()

    needed = classes.join(members.select("set_id").distinct(), "set_id").select("set_id", "n", "registers", "sample.*")
    same_text = (texts["text_id"] == needed["text_id"]) & texts["doc_id"].eqNullSafe(needed["doc_id"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = shingle_sets(batch, length)
            ends = pa.array(np.append(0, np.cumsum([len(x) for x in own])), pa.int32())
            shingles = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(own).view(np.int64)))
            yield batch.drop_columns(["text"]).append_column("shingles", shingles)

    chosen = texts.join(needed, same_text).select("text", "set_id", "n", "registers")
    sets = chosen.mapInArrow(full, "set_id bigint, n bigint, registers binary, shingles array<bigint>").dropDuplicates(["set_id"]).checkpoint()

    stars = _stars(members, sets, percent).checkpoint()
    links = stars.unionByName(_between_parts(members, sets, connected_components(stars), percent))
    roots = connected_components(links)
    linked = classes.select("set_id", "first").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = linked.groupBy("root").agg(F.min("first").alias("first"))
    known = linked.drop("first").join(named, "root").select("set_id", F.col("first.doc_id").alias("component"), F.lit(True).alias("has_words"))
    component = F.when(F.col("has_words"), F.col("component")).otherwise(F.col("doc_id"))
    return rows.join(known, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def dedup_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents over the whole corpus."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
