"""Joining documents whose sets of word shingles overlap, by 85 % of four-word shingles unless told otherwise.

Documents with equal sets form a class, and only classes are compared.  Two
linked sets share all but a few shingles, so each set must show one of its
rarest few in common with its partner; a hashed fifth of the shingles is enough
to look for it.  Classes that meet there form groups.  For each group the
global shingle order is cut into fragments.  Tasks of their own count the
overlaps in each fragment, and a shuffle adds the counts up for every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.text_arrays import NOT_SPACE, mixed, slices, utf8, word_hashes, words
from crease.sources.sinks import storage_root

SHINGLE_WORDS = 4
PERCENT = 85  # of the union that two linked sets share, at least
SAMPLED = 5  # large sets are searched for by every fifth shingle
SHARED = 127  # shingles that two linked large sets have in common, at least
BLOCK_SETS = 500  # sets compared in one task; larger groups are compared block by block
FRAGMENT = 1_000_000  # shingles, about, that one task counts: its sets' share of one fragment of the global order
COLUMNS = 4096  # different shingles multiplied at once


def shingle_sets(batch: pa.RecordBatch, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's different shingles of ``length`` words; a shorter text is one shingle."""
    multipliers = mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets, NOT_SPACE)
    hashes = word_hashes(data, found)
    runs = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k, factor in enumerate(multipliers):
        runs += hashes[k : k + len(runs)] * factor
    runs, sets = mixed(runs), []
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - start >= length:
            sets.append(np.unique(runs[start : end - length + 1]))
        else:
            own = hashes[start:end] * multipliers[: end - start]
            sets.append(mixed(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start)) if end > start else own)
    return sets


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([int(mixed(x.sum(keepdims=True)).view(np.int64)[0]) if len(x) else None for x in sets], pa.int64())


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(x) for x in arrays]))
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def signatures(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: the size and id of its shingle set, and the shingles by which partners are searched.

    Small sets show all shingles, large ones a hashed part, and those in
    between both; the lowest bit tells the two kinds apart.  ``sampled``
    counts those of the hashed part, ``whole`` the others.
    """
    large = -(-100 * SHARED // percent)

    def shown(own: np.ndarray) -> np.ndarray:
        parts = []
        if len(own) * percent < large * 100:
            parts.append(own & ~np.uint64(1))
        if len(own) >= large:
            parts.append(own[own < np.uint64(2**64 // SAMPLED)] | np.uint64(1))
        return np.unique(np.concatenate(parts))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, length)
            parts = [shown(x) for x in sets]
            sampled = [int((x & np.uint64(1)).sum()) for x in parts]
            counts = [[len(x) for x in sets], [len(x) - k for x, k in zip(parts, sampled, strict=True)], sampled]
            columns = [batch.column("doc_id"), batch.column("text_id"), *(pa.array(c, pa.int64()) for c in counts), _set_ids(sets), _lists(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "n", "whole", "sampled", "set_id", "shown"])

    return docs.mapInArrow(task, "doc_id bigint, text_id bigint, n bigint, whole bigint, sampled bigint, set_id bigint, shown array<bigint>")


def shared_shingles(shown: DataFrame) -> DataFrame:
    """Rows (set_id, shingle, holders) of the shingles that several sets show, from ``shown`` (set_id, shown), one row each.

    Most shingles stand in one set alone, so they cross the network once, to be counted and kept or dropped there.
    """
    rows = shown.select("set_id", F.explode("shown").alias("shingle"))
    return rows.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("holders > 1")


def candidate_groups(sets: DataFrame, shown: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups (node, root) of sets that may be linked, from ``sets`` (set_id, n, whole, sampled) and ``shown`` (set_id, shown), one row each.

    At 85 %, a set of n shingles misses at most m = 15 % of n in any partner.  So of its
    shown shingles, taken from the rarest on, the first m + 1 hold one in common
    with it.  Shingles that no other set shows are among those m.  Of a hashed
    sample, hardly more than the same 15 % are missed: by Hoeffding's bound,
    the chance of more than the margin on top is below 10^-12.
    """
    kind = F.col("shingle").bitwiseAND(F.lit(1))
    own = Window.partitionBy("set_id", "kind")
    shared = (
        shared_shingles(shown).withColumn("kind", kind)
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .withColumn("rank", F.row_number().over(own.orderBy("holders", "shingle")))
        .join(sets.select("set_id", "n", "whole", "sampled"), "set_id")
        .withColumn("shown", F.when(kind == 1, F.col("sampled")).otherwise(F.col("whole")))
    )
    missable = F.floor(F.col("n") * (100 - percent) / 100)
    sampled = F.floor(F.col("shown") * (100 - percent) / 100 + F.sqrt(F.col("shown") * math.log(1e12) / 2))
    missable = F.when(kind == 1, F.least(missable, sampled)).otherwise(missable)
    prefix = shared.where(F.col("rank") <= missable + 1 - (F.col("shown") - F.col("shared"))).select("set_id", "shingle").checkpoint()
    hubs = prefix.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    return connected_components(prefix.join(hubs, "shingle").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets shares."""
    total = np.zeros((len(sets), len(sets)), np.int32)
    found, order = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = np.bincount(order, minlength=len(found)) > 1
    column = np.cumsum(common) - 1
    owner, order = owner[common[order]], column[order[common[order]]]
    by_column = np.argsort(order, kind="stable")
    cuts = np.searchsorted(order[by_column], np.arange(0, common.sum() + COLUMNS, COLUMNS))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        part = by_column[start:end]
        held = np.zeros((len(sets), min(COLUMNS, int(common.sum()))), np.float32)
        held[owner[part], order[part] % COLUMNS] = 1
        total += (held @ held.T).astype(np.int32)
    return total


def fragment_overlaps(table: pa.Table) -> pa.Table:
    """Overlaps among the sets of one tile within one fragment of the shingle order, a row of counts for each set."""
    table = table.sort_by("set_id")  # all fragments of a tile count its sets in the same order
    lists = table.column("shingles").combine_chunks()
    counts = overlaps(np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]))
    return table.drop_columns(["shingles", "fragment"]).append_column("shared", pa.array([row.tobytes() for row in counts], pa.binary()))


def tile_links(key: tuple, batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Add up the overlaps of a tile's fragments for every pair, and link its sets.

    Each set gets the smallest one it reaches in the tile and its number of linked documents.
    """
    sets, totals = {}, {}
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("set_id", "n", "copies", "block", "shared"))
        for set_id, *facts, shared in zip(*columns, strict=True):
            counts = np.frombuffer(shared, np.int32)
            sets[set_id] = facts
            totals[set_id] = totals[set_id] + counts if set_id in totals else counts
    ids = np.array(sorted(sets))
    sizes, copies, blocks = np.array([sets[i] for i in ids.tolist()]).T
    shared = np.stack([totals[i] for i in ids.tolist()]).astype(np.int64)
    links = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(links, False)
    if key[1].as_py() != key[2].as_py():
        links &= blocks[:, None] != blocks  # pairs within a block are compared in its own tile
    roots = ids
    while True:
        lower = np.minimum(roots, np.where(links, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    yield pa.RecordBatch.from_pydict({"set_id": ids, "root": roots, "links": links @ copies})


def group_links(sampled: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (set_id, root, links) within groups, from one text of each set with its group's ``blocks`` and ``fragments``.

    The shingle order is cut into fragments, each counted in a task of its own
    for every pair of blocks; a second shuffle brings a pair's counts together.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, fragments = shingle_sets(batch, length), batch.column("fragments").to_pylist()
            rows = np.repeat(np.arange(len(sets)), fragments)
            bounds = [np.array([k * 2**64 // n for k in range(1, n)], np.uint64) for n in fragments]
            parts = [part for own, at in zip(sets, bounds, strict=True) for part in np.split(own, np.searchsorted(own, at))]
            number = pa.array(np.concatenate([np.arange(n) for n in fragments]), pa.int64())
            yield batch.drop_columns(["text", "fragments"]).take(pa.array(rows)).append_column("fragment", number).append_column("shingles", _lists(parts))

    fields = "set_id bigint, n bigint, copies bigint, group bigint, blocks bigint, block bigint"
    parts = sampled.select("text", "fragments", *(f.split()[0] for f in fields.split(", "))).mapInArrow(cut, f"{fields}, fragment bigint, shingles array<bigint>")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    tiles = parts.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    counted = "set_id bigint, n bigint, copies bigint, group bigint, block bigint, low bigint, high bigint, shared binary"

    def count(table: pa.Table) -> pa.Table:
        return fragment_overlaps(table)

    def link(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tile_links(key, batches, percent)

    partial = tiles.groupBy("group", "low", "high", "fragment").applyInArrow(count, counted)
    return partial.groupBy("group", "low", "high").applyInArrow(link, "set_id bigint, root bigint, links bigint")


def linked_rows(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs``: its id, a hash of its text, its shingles and links, and the ``first`` row of its component.

    ``first`` (no_id, doc_id, text_id) has the smallest id, and of several texts
    under it the one with the smallest hash.  It is null for texts without words.
    """
    storage_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id"))
    signed = signatures(texts, length, percent)
    rows = signed.drop("shown").checkpoint()  # the shingles shown are too many to store
    classes = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")).alias("first"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_id", "doc_id")).alias("sample"), *(F.first(c).alias(c) for c in ("n", "whole", "sampled"))
    ).checkpoint()
    groups = candidate_groups(classes, signed.where("set_id IS NOT NULL").select("set_id", "shown").dropDuplicates(["set_id"]), percent)
    members = groups.select(F.col("node").alias("set_id"), F.col("root").alias("group")).unionByName(
        groups.select(F.col("root").alias("set_id"), F.col("root").alias("group")).distinct()
    )
    grouped = classes.join(members, "set_id")
    # a tile holds the sets of two blocks; each of its fragments has about FRAGMENT shingles
    blocks = grouped.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"), F.sum("n").alias("shingles")).select(
        "group", "blocks", F.ceil(F.col("shingles") * F.least("blocks", F.lit(2)) / F.col("blocks") / FRAGMENT).alias("fragments")
    )
    chosen = grouped.join(blocks, "group").select(
        "sample.*", "set_id", "n", "copies", "group", "blocks", "fragments", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")
    )
    same_text = (texts["text_id"] == chosen["text_id"]) & texts["doc_id"].eqNullSafe(chosen["doc_id"])
    sampled = texts.join(chosen, same_text).drop(texts["doc_id"], texts["text_id"], chosen["doc_id"], chosen["text_id"])
    links = group_links(sampled.dropDuplicates(["set_id"]), length, percent).checkpoint()

    roots = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    linked = classes.select("set_id", "first", "copies").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = linked.groupBy("root").agg(F.min("first").alias("first"))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = linked.drop("first").join(named, "root").join(counts, "set_id", "left").select(
        "set_id", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(known, "set_id", "left").select(
        "doc_id", "text_id", F.col("n").alias("n_shingles"), "first", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): shingles, component and number of linked documents.

    Documents are linked if they share ``percent`` % of their shingles of
    ``length`` words.  ``component_id`` is the smallest id that links lead to,
    the document's own included.  Texts without words link with nothing, null
    texts neither.  A repeated id keeps its rows; rows without an id take part,
    but no component is named after them.
    """
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id")
    return linked_rows(docs, length, percent).select("doc_id", "n_shingles", component, "n_links")


def join_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal documents over the whole corpus."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def without_similar(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id.

    A row without an id stays where no member of its component has one.  Rows
    are told apart by id and text, so others under the same id, or without
    one, are judged on their own.  Texts without words all stay.
    """
    linked = linked_rows(docs, length, percent).where("first IS NOT NULL")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    found = linked.groupBy("doc_id", "text_id").agg(F.first(is_first).alias("is_first"), F.count(F.lit(1)).alias("copies"))
    changed = found.where("NOT is_first OR copies > 1").checkpoint()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same_row = (F.xxhash64("row.text") == F.col("text_id")) & F.col("row.doc_id").cast("bigint").eqNullSafe(F.col("doc_id"))
    repeated = rows.join(changed.where("is_first"), same_row).dropDuplicates(["doc_id", "text_id"])
    return rows.join(changed, same_row, "left_anti").unionByName(repeated.select("row")).select("row.*")
