"""Splitting a corpus into shards that are level in bytes, tokens and rows at once.

Documents with the same text form a group and go to one shard.  Placing a group
is vector bin packing: it goes where the dot product of its size with what each
shard still has room for is highest.  Heavy groups are few, so one pass places
them; the many light ones are dealt to tasks, each of which fills its share of
the room that is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.sources.sinks import storage_root

SHARDS = 16
HEAVY_SHARE = 64  # a group above 1/64 of a shard in any measure is heavy: at most 3 * 64 * shards of them
PART_SHARE = 8  # a group larger than a shard is cut into parts of about 1/8 of a shard
GROUPS_PER_TASK = 5_000
ROWS_PER_CHUNK = 100_000

_SIZES = ["size", "tokens", "n"]


def place(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Place items, largest first, where they fit the residual capacities ``room`` (shards x measures) best.

    Measures count in shares of a shard's mean room.  The first one, bytes, is
    kept: shards without room for an item's bytes are passed over while another
    has it.  A shard overfull in another measure only counts as less fitting.
    """
    scale = np.maximum(room.mean(axis=0), 1e-9)
    sizes, room = sizes / scale, room / scale
    chosen = np.empty(len(sizes), np.int32)
    for item in np.argsort(-sizes[:, 0], kind="stable"):
        fit = room @ sizes[item]
        full = room[:, 0] < sizes[item, 0]
        if full.all():
            fit = room[:, 0]
        else:
            fit[full] = -np.inf
        shard = int(np.argmax(fit))
        chosen[item] = shard
        room[shard] -= sizes[item]
    return chosen


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard and a gapless slot in it.

    ``size`` is the text's bytes plus one; a null text is empty.  Rows with
    equal texts share a shard unless together they exceed one; then they are
    cut by a hash of their id.  The shards' sizes come out nearly equal, and
    their tokens (words between spaces) and rows close to it.
    """
    storage_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("bigint").alias("tokens"),
        F.unhex(F.md5(text)).alias("group"),
    ).checkpoint()
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")]
    total = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("size", "tokens")), F.count(F.lit(1)).alias("n")).first()
    capacity = np.array([total[c] for c in _SIZES], float) / shards

    groups = rows.groupBy("group").agg(*sums)
    over = lambda share: " OR ".join(f"{c} > {max(1.0, x / share)}D" for c, x in zip(_SIZES, capacity, strict=True))
    heavy_groups = groups.where(over(HEAVY_SHARE))
    parts = F.when(F.expr(over(1)), F.ceil(F.greatest(*(F.col(c) / max(1.0, x) for c, x in zip(_SIZES, capacity, strict=True))) * PART_SHARE)).otherwise(1)
    heavy = F.broadcast(heavy_groups.select("group", parts.cast("int").alias("parts")))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", "size", F.monotonically_increasing_id()), F.col("parts"))).otherwise(0)
    # stored because the parts of a cut group must stay as they were counted
    heavy_rows = rows.join(heavy, "group").withColumn("part", part.cast("int")).drop("parts").checkpoint()
    placed = heavy_rows.groupBy("group", "part").agg(*sums).toPandas().sort_values(["group", "part"])
    room = np.repeat(capacity[None, :], shards, axis=0)
    placed["shard"] = place(placed[_SIZES].to_numpy(float), room.copy())
    np.subtract.at(room, placed["shard"].to_numpy(), placed[_SIZES].to_numpy(float))

    light = groups.where(f"NOT ({over(HEAVY_SHARE)})")
    tasks = 1 + (total["n"] // GROUPS_PER_TASK)

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = pdf[_SIZES].to_numpy(float)
        share = sizes.sum(axis=0) / np.maximum(room.sum(axis=0), 1e-9)
        return pd.DataFrame({"group": pdf["group"], "shard": place(sizes, room * share)})

    dealt = light.withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks)))
    light_shards = dealt.groupBy("task").applyInPandas(fill, "group binary, shard int")
    heavy_shards = docs.sparkSession.createDataFrame(placed[["group", "part", "shard"]], "group binary, part int, shard int")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    sharded = rows.join(light_shards, "group").select(columns).unionByName(
        heavy_rows.join(F.broadcast(heavy_shards), ["group", "part"]).select(columns)
    )
    return with_slots(sharded, 1 + total["n"] // ROWS_PER_CHUNK)


def with_slots(sharded: DataFrame, chunks: int) -> DataFrame:
    """Number the rows of each shard from 0, chunk by chunk, so that no task sorts a whole shard."""
    chunked = sharded.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks))).checkpoint()
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    numbered = chunked.withColumn("own", own).join(offsets, ["shard", "chunk"])
    return numbered.withColumn("slot", F.col("own") + F.col("offset")).drop("own", "offset", "chunk")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
