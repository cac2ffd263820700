"""Removal of lines that spread over many sites, and of repeated passages.

For each line a HyperLogLog sketch gathers the sites that show it.  Sketches
merge as they are aggregated, so a line on a third of all pages costs no more
than another.  Lines whose estimate lies near the limit are counted exactly.
A passage repeats as soon as its smallest and largest document differ, which
needs no count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.sinks import storage_root

SITES = 10  # a line on so many sites is boilerplate
PASSAGE_WORDS = 50  # a longer line is a passage, which nobody writes twice: a second document repeats it
SKETCH_BITS = 10  # standard error about 3 %
MARGIN = 0.12  # estimates this close to the limit are settled by exact counts


def boilerplate(lines: DataFrame) -> DataFrame:
    """Of ``lines`` (doc_id, site, line, passage) the repeated passages and the lines on SITES sites or more, with their first document.

    Both results are stored: a join with a stored table can split a line that a
    third of all documents show, one with an aggregate in the same stage cannot.
    """
    several = (F.min("doc_id") < F.max("doc_id")) | (F.count("doc_id") < F.count(F.lit(1)))  # rows without an id count as one more
    found = lines.groupBy("line").agg(
        F.hll_sketch_agg(F.when(~F.col("passage"), F.col("site")), F.lit(SKETCH_BITS)).alias("sites"),
        F.min("doc_id").alias("first"), (F.first("passage") & several).alias("repeated"),
    )
    spread = found.select("line", "first", "repeated", F.hll_sketch_estimate("sites").alias("sites")).where(
        F.col("repeated") | (F.col("sites") >= SITES * (1 - MARGIN) - 1)
    ).checkpoint()
    clear = F.col("repeated") | (F.col("sites") > SITES * (1 + MARGIN) + 1)
    exact = lines.join(spread.where(~clear).select("line"), "line", "left_semi").groupBy("line").agg(
        F.countDistinct("site").alias("sites"), F.min("doc_id").alias("first")
    )
    return spread.where(clear).select("line", "first").unionByName(exact.where(F.col("sites") >= SITES).select("line", "first")).checkpoint()


def cleaned_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source) as ``row``, its ``clean_text`` and how many lines that lacks.

    Boilerplate lines and repeated passages go.  Each stays in the document
    with the smallest id that has it, so no content is lost.  Lines are compared
    as a whole, by hash; lines without a word stay.  Null texts stay null, and
    documents without a source share one site.  Rows that repeat an id are
    treated alike.
    """
    storage_root(docs.sparkSession)
    own = F.explode(F.array_distinct(F.split(F.col("text").cast("string"), "\n")))
    spaces = F.length("text") - F.length(F.replace("text", F.lit(" ")))
    lines = (
        docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), own.alias("text"))
        .where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "site", F.xxhash64("text").alias("line"), (spaces >= PASSAGE_WORDS).alias("passage"))
    )
    found = lines.select("doc_id", "line").join(boilerplate(lines), "line").where(~F.col("doc_id").eqNullSafe(F.col("first")))
    removed = found.groupBy(F.col("doc_id").alias("removed_from")).agg(F.collect_set("line").alias("removed"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("removed_from")) & F.col("removed").isNotNull(), "left")
    text = F.col("row.text").cast("string")
    parts = F.split(text, "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("removed", F.xxhash64(line)))
    return joined.select(
        "row",
        F.when(F.col("removed").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("clean_text"),
        F.coalesce(F.when(F.col("removed").isNotNull(), F.size(parts) - F.size(kept)), F.lit(0)).alias("removed_lines"),
    )


def _with_clean_text(docs: DataFrame) -> list[Column]:
    return [F.col("clean_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with their clean texts; ``removed_lines`` counts what is gone, in place of any input column of that name."""
    own = [c for c, name in zip(_with_clean_text(docs), docs.columns, strict=True) if name != "removed_lines"]
    return cleaned_rows(docs).select(*own, "removed_lines")


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their clean texts, without those that had nothing else."""
    some_left = (F.col("removed_lines") == 0) | F.col("clean_text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned_rows(docs).where(some_left).select(*_with_clean_text(docs))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sites share and the passages that others repeat."""
    return without_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
