"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  Its result is written to the
shared folder and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm.contamination import without_contaminated
from crease.llm.line_dedup import without_shared_lines
from crease.llm.ngram_join import without_similar
from crease.llm.packing import pack_documents, read_tokenizer
from crease.llm.quality_rules import without_rejected
from crease.sources.sinks import new_table_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return without_rejected(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many sites share, and documents that had nothing else."""
    return without_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: texts that share 80 % of their five-word shingles."""
    return without_similar(docs, length=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
