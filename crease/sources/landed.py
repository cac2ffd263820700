"""Landed match files: choosing the current version of each file and parsing it.

A landed file may arrive more than once: the same bytes twice, or a newer
version under the same name.  Of the rows sharing a file name, the one with
the latest ``modified`` time counts, and of those the greatest ``content``.

Documents are parsed once with the declared schema.  A document that is empty
or is not a JSON object is marked unparseable; one that parses but holds a
value of the wrong type keeps all its other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.sources.schema import CORRUPT_COLUMN, DOCUMENT, DOCUMENT_WITH_CORRUPT


def latest_versions(files: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per ``file_name``: the latest ``modified``, then greatest ``content``.

    Written as ``row_number() = 1`` so that Spark limits each name to one row
    on the map side before the shuffle (a partial window group limit), which
    drops repeated landings before they cross the network.  That sorts whole
    texts in the reading tasks too.  With ``slices``, names are dealt into that
    many tasks first, so that the texts a task sorts stay few in a large archive.
    """
    if slices:
        files = files.repartition(slices, "file_name")
    order = Window.partitionBy("file_name").orderBy(F.col("modified").desc_nulls_last(), F.col("content").desc_nulls_last())
    return files.withColumn("_version", F.row_number().over(order)).where(F.col("_version") == 1).drop("_version")


def is_json_name(name: Column) -> Column:
    """True for names ending in ``.json`` (case-sensitive)."""
    return name.endswith(".json")


def _parse_options() -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def parse_documents(latest: DataFrame, *kept: str) -> DataFrame:
    """Parse ``content`` into a ``doc`` struct and flag unusable files.

    Output: ``source_file, modified, parsed, doc`` and the ``kept`` columns.  ``parsed`` is true when the
    whole text is one JSON object.  The parser alone does not tell: it keeps the
    fields it read before a cut and ignores what follows the object.
    """
    raw = F.from_json(F.col("content"), DOCUMENT_WITH_CORRUPT, _parse_options())
    with_raw = latest.select(
        F.col("file_name").alias("source_file"),
        "modified",
        "content",
        *[c for c in kept if c != "content"],
        raw.alias("_raw"),
    )
    content = F.col("content")
    # alone and with a second value behind it: a bracket in the text that closes the array early fails one of the two
    values = lambda end: F.json_array_length(F.concat(F.lit("["), content, F.lit(end)))
    parsed = F.coalesce((values("]") == 1) & (values(",0]") == 2) & content.rlike(r"^\s*\{"), F.lit(False))
    return with_raw.select(
        "source_file",
        "modified",
        parsed.alias("parsed"),
        F.struct(*[F.col(f"_raw.{f.name}").alias(f.name) for f in DOCUMENT.fields]).alias("doc"),
        *kept,
    )


def current_documents(files: DataFrame, slices: int | None = None) -> DataFrame:
    """Parsed current versions of all ``.json`` files (usable or not), in ``slices`` tasks if given."""
    return parse_documents(latest_versions(files.where(is_json_name(F.col("file_name"))), slices))


def landed_files_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed files into the landed-files shape.

    Each file becomes one row: ``file_name`` (the base name), ``modified``
    (the file's modification time) and ``content`` (its whole text, which may
    span many lines).  Only ``*.json`` files are read.
    """
    return (
        spark.read.option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("value").alias("content"),
        )
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of multi-line JSON match files with the declared schema.

    One row per file with the document's fields and ``source_file``.  Empty
    strings in numeric fields read as NULL; the record keeps its other fields.
    """
    return (
        spark.read.schema(DOCUMENT)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .json(path)
        .select(F.col("_metadata.file_name").alias("source_file"), *[F.col(f.name) for f in DOCUMENT.fields])
    )
