"""The input tables of the league archive and the correction tables.

``LeagueTables`` opens the landed-files table and the six small correction
tables from one folder of Parquet files.  Correction tables are read as
declared and reduced to one row per key (their rows may repeat).

They are not marked for broadcast.  Spark's planner broadcasts a join side
whose estimated size (from the Parquet file sizes) is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the choice with the sizes measured at run time; a correction table that grew
past the threshold would be joined with a shuffle instead.  That is a size
check with a fallback, done without running a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRECTION_TABLES = (
    "playoff_numbers",
    "abandoned_fixtures",
    "name_aliases",
    "excluded_sources",
    "venue_city_fixes",
    "date_fixes",
)


@dataclass
class Corrections:
    """The correction tables, each reduced to one row per key."""

    playoff_numbers: DataFrame
    abandoned_fixtures: DataFrame
    name_aliases: DataFrame
    excluded_sources: DataFrame
    venue_city_fixes: DataFrame
    date_fixes: DataFrame

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Corrections":
        return cls(
            playoff_numbers=frames["playoff_numbers"]
            .select(
                F.col("season").cast("int").alias("season"),
                F.col("match_date").cast("string").alias("match_date"),
                F.col("match_number").cast("int").alias("match_number"),
            )
            .dropDuplicates(["season", "match_date"]),
            abandoned_fixtures=frames["abandoned_fixtures"]
            .select(
                F.col("season").cast("int").alias("season"),
                F.col("source_number").cast("int").alias("source_number"),
                F.col("match_date").cast("string").alias("match_date"),
                F.col("city").cast("string").alias("city"),
                F.col("venue").cast("string").alias("venue"),
                F.col("team_1").cast("string").alias("team_1"),
                F.col("team_2").cast("string").alias("team_2"),
            )
            .dropDuplicates(["season", "source_number"]),
            name_aliases=frames["name_aliases"].select(
                F.col("rule_order").cast("int").alias("rule_order"),
                F.col("target").cast("string").alias("target"),
                F.col("pattern").cast("string").alias("pattern"),
                F.col("replacement").cast("string").alias("replacement"),
            ),
            excluded_sources=frames["excluded_sources"]
            .select(
                F.col("kind").cast("string").alias("kind"),
                F.col("season").cast("int").alias("season"),
                F.col("source_file").cast("string").alias("source_file"),
                F.col("match_number").cast("int").alias("match_number"),
            )
            .distinct(),
            venue_city_fixes=frames["venue_city_fixes"]
            .select(
                F.col("season").cast("int").alias("season"),
                F.col("venue").cast("string").alias("venue"),
                F.col("city").cast("string").alias("city"),
            )
            .dropDuplicates(["season", "venue"]),
            date_fixes=frames["date_fixes"]
            .select(
                F.col("season").cast("int").alias("season"),
                F.col("from_date").cast("string").alias("from_date"),
                F.col("to_date").cast("string").alias("to_date"),
            )
            .dropDuplicates(["season", "from_date"]),
        )

    def excluded_files(self) -> DataFrame:
        ex = self.excluded_sources
        return ex.where((F.col("kind") == "file") & F.col("source_file").isNotNull()).select("source_file").distinct()

    def excluded_matches(self) -> DataFrame:
        ex = self.excluded_sources
        return (
            ex.where((F.col("kind") == "match") & F.col("match_number").isNotNull())
            .select("season", F.col("match_number").alias("match"))
            .distinct()
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class LeagueTables:
    """Landed match files and correction tables stored as Parquet in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._corrections: Corrections | None = None

    def match_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "match_files").select(
            F.col("file_name").cast("string").alias("file_name"),
            F.col("modified").cast("timestamp").alias("modified"),
            F.col("content").cast("string").alias("content"),
        )

    def match_file_bytes(self) -> int:
        """Stored size of the landed files."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/match_files.parquet")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """A summary of the input files: per table, file count, total bytes and latest change.

        It takes two calls to the file system for each table, however many
        files there are.  Files that Spark or a copy replaces change it.
        """
        hadoop = self.spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for name in ("match_files",) + CORRECTION_TABLES:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/{name}.parquet")
            files = path.getFileSystem(hadoop)
            total, changed = files.getContentSummary(path), files.getFileStatus(path).getModificationTime()
            parts.append(f"{name}:{total.getFileCount()}:{total.getLength()}:{changed}")
        return ";".join(parts)

    def corrections(self) -> Corrections:
        """The correction tables, reduced to one row per key and cached.

        They are a few rows each and are joined by every cleaning step, so
        the reduction runs once; a lost cache block is recomputed from the
        files.
        """
        if self._corrections is None:
            frames = {name: read_table(self.spark, self.folder, name) for name in CORRECTION_TABLES}
            reduced = Corrections.from_frames(frames)
            for name in CORRECTION_TABLES:
                getattr(reduced, name).cache()
            self._corrections = reduced
        return self._corrections
