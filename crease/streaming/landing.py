"""Continuous ingestion of landed match files with Structured Streaming.

Landed-file rows (``file_name, modified, content``) are read as a file stream.
Every file name is hashed into one of ``buckets`` buckets, and every stored
table here is partitioned by that bucket:

* the landing log holds each micro-batch's files, parsed, under (bucket, batch id);
* bronze tables, the quarantine listing and per-bucket partial aggregates
  hold the current state of the files in each bucket.

A micro-batch parses its own files, once, and appends them to the log.  It then
rebuilds only the buckets it touched: the current version of each file in those
buckets is chosen from the log by the archive's rule (latest ``modified``, then
greatest content), and the columns a table needs are written over those buckets'
partitions.  A re-landed file thus
replaces its earlier rows, an older row arriving late changes nothing, and
the work per batch is proportional to the buckets it touches, not to the
whole archive.  Results that sum over all files (season points, innings
totals) are re-added from the small per-bucket partials, and only the rows
that a batch changed are stored (``RunningTotals``).

Restarts: the stream's checkpoint records which source files each batch
took; a replayed batch overwrites its own log partitions and rebuilds the
same buckets from the log, so a stop at any point neither loses nor repeats
rows.  Every touched bucket is rewritten even when nothing remains in it:
each write carries one placeholder row per touched bucket, which readers skip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import clean, ingest
from crease.operators.match_reports import decided
from crease.sources.landed import is_json_name, latest_versions, parse_documents
from crease.sources.schema import LANDED_FILE
from crease.sources.sinks import bucket_count
from crease.sources.tables import Corrections

BATCH_COLUMN = "landing_batch"
BUCKET_COLUMN = "file_bucket"
PLACEHOLDER_COLUMN = "bucket_placeholder"
DEFAULT_BUCKETS = 64
SLICE_BYTES = 128_000_000


def file_bucket(name: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


class LandingLog:
    """A restartable landing log and the bucket-partitioned tables kept from it."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.log_path = f"{self.root}/landed"
        self.progress_path = f"{self.root}/_progress"

    def source(self, landing_path: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(LANDED_FILE).option("basePath", landing_path.rstrip("/"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{landing_path.rstrip('/')}/{glob}")

    def run(self, stream: DataFrame, refresh: Callable[["LandingLog", list[int], int], None]) -> None:
        """Log every file available now; after each batch refresh the buckets it touched, given with the batch's number."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            files = parse_documents(latest_versions(batch, self.slices(batch)), "content").withColumn(BATCH_COLUMN, F.lit(batch_id))
            files = self.with_bucket(files)
            (
                files.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BUCKET_COLUMN, BATCH_COLUMN)
                .parquet(self.log_path)
            )
            logged = self.spark.read.schema(files.schema).parquet(self.log_path).where(F.col(BATCH_COLUMN) == batch_id)
            # at most `buckets` small values
            touched = sorted(r[0] for r in logged.select(BUCKET_COLUMN).distinct().collect())
            if touched:
                refresh(self, touched, batch_id)

        query = (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", self.progress_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def slices(self, batch: DataFrame) -> int:
        """In how many tasks to sort and parse a batch, so that each holds about ``SLICE_BYTES`` of text."""
        text = batch.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        return max(bucket_count(self.spark), -(-text // SLICE_BYTES))

    # -- stored state ---------------------------------------------------
    def current_files(self, touched: list[int]) -> DataFrame:
        """Current version of each logged file of the touched buckets, parsed (the bucket filter prunes the rest).

        The batch that holds it is found first, from the names, times and texts alone.  A batch logs one
        version of a file, so after a first load there is nothing to choose from, and no document is moved.
        """
        log = self.spark.read.parquet(self.log_path).where(F.col(BUCKET_COLUMN).isin(touched))
        if len(log.select(BATCH_COLUMN).distinct().take(2)) < 2:
            return log.select("source_file", "modified", "parsed", "doc")
        newest = log.groupBy("source_file").agg(F.max_by(BATCH_COLUMN, F.struct("modified", "content")).alias(BATCH_COLUMN))
        return log.join(newest, ["source_file", BATCH_COLUMN]).select("source_file", "modified", "parsed", "doc")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def with_bucket(self, df: DataFrame, name_col: str = "source_file") -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, file_bucket(F.col(name_col), self.buckets))

    def replace_buckets(self, name: str, rows: DataFrame, touched: list[int]) -> None:
        """Overwrite the touched buckets of table ``name`` with ``rows`` (which carry the bucket column)."""
        placeholders = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET_COLUMN} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != BUCKET_COLUMN],
            F.col(BUCKET_COLUMN),
            F.lit(True).alias(PLACEHOLDER_COLUMN),
        )
        (
            rows.withColumn(PLACEHOLDER_COLUMN, F.lit(None).cast("boolean"))
            .unionByName(placeholders)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET_COLUMN)
            .parquet(self.path(name))
        )

    def read(self, name: str, columns: tuple[str, ...], touched: list[int] | None = None) -> DataFrame:
        """A stored table without placeholders, optionally only the touched buckets."""
        df = self.spark.read.parquet(self.path(name))
        if touched is not None:
            df = df.where(F.col(BUCKET_COLUMN).isin(touched))
        df = df.where(F.col(PLACEHOLDER_COLUMN).isNull())
        return df.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c) for c in columns])

    # -- per-bucket rebuilds ----------------------------------------------
    def rebuild_bronze_matches(self, touched: list[int]) -> None:
        files = self.current_files(touched)
        docs = files.where(is_json_name(F.col("source_file")))
        self.replace_buckets("bronze_matches", self.with_bucket(ingest.ingest_matches(docs)), touched)
        quarantine = ingest.validate_documents(files.withColumnRenamed("source_file", "file_name"), docs)
        self.replace_buckets("quarantine", self.with_bucket(quarantine), touched)

    def rebuild_bronze_deliveries(self, touched: list[int]) -> None:
        docs = self.current_files(touched).where(is_json_name(F.col("source_file")))
        self.replace_buckets("bronze_deliveries", self.with_bucket(ingest.ingest_deliveries(docs)), touched)


class RunningTotals:
    """One row of totals per key, kept as the rows that each batch changed.

    A batch first stores its changed rows, then a marker file.  Readers take
    each key's newest row from marked batches, so they see all of a batch or
    none of it, and a stop at any point leaves the table as it was.
    """

    def __init__(self, log: LandingLog, name: str, keys: str, totals: str):
        self.spark = log.spark
        self.keys = [k.split()[0] for k in keys.split(", ")]
        self.changes, self.finished = log.path(name), log.path(f"{name}_finished")
        self.schemas = {self.changes: f"{keys}, total struct<{totals}>", self.finished: "done boolean"}
        for path, schema in self.schemas.items():  # so that there is a table to read before the first batch
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH_COLUMN}=-1")

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schemas[path]}, {BATCH_COLUMN} bigint").parquet(path)

    def _newest(self) -> DataFrame:
        """Each key's ``total``; NULL for keys that are gone."""
        marked = self._stored(self.changes).join(self._stored(self.finished).select(BATCH_COLUMN), BATCH_COLUMN)
        newest = F.max(F.struct(BATCH_COLUMN, "total"))["total"]
        return marked.groupBy(*self.keys).agg(newest.alias("total"))

    def read(self) -> DataFrame:
        return self._newest().where("total IS NOT NULL").select(*self.keys, "total.*")

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's contents.  A batch that was finished before, and is replayed, changes nothing."""
        if not self._stored(self.finished).where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
            return
        kind = self._stored(self.changes).schema["total"].dataType
        new = rows.select(*self.keys, F.struct(*kind.names).cast(kind).alias("total"), F.lit(True).alias("is_new"))
        both = new.unionByName(self._newest().withColumn("is_new", F.lit(False))).groupBy(*self.keys).agg(
            F.max(F.when(F.col("is_new"), F.col("total"))).alias("total"), F.max(F.when(~F.col("is_new"), F.col("total"))).alias("old")
        )
        changed = both.where(~F.col("total").eqNullSafe(F.col("old"))).drop("old")
        changed.write.mode("overwrite").parquet(f"{self.changes}/{BATCH_COLUMN}={batch_id}")
        marker = self.spark.createDataFrame([(True,)], self.schemas[self.finished])
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.finished}/{BATCH_COLUMN}={batch_id}")


def points_partials(log: LandingLog, bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Wins per (bucket, season, canonical winner) of the bucket's current files.

    A file's win depends only on its own document and the correction tables,
    so the partials of separate buckets add up to the league table.
    """
    played = clean.exclude_matches(clean.exclude_files(bronze.where(F.col("season").isNotNull()), corrections), corrections)
    wins = clean.with_alias_rules(played, corrections, "team").select(
        "source_file",
        "season",
        clean.apply_rewrites(F.col("winner"), F.col("_team_rules")).alias("winning_team"),
    ).where(decided("winning_team"))
    return (
        log.with_bucket(wins)
        .groupBy(BUCKET_COLUMN, "season", "winning_team")
        .agg(F.count(F.lit(1)).alias("matches_won"))
    )


def innings_partials(log: LandingLog, bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Per (bucket, match, team, player out): runs and last over of the bucket's silver rows."""
    silver = clean.clean_deliveries(bronze_deliveries, corrections).where(F.col("match_no").isNotNull())
    return (
        log.with_bucket(silver)
        .groupBy(BUCKET_COLUMN, "season", "match_no", F.col("team_batting").alias("team"), "player_out")
        .agg(F.sum("team_runs").alias("runs"), F.max("over").alias("over"))
    )


def ingest_matches_stream(spark: SparkSession, landing_path: str, root: str, glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bronze matches kept current from a landing folder; returns the stored table."""
    log = LandingLog(spark, root, buckets)
    log.run(log.source(landing_path, glob, max_files_per_trigger), lambda log, touched, _: log.rebuild_bronze_matches(touched))
    return log.read("bronze_matches", ingest.BRONZE_MATCH_COLUMNS)


def ingest_deliveries_stream(spark: SparkSession, landing_path: str, root: str, glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bronze deliveries kept current from a landing folder; returns the stored table."""
    log = LandingLog(spark, root, buckets)
    log.run(log.source(landing_path, glob, max_files_per_trigger), lambda log, touched, _: log.rebuild_bronze_deliveries(touched))
    return log.read("bronze_deliveries", ingest.BRONZE_DELIVERY_COLUMNS)


def season_points_stream(spark: SparkSession, landing_path: str, root: str, corrections: Corrections,
                         glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Season points kept current as files land; returns the stored result.

    Per batch: the touched buckets' bronze rows and win partials are rebuilt,
    then the league table is re-added from the partials (one small row per
    bucket, season and team) and its changed rows are stored.
    """

    def refresh(log: LandingLog, touched: list[int], batch_id: int) -> None:
        log.rebuild_bronze_matches(touched)
        bronze = log.read("bronze_matches", ingest.BRONZE_MATCH_COLUMNS, touched)
        log.replace_buckets("points_partials", points_partials(log, bronze, corrections), touched)
        partials = log.read("points_partials", ("season", "winning_team", "matches_won"))
        totals = (
            partials.groupBy("season", "winning_team")
            .agg(F.sum("matches_won").alias("matches_won"))
            .withColumn("points", F.col("matches_won") * 2)
        )
        points.update(totals, batch_id)

    log = LandingLog(spark, root, buckets)
    points = RunningTotals(log, "season_points", "season int, winning_team string", "matches_won: bigint, points: bigint")
    log.run(log.source(landing_path, glob, max_files_per_trigger), refresh)
    return points.read()


def innings_totals_stream(spark: SparkSession, landing_path: str, root: str, corrections: Corrections,
                          glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Innings totals kept current as files land; returns the stored result.

    Files sharing a match key may sit in different buckets, so the partials
    keep each dismissed player apart and the distinct count is taken when
    the partials are added up.
    """

    def refresh(log: LandingLog, touched: list[int], batch_id: int) -> None:
        log.rebuild_bronze_deliveries(touched)
        bronze = log.read("bronze_deliveries", ingest.BRONZE_DELIVERY_COLUMNS, touched)
        log.replace_buckets("innings_partials", innings_partials(log, bronze, corrections), touched)
        partials = log.read("innings_partials", ("season", "match_no", "team", "player_out", "runs", "over"))
        totals = partials.groupBy("season", "match_no", "team").agg(
            F.sum("runs").alias("runs_scored"),
            (F.count_distinct("player_out") - 1).alias("wicket"),
            F.max("over").alias("over"),
        )
        innings.update(totals, batch_id)

    log = LandingLog(spark, root, buckets)
    innings = RunningTotals(
        log, "innings_totals", "season int, match_no int, team string", "runs_scored: bigint, wicket: bigint, over: int"
    )
    log.run(log.source(landing_path, glob, max_files_per_trigger), refresh)
    return innings.read()
