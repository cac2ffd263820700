"""Writing and reading the stored tables.

Tables are Parquet.  Bronze and silver tables are partitioned by ``season``;
``write_season`` replaces one season's partition and leaves the others.
Writes run in parallel, one writer per task; rows are clustered by season
within each task so each task opens few files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stored intermediate tables go below it so that every executor can read
    them.  A local session without one gets a folder below its SQL warehouse
    folder; on a cluster that would be one machine's disk, so it is an error.
    """
    folder = _checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        folder = _checkpoint_dir(spark)
    return folder.rstrip("/")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    return folder or spark.conf.get("spark.checkpoint.dir", None)


def new_table_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the storage root for one stored table."""
    return f"{storage_root(spark)}/crease/{name}-{uuid.uuid4().hex[:12]}"


def write_bronze(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table, partitioned by season."""
    (
        df.sortWithinPartitions("season")
        .write.mode("overwrite")
        .partitionBy("season")
        .format(fmt)
        .save(path)
    )


def write_season(df: DataFrame, path: str, season: int, fmt: str = "parquet") -> None:
    """Replace one season of a table; the others stay as stored.  A season without rows ends up empty."""
    df.where(F.col("season") == season).drop("season").write.mode("overwrite").format(fmt).save(f"{path}/season={season}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, columns: tuple[str, ...], fmt: str = "parquet") -> DataFrame:
    """Read a season-partitioned table back with its columns in their declared order."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c) for c in columns])


def read_season(spark: SparkSession, path: str, season: int, columns: tuple[str, ...], fmt: str = "parquet") -> DataFrame:
    """One season of a partitioned table; the filter prunes the other partitions."""
    return read_partitioned(spark, path, columns, fmt).where(F.col("season") == season)


def read_table(spark: SparkSession, path: str, columns: tuple[str, ...], fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path).select(*columns)


def bucket_count(spark: SparkSession) -> int:
    """Buckets for tables clustered by source file: the session's shuffle width."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(
    df: DataFrame,
    path: str,
    table: str,
    buckets: int,
    by_season: bool,
    fmt: str = "parquet",
) -> None:
    """Replace a table stored at ``path``, hashed into ``buckets`` by ``source_file``.

    The table is registered under ``table`` so that readers learn its
    bucketing: a later grouping, window or join keyed by the source file then
    needs no shuffle.  Rows arriving hash-partitioned by source file (as the
    version choice leaves them) fill each bucket from one task.
    """
    writer = df.write.mode("overwrite").format(fmt).bucketBy(buckets, "source_file").option("path", path)
    if by_season:
        writer = writer.partitionBy("season")
    with bucketed_scans(df.sparkSession):
        writer.saveAsTable(table)


@contextmanager
def bucketed_scans(spark: SparkSession) -> Iterator[None]:
    """Read bucketed tables one bucket a task, also where nothing is grouped by their key.

    Spark otherwise packs many buckets into a task, which then sorts the rows
    of all of them and writes a file for each.
    """
    before = spark.conf.get(AUTO_BUCKETED_SCAN)
    spark.conf.set(AUTO_BUCKETED_SCAN, "false")
    try:
        yield
    finally:
        spark.conf.set(AUTO_BUCKETED_SCAN, before)


def has_files(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table of format ``fmt``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception:
        return False


def register_bucketed(
    spark: SparkSession, table: str, path: str, buckets: int, by_season: bool, fmt: str = "parquet"
) -> None:
    """Register a table bucketed by source file whose files already exist at ``path``."""
    location = path.replace("'", "\\'")
    stored = spark.read.format(fmt).load(path).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
    partitioning = "PARTITIONED BY (season) " if by_season else ""
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING {fmt} {partitioning}"
        f"CLUSTERED BY (source_file) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    if by_season:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def read_registered(spark: SparkSession, table: str, columns: tuple[str, ...]) -> DataFrame:
    """A registered table with its columns in their declared order."""
    df = spark.table(table)
    return df.select(*[F.col(c).cast("int").alias(c) if c == "season" else F.col(c) for c in columns])
