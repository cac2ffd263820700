"""The stored layers of one league archive, built once and shared by the reports.

Ingestion and cleaning are the expensive steps (parsing every document and
unnesting every delivery); the reports are cheap aggregates over the stored
results.  ``Warehouse`` therefore materialises each layer once, as Parquet
below the session's checkpoint folder, and hands later jobs a DataFrame that
reads the stored table.  Stored tables also cut the lineage, so a lost
executor costs a re-read of a table rather than a re-parse of the archive.

Layers (each built from the one before):

* ``documents``: current version of every ``.json`` file, parsed;
* ``bronze_matches`` and ``bronze_deliveries``, partitioned by season;
* ``silver_matches`` and ``silver_deliveries``, partitioned by season;
* ``final_matches``: silver matches with canonical names, unpartitioned;
* ``quarantine`` and ``key_audit``: faulty files and deliveries without keys.

A warehouse is kept per session and input folder while the input files stay
the same, so jobs run in the same session reuse what earlier jobs stored.  By default each layer goes to a
fresh folder below the session's checkpoint folder.  Given ``root``, the
layers live at fixed paths below it instead (``root/bronze_matches`` and so
on) and outlast the session: a build replaces each table
whole, and ``rebuild_season`` replaces one season of the silver matches.  Each
stored layer records a fingerprint of the input files it was built from, and
a later session reuses the layer while the fingerprint still matches.
"""

from __future__ import annotations

import hashlib
import threading
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import clean, ingest
from crease.sources import sinks
from crease.sources.landed import current_documents, is_json_name, latest_versions
from crease.sources.tables import Corrections, LeagueTables

_LOCK = threading.RLock()
_OPEN: dict[tuple[str, str], "Warehouse"] = {}


def _session_key(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(id(spark))


def kept_root(folder: str, lake: str | None) -> str | None:
    """This archive's own place below the folder that keeps stored layers, if there is one."""
    return lake and f"{lake.rstrip('/')}/archive_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def session_warehouse(spark: SparkSession, folder: str) -> "Warehouse":
    """The archive's warehouse, below ``spark.crease.root`` where the session sets it."""
    return Warehouse.open(spark, folder, root=kept_root(folder, spark.conf.get("spark.crease.root", None)))


# Part of every fingerprint: a change in how layers are built invalidates them.
LAYOUT_VERSION = "layers-3"
# Stored bytes of landed files for one bucket.  Their deliveries take about 150 times as much while a task sorts them.
BUCKET_BYTES = 6_000_000


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, root: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.tables = LeagueTables(spark, folder)
        self.root = root.rstrip("/") if root else None
        self.buckets = buckets
        self._stored: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}
        self._outdated: set[str] = set()
        self._fingerprint: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, root: str | None = None, buckets: int | None = None) -> "Warehouse":
        """The session's warehouse for ``folder``.

        ``buckets`` sets how many buckets the tables clustered by source file
        use.  By default their number grows with the landed files, from
        ``spark.sql.shuffle.partitions`` on, so that a bucket stays small.
        """
        key = (_session_key(spark), folder, root, buckets)
        with _LOCK:
            found = _OPEN.get(key)
            if found is None or found._inputs_fingerprint() != found._current_fingerprint():
                found = _OPEN[key] = cls(spark, folder, root, buckets)
                found._inputs_fingerprint()
            return found

    def _location(self, name: str) -> tuple[str, str]:
        """Folder and catalog name for a layer."""
        if self.root is None:
            path = sinks.new_table_folder(self.spark, name)
            return path, "crease_" + path.rsplit("/", 1)[-1].replace("-", "_")
        tag = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:10]
        return f"{self.root}/{name}", f"crease_{name}_{tag}"

    # -- helpers ---------------------------------------------------------
    @cached_property
    def bucket_count(self) -> int:
        return self.buckets or max(sinks.bucket_count(self.spark), -(-self.tables.match_file_bytes() // BUCKET_BYTES))

    @property
    def corrections(self) -> Corrections:
        return self.tables.corrections()

    def _store(
        self,
        name: str,
        build,
        partitioned: bool,
        columns: tuple[str, ...] | None = None,
        by_source_file: bool = False,
    ) -> DataFrame:
        """Build a layer once, store it and return a DataFrame reading the stored table.

        ``by_source_file`` stores the layer bucketed by source file, so that
        the per-file work downstream (ball numbering, per-innings reports)
        runs without a shuffle.
        """
        with _LOCK:
            if name in self._stored:
                return self._stored[name]
            reused = self._reuse(name, partitioned, columns, by_source_file)
            if reused is not None:
                self._stored[name] = reused
                return reused
            df = build()
            path, table = self._location(name)
            self._record_fingerprint(name, "unfinished")  # a stopped write must not pass for a stored layer
            columns = columns or tuple(df.columns)
            if by_source_file:
                sinks.write_bucketed(df, path, table, self.bucket_count, by_season=partitioned)
                stored = sinks.read_registered(self.spark, table, columns)
            elif partitioned:
                sinks.write_bronze(df, path)
                stored = sinks.read_partitioned(self.spark, path, columns)
            else:
                sinks.write_table(df, path)
                stored = sinks.read_table(self.spark, path, columns)
            self._record_fingerprint(name, self._inputs_fingerprint())
            self._stored[name], self._paths[name] = stored, path
            self._outdated.discard(name)
            return stored

    # -- reuse across sessions (fixed root only) -------------------------
    def _inputs_fingerprint(self) -> str:
        if self._fingerprint is None:
            self._fingerprint = self._current_fingerprint()
        return self._fingerprint

    def _current_fingerprint(self) -> str:
        return f"{LAYOUT_VERSION};{self.bucket_count} buckets;{self.tables.fingerprint()}"

    def _fingerprint_path(self, name: str) -> str:
        return f"{self.root}/_built_from/{name}"

    def _record_fingerprint(self, name: str, fingerprint: str) -> None:
        if self.root is None:
            return
        marker = self.spark.createDataFrame([(fingerprint,)], "fingerprint string")
        marker.coalesce(1).write.mode("overwrite").json(self._fingerprint_path(name))

    def _reuse(self, name: str, partitioned: bool, columns, by_source_file: bool) -> DataFrame | None:
        """The stored layer, when it was built from the current input files."""
        if self.root is None or name in self._outdated:
            return None
        marker = self._fingerprint_path(name)
        if not sinks.has_files(self.spark, marker, fmt="json"):
            return None
        if self.spark.read.json(marker).first()["fingerprint"] != self._inputs_fingerprint():
            return None
        path, table = self._location(name)
        self._paths[name] = path
        if by_source_file:
            if not self.spark.catalog.tableExists(table):
                sinks.register_bucketed(self.spark, table, path, self.bucket_count, by_season=partitioned)
            stored = self.spark.table(table)
            return sinks.read_registered(self.spark, table, columns or tuple(stored.columns))
        if partitioned:
            return sinks.read_partitioned(self.spark, path, columns)
        return sinks.read_table(self.spark, path, columns or tuple(self.spark.read.parquet(path).columns))

    # -- layers ----------------------------------------------------------
    def match_files(self) -> DataFrame:
        return self.tables.match_files()

    def documents(self) -> DataFrame:
        """Parsed current ``.json`` documents, stored with their nested layout."""
        return self._store(
            "documents", lambda: current_documents(self.match_files(), self.bucket_count), partitioned=False, by_source_file=True
        )

    def contents(self) -> DataFrame:
        """The landed text of every usable document (not stored again)."""
        usable = self.documents().where("parsed").select(F.col("source_file").alias("file_name"))
        return latest_versions(self.match_files().where(is_json_name(F.col("file_name"))), self.bucket_count).join(usable, "file_name", "left_semi")

    def latest_files(self) -> DataFrame:
        """Name and latest change of every landed file, whatever its name (not stored, reads no content)."""
        return self.match_files().groupBy("file_name").agg(F.max("modified").alias("modified"))

    def quarantine(self) -> DataFrame:
        return self._store(
            "quarantine", lambda: ingest.validate_documents(self.latest_files(), self.documents()), partitioned=False
        )

    def key_audit(self) -> DataFrame:
        return self._store(
            "key_audit", lambda: clean.audit_delivery_keys(self.bronze_deliveries(), self.corrections), partitioned=False
        )

    def bronze_matches(self) -> DataFrame:
        return self._store(
            "bronze_matches",
            lambda: ingest.ingest_matches(self.documents()),
            partitioned=True,
            columns=ingest.BRONZE_MATCH_COLUMNS,
        )

    def bronze_deliveries(self) -> DataFrame:
        return self._store(
            "bronze_deliveries",
            lambda: ingest.ingest_deliveries(self.documents()),
            partitioned=True,
            columns=ingest.BRONZE_DELIVERY_COLUMNS,
            by_source_file=True,
        )

    def bronze_matches_at(self, moment: datetime) -> DataFrame:
        """Bronze matches as the files that had landed by ``moment`` make them (not stored).

        Documents that have not changed since are read as stored; only the earlier versions of the others are
        sorted and parsed.  Their names are joined before a version is chosen, as Spark would otherwise check every
        text first.  Names are unique in the stored documents, so an inner join repeats no row.
        """
        landed = F.coalesce(F.col("modified") <= F.lit(moment), F.lit(False))
        docs = self.documents()
        changed = docs.where(~landed).select(F.col("source_file").alias("file_name"))
        earlier = self.match_files().where(landed).repartition(self.bucket_count, "file_name").join(changed, "file_name")
        # extracted before they are stacked, so that the scan of the stored documents leaves out their innings
        return ingest.ingest_matches(docs.where(landed)).unionByName(ingest.ingest_matches(current_documents(earlier)))

    def silver_matches(self) -> DataFrame:
        return self._store(
            "silver_matches",
            lambda: clean.clean_matches(self.bronze_matches(), self.corrections),
            partitioned=True,
            columns=clean.SILVER_MATCH_COLUMNS,
        )

    def silver_deliveries(self) -> DataFrame:
        return self._store(
            "silver_deliveries",
            lambda: clean.clean_deliveries(self.bronze_deliveries(), self.corrections),
            partitioned=True,
            columns=clean.SILVER_DELIVERY_COLUMNS,
            by_source_file=True,
        )

    def final_matches(self) -> DataFrame:
        return self._store(
            "final_matches",
            lambda: clean.publish_matches(self.silver_matches(), self.corrections),
            partitioned=False,
            columns=clean.SILVER_MATCH_COLUMNS,
        )

    def rebuild_season(self, season: int, silver_path: str | None = None) -> DataFrame:
        """Clean one season again from bronze and replace only that season.

        It is replaced in this warehouse's own silver table, which the reports
        read, or else in the table at ``silver_path``.
        """
        bronze = self.bronze_matches().where(F.col("season") == season)
        rows = clean.clean_matches(bronze, self.corrections).where(F.col("season") == season)
        with _LOCK:
            if silver_path is None:
                self.silver_matches()
                path = self._paths["silver_matches"]
                # marked on disk first: later sessions publish again, and a stopped write is not taken for a season
                self._record_fingerprint("final_matches", "outdated")
                self._record_fingerprint("silver_matches", "unfinished")
                sinks.write_season(rows, path, season)
                self._record_fingerprint("silver_matches", self._inputs_fingerprint())
                self._stored["silver_matches"] = sinks.read_partitioned(self.spark, path, clean.SILVER_MATCH_COLUMNS)
                self._stored.pop("final_matches", None)  # published again when next asked for
                self._outdated.add("final_matches")
            else:
                path = silver_path
                sinks.write_season(rows, path, season)
        return sinks.read_season(self.spark, path, season, clean.SILVER_MATCH_COLUMNS)

    def row_counts(self) -> DataFrame:
        """Build and store every table of the archive; its rows per table and season."""
        tables = {
            "bronze_matches": self.bronze_matches(), "bronze_deliveries": self.bronze_deliveries(),
            "quarantine": self.quarantine().withColumn("season", F.lit(None).cast("int")),
            "silver_matches": self.silver_matches(), "silver_deliveries": self.silver_deliveries(),
            "key_audit": self.key_audit(), "final_matches": self.final_matches(),
        }
        counts = [
            rows.groupBy("season").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "season", "row_count")
            for name, rows in tables.items()
        ]
        return clean.consolidate_seasons(*counts)
