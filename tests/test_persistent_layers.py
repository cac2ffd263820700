"""Layers kept at fixed paths: silver seasons are replaced one by one, others stay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crease.plans.views import register_views
from crease.plans.warehouse import Warehouse, kept_root
from crease.sources import sinks


def _copy_archive(src: str, keep_rows=None) -> str:
    import os

    import pyarrow.parquet as pq

    dst = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    for name in ("match_files", "playoff_numbers", "abandoned_fixtures", "name_aliases",
                 "excluded_sources", "venue_city_fixes", "date_fixes"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "match_files" and keep_rows is not None:
            table = table.slice(0, keep_rows)
        pq.write_table(table, os.path.join(dst, f"{name}.parquet"))
    return dst


def _files_under(path: str) -> dict:
    import os

    out = {}
    for base, _, names in os.walk(path):
        for n in names:
            full = os.path.join(base, n)
            out[full] = os.stat(full).st_mtime_ns
    return out


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_layers_are_reused_while_inputs_are_unchanged(spark, odd_folder):
    archive = _copy_archive(odd_folder)
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    first = Warehouse(spark, archive, root=root)
    expected = _sorted_rows(first.silver_deliveries())
    before = _files_under(root + "/silver_deliveries")
    _, table = first._location("silver_deliveries")
    spark.sql(f"DROP TABLE {table}")  # as in a new session: files stay, the catalog entry is gone
    second = Warehouse(spark, archive, root=root)
    assert _sorted_rows(second.silver_deliveries()) == expected
    assert _files_under(root + "/silver_deliveries") == before


def test_layers_are_rebuilt_when_inputs_change(spark, odd_folder):
    archive = _copy_archive(odd_folder)
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    Warehouse(spark, archive, root=root).final_matches().count()
    smaller = _copy_archive(odd_folder, keep_rows=100)
    import os
    import shutil

    shutil.copyfile(os.path.join(smaller, "match_files.parquet"), os.path.join(archive, "match_files.parquet"))
    rebuilt = Warehouse(spark, archive, root=root).final_matches()
    fresh = Warehouse(spark, smaller).final_matches()
    assert _sorted_rows(rebuilt) == _sorted_rows(fresh)


def test_concurrent_jobs_build_each_layer_once(spark, odd_folder):
    from concurrent.futures import ThreadPoolExecutor

    from crease.plans import jobs

    archive = _copy_archive(odd_folder)
    names = ["season_points", "team_wins", "umpire_stats", "innings_totals", "batting_career", "season_points"]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda n: (n, _sorted_rows(getattr(jobs, n)(spark, archive))), names))
    by_name = {}
    for name, rows in results:
        assert by_name.setdefault(name, rows) == rows
    wh = Warehouse.open(spark, archive)
    assert set(wh._stored) >= {"documents", "bronze_matches", "silver_matches", "final_matches",
                               "bronze_deliveries", "silver_deliveries"}
    assert wh.final_matches() is wh._stored["final_matches"]


def test_later_sessions_see_a_rebuilt_season(spark, odd_folder):
    archive = _copy_archive(odd_folder)
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    first = Warehouse(spark, archive, root=root)
    expected = _sorted_rows(first.final_matches())
    silver = first.silver_matches()
    damaged = spark.createDataFrame(silver.where("season = 3").collect()[:2], silver.schema)
    sinks.write_season(damaged, first._paths["silver_matches"], 3)
    broken = Warehouse(spark, archive, root=root)
    broken._record_fingerprint("final_matches", "outdated")
    assert len(_sorted_rows(broken.final_matches())) < len(expected)
    Warehouse(spark, archive, root=root).rebuild_season(3)
    assert _sorted_rows(Warehouse(spark, archive, root=root).final_matches()) == expected


def test_views_read_the_kept_layers(spark, odd_folder):
    archive, lake = _copy_archive(odd_folder), tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    spark.conf.set("spark.crease.root", lake)
    try:
        register_views(spark, archive, "kept_matches", "kept_deliveries")
    finally:
        spark.conf.unset("spark.crease.root")
    assert all(kept_root(archive, lake) in f for f in spark.table("kept_matches").inputFiles())
    assert spark.table("kept_matches").count() > 0


def test_a_cluster_keeps_the_archive_below_its_warehouse_folder(spark, odd_folder, monkeypatch):
    from crease.plans import jobs

    archive = _copy_archive(odd_folder, keep_rows=40)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")  # made up: any master that is not local
    counts = jobs.build_archive(spark, archive)
    assert {r.table_name for r in counts.collect()} >= {"bronze_matches", "silver_matches", "final_matches"}
    lake = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/crease"
    assert sinks.has_files(spark, f"{kept_root(archive, lake)}/final_matches")
