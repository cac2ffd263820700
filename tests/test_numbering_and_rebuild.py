"""Distributed numbering and the one-season rebuild."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.operators.clean import SILVER_MATCH_COLUMNS
from crease.operators.numbering import number_within
from crease.plans import jobs
from crease.sources import sinks


def test_number_within_equals_row_number(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([1, 2, 3, None]), rng.choice([None, "a", "b", "c"]), i, rng.random())
        for i in range(3000)
    ]
    # one group holds most rows, as a hot key would
    rows += [(1, "z", 10_000 + i, 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, k string, id int, x double").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("id")]
    got = number_within(df, ["g"], order, "n", num_slices=11)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def key(r):
        return (r["g"] is None, r["g"] or 0, r["id"])

    assert sorted(got.select("g", "id", "n").collect(), key=key) == sorted(expected.select("g", "id", "n").collect(), key=key)


def test_rebuild_season_replaces_only_that_season(spark, small_folder):
    silver = jobs.clean_matches(spark, small_folder)
    path = sinks.new_table_folder(spark, "rebuild_test")
    sinks.write_bronze(silver, path)
    before = sinks.read_partitioned(spark, path, SILVER_MATCH_COLUMNS).where(F.col("season") != 3).collect()
    rebuilt = jobs.rebuild_season(spark, small_folder, season=3, silver_path=path).collect()
    # a second run after a stop gives the same stored rows
    again = jobs.rebuild_season(spark, small_folder, season=3, silver_path=path).collect()
    stored = sinks.read_partitioned(spark, path, SILVER_MATCH_COLUMNS)
    assert sorted(stored.where(F.col("season") != 3).collect()) == sorted(before)
    expected = sorted(silver.where(F.col("season") == 3).collect())
    assert sorted(rebuilt) == expected
    assert sorted(again) == expected
    assert sorted(stored.where(F.col("season") == 3).collect()) == expected


def test_match_numbers_run_one_to_n(spark, odd_folder):
    silver = jobs.clean_matches(spark, odd_folder)
    per_season = silver.groupBy("season").agg(
        F.count("*").alias("n"), F.min("match_no").alias("lo"), F.max("match_no").alias("hi"),
        F.count_distinct("match_no").alias("d"),
    )
    for r in per_season.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_results_survive_repartitioning(spark, small_folder):
    from crease.operators import clean, ingest, innings
    from crease.plans.warehouse import Warehouse

    wh = Warehouse.open(spark, small_folder)
    bronze = ingest.ingest_deliveries(wh.documents().repartition(17))
    shuffled = clean.clean_deliveries(bronze.repartition(13), wh.corrections)
    assert sorted(innings.innings_summary(shuffled).collect()) == sorted(jobs.innings_summary(spark, small_folder).collect())



def test_season_without_rows_ends_up_empty(spark):
    path = sinks.new_table_folder(spark, "emptied_season")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "season int, name string")
    sinks.write_bronze(table, path)
    sinks.write_season(table.where("name = 'a'"), path, 2)
    assert sinks.read_partitioned(spark, path, ("season", "name")).collect() == [(1, "a")]
