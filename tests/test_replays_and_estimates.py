"""Jobs without reference SQL, checked against brute-force computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import ratings
from crease.plans import jobs


def test_elo_matches_a_plain_replay(spark, odd_folder):
    final = jobs.publish_matches(spark, odd_folder)
    games = (
        ratings.decided_games(final)
        .orderBy(F.col("match_date").asc_nulls_last(), F.col("season").asc_nulls_last(), F.col("match_no").asc_nulls_last())
        .collect()
    )
    expected_rating, expected_count = {}, {}
    for g in games:
        w = expected_rating.get(g["winning_team"], 1500.0)
        lo = expected_rating.get(g["losing_team"], 1500.0)
        e = 1 / (1 + 10 ** ((lo - w) / 400))
        expected_rating[g["winning_team"]] = w + 20 * (1 - e)
        expected_rating[g["losing_team"]] = lo - 20 * (1 - e)
        for t in (g["winning_team"], g["losing_team"]):
            expected_count[t] = expected_count.get(t, 0) + 1
    got = {r["team"]: (r["rating"], r["matches"]) for r in jobs.team_elo_ratings(spark, odd_folder).collect()}
    assert set(got) == set(expected_rating)
    for team, (rating, matches) in got.items():
        assert abs(rating - expected_rating[team]) < 1e-9
        assert matches == expected_count[team]


def test_elo_is_the_same_however_the_replay_is_sliced(spark, small_folder):
    final = jobs.publish_matches(spark, small_folder)
    whole = {r["team"]: r["rating"] for r in ratings.team_elo_ratings(final.coalesce(1)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        sliced = {r["team"]: r["rating"] for r in ratings.team_elo_ratings(final.repartition(7)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert whole.keys() == sliced.keys()
    assert all(abs(whole[t] - sliced[t]) < 1e-9 for t in whole)


def test_distinct_batter_estimates_within_five_percent(spark, small_folder):
    silver = jobs.clean_deliveries(spark, small_folder)
    exact = {
        r["season"]: r["n"]
        for r in silver.groupBy("season").agg(F.count_distinct("batter_on_strike").alias("n")).collect()
    }
    got = {r["season"]: r["distinct_batters"] for r in jobs.approx_distinct_batters(spark, small_folder).collect()}
    assert got.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def test_innings_quantiles_within_five_percent(spark, small_folder):
    silver = jobs.clean_deliveries(spark, small_folder)
    innings = silver.groupBy("source_file", "team_batting").agg(
        F.first("season").alias("season"), F.sum("team_runs").alias("runs")
    )
    per_season: dict[int, list[int]] = {}
    for r in innings.collect():
        per_season.setdefault(r["season"], []).append(r["runs"])
    got = {r["season"]: (r["p50"], r["p90"]) for r in jobs.approx_innings_quantiles(spark, small_folder).collect()}
    assert got.keys() == per_season.keys()
    for season, values in per_season.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9), got[season]):
            exact = next(t for t in values if sum(v <= t for v in values) >= q * n)
            assert abs(estimate - exact) <= 0.05 * abs(exact)
