"""Player ratings against an exact solution, and chase odds on seasons the model has not seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.ball_models import opponent_adjusted_ratings
from crease.plans import jobs

DELIVERIES = "batter_on_strike string, bowler string, batter_on_strike_runs int, extras_wide int"


def exact_ratings(rows):
    """Solve the penalised normal equations for all players at once."""
    rows = [r for r in rows if r[3] == 0 and None not in r[:3]]
    players = sorted({("batter", r[0]) for r in rows} | {("bowler", r[1]) for r in rows})
    place = {p: i for i, p in enumerate(players)}
    mean = np.mean([r[2] for r in rows])
    left, right, balls = 100.0 * np.eye(len(players)), np.zeros(len(players)), np.zeros(len(players), int)
    for batter, bowler, runs, _ in rows:
        both = [place["batter", batter], place["bowler", bowler]]
        left[np.ix_(both, both)] += 1
        right[both] += runs - mean
        balls[both] += 1
    return {p: (n, mean + x) for p, n, x in zip(players, balls.tolist(), np.linalg.solve(left, right).tolist(), strict=True)}


def assert_exact(got, rows):
    wanted = exact_ratings(rows)
    assert {(r.role, r.player): r.balls for r in got} == {p: n for p, (n, _) in wanted.items()}
    for r in got:
        assert r.rating == pytest.approx(wanted[r.role, r.player][1], rel=1e-4)


def test_ratings_equal_the_exact_solution(spark, small_folder):
    columns = [c.split()[0] for c in DELIVERIES.split(", ")]
    rows = [tuple(r) for r in jobs.clean_deliveries(spark, small_folder).select(columns).collect()]
    assert_exact(jobs.opponent_adjusted_ratings(spark, small_folder).collect(), rows)


@pytest.mark.parametrize("rows", [
    [("Ann", "Bo", 4, 0), ("Ann", "Bo", 1, 0), ("Ann", "Cy", 0, 0), ("Bo", "Ann", 6, 0), (None, "Bo", 6, 0), ("Ann", "Bo", 5, 1)],
    [("Ann", "Bo", 2, 0)],
])
def test_ratings_of_few_players(spark, rows):
    assert_exact(opponent_adjusted_ratings(spark.createDataFrame(rows, DELIVERIES)).collect(), rows)


def test_no_deliveries_no_ratings(spark):
    assert opponent_adjusted_ratings(spark.createDataFrame([], DELIVERIES)).isEmpty()


def test_chase_odds_beat_the_share_of_chases_won(spark, small_folder):
    odds = jobs.chase_win_probability(spark, small_folder).persist()
    seasons = jobs.publish_matches(spark, small_folder).select("source_file", "season", "winning_team")
    assert {r.season for r in odds.join(seasons, "source_file").select("season").distinct().collect()} == {13, 14, 15}
    assert odds.groupBy("source_file", "over", "delivery_pos").count().where("count > 1").isEmpty()
    errors = odds.agg(
        F.avg(F.pow(F.col("win_probability") - F.col("won").cast("int"), F.lit(2))).alias("model"),
        F.var_pop(F.col("won").cast("int")).alias("best_constant"), F.min("win_probability").alias("low"), F.max("win_probability").alias("high"),
    ).first()
    assert errors.model <= 0.8 * errors.best_constant
    assert 0 <= errors.low <= errors.high <= 1
    first = odds.where("balls_left = 120 AND wickets_lost = 0")
    assert first.where("runs_needed < 2").isEmpty()
    odds.unpersist()
