"""Match-winner forecasts: held-out accuracy on a learnable made-up league, and the real archive's output shape."""

from __future__ import annotations

import datetime
import random

from crease.operators.model import holdout_accuracy, match_winner_predictions
from crease.plans import jobs


def _made_up_league(spark, seed=3):
    """A league made up for the test in which the toss winner always wins."""
    rng = random.Random(seed)
    teams = [f"Team {c}" for c in "ABCDEF"]
    rows = []
    for season in range(1, 5):
        for match_no in range(1, 61):
            t1, t2 = rng.sample(teams, 2)
            toss = rng.choice([t1, t2])
            rows.append((season, match_no, t1, t2, toss, rng.choice(["bat", "field"]), toss,
                         t2 if toss == t1 else t1, f"Ground {rng.randint(1, 4)}",
                         datetime.date(2007 + season, 4, 1)))
    cols = ("season int, match_no int, team_1 string, team_2 string, toss_winner string, toss_decision string, "
            "winning_team string, losing_team string, venue string, match_date date")
    return spark.createDataFrame(rows, cols)


def test_learns_a_learnable_rule(spark):
    predictions = match_winner_predictions(_made_up_league(spark))
    rows = predictions.collect()
    assert len(rows) == 60 and {r.season for r in rows} == {4}
    accuracy = holdout_accuracy(predictions)
    assert accuracy == sum(r.correct for r in rows) / len(rows)
    assert accuracy >= 0.9


def test_archive_forecasts_are_well_formed(spark, small_folder):
    rows = jobs.match_winner_model(spark, small_folder).collect()
    assert rows
    latest = max(r.season for r in rows)
    assert all(r.season == latest for r in rows)
    for r in rows:
        assert 0.0 <= r.p_team_1 <= 1.0
        assert r.predicted_winner in (r.team_1, r.team_2)
        assert r.correct == (r.predicted_winner == r.winning_team)
