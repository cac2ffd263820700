"""What recent files changed in the match table, and who can still reach the playoffs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYOFF_PLACES = 4
WIN_POINTS = 2
TRIALS = 20_000  # standard error of a chance at most 0.0036
MATCH_KEY = ("season", "match_no")


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the match table that ``after`` adds to ``before``, changes or lacks, by season and match number.

    All columns show the values in ``after``.  ``changed_columns`` names the
    columns of a changed row that differ, in the table's order.
    """
    values = [c for c in after.columns if c not in MATCH_KEY]
    sides = [side.select(*MATCH_KEY, F.struct(*values).alias(name)) for name, side in (("old", before), ("new", after))]
    both = sides[0].join(sides[1], list(MATCH_KEY), "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return (
        both.withColumn("change", change)
        .withColumn("changed_columns", F.when(F.col("change") == "changed", differing).otherwise(none))
        .where("change <> 'changed' OR size(changed_columns) > 0")
        .select(*MATCH_KEY, "change", "changed_columns", *(F.col(f"new.{c}").alias(c) for c in values))
    )


def _chances(days: pd.DataFrame) -> pd.DataFrame:
    """One season: ``days`` has a row per date and pair of teams with their matches and each one's wins."""
    teams = np.unique(days[["team_1", "team_2"]].to_numpy())
    first, second = (np.searchsorted(teams, days[c].to_numpy()) for c in ("team_1", "team_2"))
    dates, day = np.unique(days["match_date"].to_numpy(), return_inverse=True)
    pair, of_pair = np.unique(first * len(teams) + second, return_inverse=True)
    sides = np.stack([pair // len(teams), pair % len(teams)])
    open_matches = np.bincount(of_pair, days["matches"], len(pair)).astype(int)
    points, rng, found = np.zeros(len(teams), int), np.random.default_rng(int(days["season"].iloc[0])), []
    for k, date in enumerate(dates):
        today = day == k
        np.subtract.at(open_matches, of_pair[today], days["matches"].to_numpy()[today])
        np.add.at(points, first[today], WIN_POINTS * days["wins_1"].to_numpy()[today])
        np.add.at(points, second[today], WIN_POINTS * days["wins_2"].to_numpy()[today])
        left = np.bincount(sides.ravel(), np.tile(open_matches, 2), len(teams)).astype(int)
        final = points + rng.random((TRIALS, len(teams)))  # lots: less than a point, so they only part equal teams
        for (a, b), n in zip(sides.T, open_matches, strict=True):
            if n:
                wins = rng.binomial(n, 0.5, TRIALS)
                final[:, a] += WIN_POINTS * wins
                final[:, b] += WIN_POINTS * (n - wins)
        cut = np.sort(final, axis=1)[:, -min(PLAYOFF_PLACES, len(teams))]
        chance = (final >= cut[:, None]).mean(axis=0)
        found.append(pd.DataFrame({"season": days["season"].iloc[0], "match_date": date, "team": teams, "points": points, "matches_left": left, "chance": chance}))
    return pd.concat(found)


def playoff_chances(final_matches: DataFrame, playoff_numbers: DataFrame) -> DataFrame:
    """Per season, league match day and team: points, matches left, and the chance to end among the first four.

    Every later match is a coin toss, and so is the order of teams level on
    points.  Matches are added up by day and pair of teams before a season
    meets in one task, so its size depends on teams and days alone.
    """
    playoffs = playoff_numbers.select("season", F.to_date("match_date").alias("match_date"))
    league = final_matches.where("match_date IS NOT NULL AND team_1 <> team_2").join(playoffs, ["season", "match_date"], "left_anti")
    sides = F.least("team_1", "team_2").alias("team_1"), F.greatest("team_1", "team_2").alias("team_2")
    won = lambda team: F.count_if(F.col("winning_team") == F.col(team))
    days = league.select("season", "match_date", *sides, "winning_team").groupBy("season", "match_date", "team_1", "team_2").agg(
        F.count(F.lit(1)).alias("matches"), won("team_1").alias("wins_1"), won("team_2").alias("wins_2")
    )
    return days.groupBy("season").applyInPandas(_chances, "season int, match_date date, team string, points bigint, matches_left bigint, chance double")
