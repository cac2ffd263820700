"""Elo ratings of teams, replaying every decided match in date order.

An Elo replay is a fold: each match updates the two ratings the next match
reads, so it cannot be split into independent groups.  The replay therefore
runs as a sequence of small tasks over a range-partitioned, sorted copy of
the decided matches: task i replays slice i starting from the ratings that
slice i-1 ended with.  Only the ratings (one number per team) travel between
tasks, through the driver; the matches themselves stay on the executors and
no task holds more than its slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from crease.operators.match_reports import decided
from crease.sources.sinks import storage_root

START_RATING = 1500.0
K_FACTOR = 20.0

RATING_SCHEMA = StructType(
    [
        StructField("team", StringType(), True),
        StructField("rating", DoubleType(), True),
        StructField("matches", LongType(), True),
    ]
)

REPLAY_ORDER = ("match_date", "season", "match_no")


def decided_games(final_matches: DataFrame) -> DataFrame:
    """Rows with a real winner and loser that differ."""
    w, l = F.col("winning_team"), F.col("losing_team")
    return final_matches.where(decided("winning_team") & decided("losing_team") & (w != l)).select(
        *REPLAY_ORDER, "winning_team", "losing_team"
    )


def _slice_replayer(state: tuple[dict, dict], start: float, k: float):
    """A self-contained fold over one slice, starting from ``state``.

    Built as a closure with no reference to this package, so it is shipped
    to the executors by value and runs wherever PySpark itself is installed.
    """

    def replay(rows):
        ratings, counts = dict(state[0]), dict(state[1])
        for row in rows:
            winner, loser = row[3], row[4]
            w = ratings.get(winner, start)
            lo = ratings.get(loser, start)
            delta = k * (1.0 - 1.0 / (1.0 + 10.0 ** ((lo - w) / 400.0)))
            ratings[winner] = w + delta
            ratings[loser] = lo - delta
            counts[winner] = counts.get(winner, 0) + 1
            counts[loser] = counts.get(loser, 0) + 1
        return [(ratings, counts)]

    return replay


def team_elo_ratings(final_matches: DataFrame, start: float = START_RATING, k: float = K_FACTOR) -> DataFrame:
    spark = final_matches.sparkSession
    storage_root(spark)
    keys = [F.col(c).asc_nulls_last() for c in REPLAY_ORDER]
    ordered = (
        decided_games(final_matches)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
    )
    rdd = ordered.rdd
    sc = spark.sparkContext
    state: tuple[dict, dict] = ({}, {})
    for i in range(rdd.getNumPartitions()):
        state = sc.runJob(rdd, _slice_replayer(state, start, k), partitions=[i])[0]
    ratings, counts = state
    rows = [(team, float(ratings[team]), int(counts[team])) for team in sorted(ratings)]
    return spark.createDataFrame(rows, RATING_SCHEMA)
