"""Models fitted to single deliveries: players rated against their opponents, and the odds of a chase.

Both are linear models of Spark ML.  Their gradients are added up across the
executors; only one number per coefficient passes through Spark's driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.numbering import number_within
from crease.operators.scores import FULL_INNINGS, completed_matches, main_deliveries
from crease.sources.sinks import storage_root
from crease.sources.tables import Corrections

PENALTY = 100.0  # balls of average outcome that every player is credited with
LAST_TRAINING_SEASON = 12
CHASE_FEATURES = ("pace", "time", "need", "exposure", "wickets_lost")


def opponent_adjusted_ratings(deliveries: DataFrame) -> DataFrame:
    """Runs per ball to expect of every batter and bowler against an average opponent.

    Each delivery's runs are the mean plus a number for the batter and one for
    the bowler, fitted by least squares with ``PENALTY`` on their squares.  The
    penalty enters as one more row per player: so many balls at the average.
    Deliveries are added up per pair of players first, so the fit's size is
    that of the pairs.  What it predicts for a player's own row is the rating.
    """
    storage_root(deliveries.sparkSession)
    faced = deliveries.where("extras_wide = 0").select(F.col("batter_on_strike").alias("batter"), "bowler", F.col("batter_on_strike_runs").alias("runs")).dropna()
    pairs = faced.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.sum("runs").alias("runs")).checkpoint()
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0]
    either = F.inline(F.array(*(F.struct(F.lit(role).alias("role"), F.col(role).alias("player"), "balls") for role in ("batter", "bowler"))))
    players = number_within(pairs.select(either).groupBy("role", "player").agg(F.sum("balls").alias("balls")), ["role"], ["player"], "place")
    if mean is None:
        return players.select("role", "player", "balls", F.lit(None).cast("double").alias("rating"))
    players = players.withColumn("place", F.col("place") - 1).checkpoint()
    sizes = {r.role: r.n for r in players.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}

    def place(role: str) -> DataFrame:
        return players.where(F.col("role") == role).select(F.col("player").alias(role), F.col("place").alias(f"{role}_place"))

    def own_place(role: str):  # the number after the last player stands for nobody
        return F.when(F.col("role") == role, F.col("place")).otherwise(sizes[role]).alias(f"{role}_place")

    places = ["batter_place", "bowler_place"]
    met = pairs.join(place("batter"), "batter").join(place("bowler"), "bowler").select(
        *places, (F.col("runs") / F.col("balls") - mean).alias("label"), F.col("balls").cast("double").alias("weight")
    )
    credited = players.select("role", "player", "balls", own_place("batter"), own_place("bowler"))
    rows = met.unionByName(credited.select(*places, F.lit(0.0).alias("label"), F.lit(PENALTY).alias("weight")))
    vectors = ["batter_vector", "bowler_vector"]
    fitted = Pipeline(stages=[
        OneHotEncoder(inputCols=places, outputCols=vectors),
        VectorAssembler(inputCols=vectors, outputCol="features"),
        LinearRegression(weightCol="weight", fitIntercept=False, solver="l-bfgs", tol=1e-12, maxIter=1000),
    ]).fit(rows)
    return fitted.transform(credited).select("role", "player", "balls", (F.col("prediction") + mean).alias("rating"))


def chase_positions(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Every delivery of the second innings with what was known before it, and whether the chase was ``won``."""
    matches = completed_matches(docs, final_matches, corrections).select(
        "source_file", "season", F.col("a.runs").alias("target"), (F.col("b.runs") > F.col("a.runs")).alias("won")
    )
    earlier = Window.partitionBy("source_file").orderBy("over_pos", "delivery_pos").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    chased = main_deliveries(docs).where("innings_pos = 1 AND delivery_pos IS NOT NULL").select(
        "source_file", F.col("over").cast("bigint").alias("over"), "delivery_pos",
        before("runs").alias("made"), before("legal").alias("bowled"), before("wickets").cast("int").alias("wickets_lost"),
    )
    return chased.join(matches, "source_file").select(
        "source_file", "season", "over", "delivery_pos",
        (F.col("target") + 1 - F.col("made")).alias("runs_needed"),
        (FULL_INNINGS - F.col("bowled")).cast("int").alias("balls_left"),
        "wickets_lost", "won",
    )


def chase_win_probability(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """How likely each chase after season ``LAST_TRAINING_SEASON`` was to succeed, before every ball.

    Runs still to come are about normal, with a mean that grows with the balls
    left, less with each wicket down, and a spread that grows with their root.
    So the features are mean, need and wickets in units of that spread.
    """
    spread = F.sqrt(F.greatest("balls_left", F.lit(0)) + 1)
    rows = chase_positions(docs, final_matches, corrections).withColumns({
        "pace": spread, "time": 1 / spread, "need": F.col("runs_needed") / spread, "exposure": F.col("wickets_lost") * spread,
        "label": F.col("won").cast("double"),
    })
    seen, new = rows.where(F.col("season") <= LAST_TRAINING_SEASON), rows.where(F.col("season") > LAST_TRAINING_SEASON)
    columns = ["source_file", "over", "delivery_pos", "runs_needed", "balls_left", "wickets_lost", "won"]
    if seen.isEmpty():
        return new.select(*columns, F.lit(0.5).alias("win_probability"))
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(CHASE_FEATURES), outputCol="features"), LogisticRegression(regParam=1e-4)]).fit(seen)
    return fitted.transform(new).select(*columns, vector_to_array("probability")[1].alias("win_probability"))
