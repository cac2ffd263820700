"""Predicting the match winner from facts known before the first ball.

Each decided match (a winner that is one of the two listed teams) becomes one
example: will ``team_1`` win?  Features are known before play: both teams,
the venue, the toss winner and its choice, and each team's win rate in the
seasons before the match's season (form carried over from past outcomes,
computed with a grouped aggregate and a running window per team).

Training uses every season before the latest one and the latest season is
held out, so the score is an honest forecast of an unseen season.  The model
is Spark ML's logistic regression, which trains with distributed gradient
aggregation; categorical columns are one-hot encoded by ``StringIndexer`` and
``OneHotEncoder`` fitted on the training rows (names unseen in training map
to an extra slot rather than failing).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.match_reports import decided

CATEGORICAL = ("team_1", "team_2", "venue", "toss_decision")
NUMERIC = ("toss_to_team_1", "team_1_form", "team_2_form", "team_1_seen", "team_2_seen")


def decided_fixtures(final_matches: DataFrame) -> DataFrame:
    """Matches won by one of their two listed teams, labelled 1.0 when ``team_1`` won."""
    m = final_matches.where(
        decided("winning_team")
        & F.col("team_1").isNotNull()
        & F.col("team_2").isNotNull()
        & (F.col("team_1") != F.col("team_2"))
        & F.col("winning_team").isin(F.col("team_1"), F.col("team_2"))
    )
    return m.withColumn("label", (F.col("winning_team") == F.col("team_1")).cast("double"))


def prior_form(fixtures: DataFrame) -> DataFrame:
    """Per (team, season): share of its decided matches won in all earlier seasons.

    ``form`` is 0.5 and ``seen`` 0 for a team with no earlier match.
    """
    sides = fixtures.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("team_1").alias("team"), F.col("label").alias("won")),
                F.struct(F.col("team_2").alias("team"), (1.0 - F.col("label")).alias("won")),
            )
        ).alias("side"),
    ).select("season", "side.team", "side.won")
    per_season = sides.groupBy("team", "season").agg(F.sum("won").alias("wins"), F.count(F.lit(1)).alias("games"))
    earlier = Window.partitionBy("team").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return per_season.select(
        "team",
        "season",
        F.coalesce(F.sum("wins").over(earlier) / F.sum("games").over(earlier), F.lit(0.5)).alias("form"),
        F.coalesce(F.sum("games").over(earlier), F.lit(0)).cast("double").alias("seen"),
    )


def match_features(final_matches: DataFrame) -> DataFrame:
    fixtures = decided_fixtures(final_matches)
    form = prior_form(fixtures)
    f1 = form.select(
        F.col("team").alias("team_1"), "season", F.col("form").alias("team_1_form"), F.col("seen").alias("team_1_seen")
    )
    f2 = form.select(
        F.col("team").alias("team_2"), "season", F.col("form").alias("team_2_form"), F.col("seen").alias("team_2_seen")
    )
    return (
        fixtures.join(f1, on=["team_1", "season"], how="left")
        .join(f2, on=["team_2", "season"], how="left")
        .withColumns(
            {
                "venue": F.coalesce(F.col("venue"), F.lit("unknown")),
                "toss_decision": F.coalesce(F.col("toss_decision"), F.lit("unknown")),
                "toss_to_team_1": (F.col("toss_winner") == F.col("team_1")).cast("double"),
            }
        )
        .fillna(0.0, subset=["toss_to_team_1"])
    )


def winner_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_index" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL], outputCols=[f"{c}_vector" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vector" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def match_winner_predictions(final_matches: DataFrame, holdout_season: int | None = None) -> DataFrame:
    """Forecasts for the held-out season (by default the latest), from a model trained on earlier seasons.

    One row per decided held-out match: the teams, ``p_team_1`` (forecast
    probability that ``team_1`` wins), ``predicted_winner``, the actual
    ``winning_team`` and ``correct``.
    """
    features = match_features(final_matches)
    if holdout_season is None:
        holdout_season = features.agg(F.max("season")).first()[0]
    train = features.where(F.col("season") < holdout_season).persist()
    try:
        fitted = winner_pipeline().fit(train)
    finally:
        train.unpersist()
    test = features.where(F.col("season") == holdout_season)
    scored = fitted.transform(test)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "season",
        "match_no",
        "team_1",
        "team_2",
        "venue",
        "toss_winner",
        "toss_decision",
        p1.alias("p_team_1"),
        F.when(p1 >= 0.5, F.col("team_1")).otherwise(F.col("team_2")).alias("predicted_winner"),
        "winning_team",
        (F.when(p1 >= 0.5, F.col("team_1")).otherwise(F.col("team_2")) == F.col("winning_team")).alias("correct"),
    )


def holdout_accuracy(predictions: DataFrame) -> float:
    """Share of held-out matches whose winner was forecast correctly."""
    row = predictions.agg(F.avg(F.col("correct").cast("double")).alias("accuracy")).first()
    return float(row["accuracy"]) if row["accuracy"] is not None else float("nan")
