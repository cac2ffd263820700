"""Cheap estimates with a stated error bound.

Both use Spark's mergeable sketches, so each task summarises its rows and
only the sketches cross the shuffle: HyperLogLog++ for distinct counts
(relative standard deviation ``rsd``) and the Greenwald-Khanna summary behind
``percentile_approx`` (rank error ``1 / accuracy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.careers import innings_runs

# rsd 0.01 keeps the estimate within 5% with overwhelming probability.
DISTINCT_RSD = 0.01
# Rank error 1e-4 of the innings count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_batters(d: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return d.groupBy("season").agg(
        F.approx_count_distinct("batter_on_strike", rsd).cast("double").alias("distinct_batters")
    )


def approx_innings_quantiles(d: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    totals = innings_runs(d)
    q = F.percentile_approx("runs", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("season")
        .agg(q.alias("_q"))
        .select("season", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
    )
