"""Runs a side can still expect, by balls left and wickets lost: the table behind fair targets for shortened matches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import ratio
from crease.operators.scores import FULL_INNINGS, completed_matches, main_deliveries
from crease.sources.tables import Corrections


def innings_positions(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Every position in the first innings of completed matches: its ``deliveries``, and the ``runs`` that followed them in all."""
    innings = Window.partitionBy("source_file").orderBy("over_pos", "delivery_pos")
    earlier, later = innings.rowsBetween(Window.unboundedPreceding, -1), innings.rowsBetween(0, Window.unboundedFollowing)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    matches = completed_matches(docs, final_matches, corrections).select("source_file")
    rows = main_deliveries(docs).where("innings_pos = 0 AND delivery_pos IS NOT NULL").join(matches, "source_file", "left_semi").select(
        (FULL_INNINGS - before("legal")).cast("int").alias("balls_left"),
        before("wickets").cast("int").alias("wickets_lost"),
        F.sum("runs").over(later).alias("to_come"),
    )
    return rows.groupBy("balls_left", "wickets_lost").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("to_come").alias("runs"))


def monotone_means(balls_left: np.ndarray, wickets_lost: np.ndarray, deliveries: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The values nearest to the mean runs of each position that never fall with more balls left and fewer wickets lost.

    Nearest by squares weighted with the deliveries.  A group of positions that
    starts out with one common mean is split where its better positions exceed
    that mean by the most runs, as long as any do; what is left are the exact
    levels.  The better positions of a split start at some number of balls for
    each number of wickets, and that number never falls with wickets.
    """
    balls, row = np.unique(balls_left, return_inverse=True)
    wickets, column = np.unique(wickets_lost, return_inverse=True)
    fitted, open_groups = np.empty(len(runs)), [np.arange(len(runs))] if len(runs) else []
    while open_groups:
        group = open_groups.pop()
        mean = runs[group].sum() / deliveries[group].sum()
        excess = np.zeros((len(wickets), len(balls) + 1))
        excess[column[group], row[group]] = runs[group] - mean * deliveries[group]
        gain = excess[:, ::-1].cumsum(axis=1)[:, ::-1]  # of all positions from a number of balls on
        for k in range(1, len(wickets)):
            gain[k] += np.maximum.accumulate(gain[k - 1])
        start = np.empty(len(wickets), int)
        start[-1] = gain[-1].argmax()
        for k in range(len(wickets) - 1, 0, -1):
            start[k - 1] = gain[k - 1, : start[k] + 1].argmax()
        better = row[group] >= start[column[group]]
        if gain[-1].max() > 1e-9 * (1 + runs[group].sum()) and better.any() and not better.all():
            open_groups += [group[better], group[~better]]
        else:
            fitted[group] = mean
    return fitted


def scoring_resources(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Runs to come for every position that occurs, and their share of those at an innings' start.

    Deliveries are added up by position across the cluster.  The fit runs in
    one task: there are about 1,300 positions, however many matches were played.
    """

    def fit(positions: pd.DataFrame) -> pd.DataFrame:
        columns = (positions[c].to_numpy() for c in ("balls_left", "wickets_lost", "deliveries", "runs"))
        return positions.drop(columns="runs").assign(runs_to_come=monotone_means(*columns))

    fitted = innings_positions(docs, final_matches, corrections).groupBy().applyInPandas(
        fit, "balls_left int, wickets_lost int, deliveries bigint, runs_to_come double"
    )
    start = F.max(F.when((F.col("balls_left") == FULL_INNINGS) & (F.col("wickets_lost") == 0), F.col("runs_to_come")))
    return fitted.withColumn("share", ratio(F.col("runs_to_come"), start.over(Window.partitionBy(F.lit(1)))))
