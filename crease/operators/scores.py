"""Reports that score whole innings from the parsed documents: run rates, checks of results, player impact.

They count every delivery once and leave super overs out.  The documents are
stored clustered by source file, so innings are added up without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import NO_RESULT, apply_rewrites, ratio
from crease.operators.clean import with_alias_rules
from crease.operators.ingest import match_season
from crease.sources.tables import Corrections

FULL_INNINGS = 120  # legal balls; a side that is all out is counted as having faced them all
ALL_OUT = 10


def main_deliveries(docs: DataFrame) -> DataFrame:
    """One row per delivery of the main innings, which are counted from 0.

    An innings without deliveries keeps one row with a NULL ``delivery_pos``.
    """
    main = F.filter("doc.innings", lambda inn: ~F.coalesce(inn["super_over"], F.lit(False)))
    innings = docs.where("parsed").select("source_file", F.posexplode(main).alias("innings_pos", "inn"))
    overs = innings.select("source_file", "innings_pos", F.col("inn.team").alias("team"), F.posexplode_outer("inn.overs").alias("over_pos", "ov"))
    rows = overs.select("source_file", "innings_pos", "team", "over_pos", "ov.over", F.posexplode_outer("ov.deliveries").alias("delivery_pos", "d"))
    fair = (F.coalesce("d.extras.wides", F.lit(0)) == 0) & (F.coalesce("d.extras.noballs", F.lit(0)) == 0)
    fallen = F.filter("d.wickets", lambda w: ~w["kind"].eqNullSafe("retired hurt"))
    return rows.select(
        "source_file", "innings_pos", "team", "over_pos", "over", "delivery_pos", "d.batter", "d.bowler",
        F.coalesce("d.runs.total", F.lit(0)).alias("runs"),
        (F.col("delivery_pos").isNotNull() & fair).cast("int").alias("legal"),
        F.when(F.col("d.wickets").isNotNull(), F.size(fallen)).otherwise(0).alias("wickets"),
    )


def match_scores(docs: DataFrame) -> DataFrame:
    """Per document with main innings: ``innings``, their teams, runs, legal balls and wickets in order."""
    per_innings = main_deliveries(docs).groupBy("source_file", "innings_pos").agg(
        F.first("team").alias("team"), F.sum("runs").alias("runs"), F.sum("legal").alias("balls"), F.sum("wickets").alias("wickets")
    )
    innings = F.struct("innings_pos", "team", "runs", "balls", "wickets")
    return per_innings.groupBy("source_file").agg(F.sort_array(F.collect_list(innings)).alias("innings"))


def reconcile_results(docs: DataFrame) -> DataFrame:
    """Whether each document's winner and margin follow from its own deliveries.

    ``verdict`` is agrees, differs, or not_checked where no result was reached
    or there are not exactly two main innings.
    """
    results = docs.where("parsed").select("source_file", match_season(F.col("doc.info")).alias("season"), "doc.info.outcome")
    two = match_scores(docs).where(F.size("innings") == 2).select(
        "source_file", F.get("innings", F.lit(0)).alias("a"), F.get("innings", F.lit(1)).alias("b")
    )
    lead, winner = F.col("a.runs") - F.col("b.runs"), F.col("outcome.winner")
    agrees = (
        F.when(lead > 0, (winner == F.col("a.team")) & (F.col("outcome.by.runs") == lead))
        .when(lead < 0, (winner == F.col("b.team")) & (F.col("outcome.by.wickets") == ALL_OUT - F.col("b.wickets")))
        .otherwise(F.col("outcome.result") == "tie")
    )
    unchecked = F.col("a").isNull() | F.col("outcome.result").eqNullSafe("no result")
    return results.join(two, "source_file", "left").select(
        "source_file", "season",
        F.col("a.team").alias("first_team"), F.col("a.runs").alias("first_runs"),
        F.col("b.team").alias("second_team"), F.col("b.runs").alias("second_runs"), F.col("b.wickets").alias("second_wickets"),
        F.when(unchecked, "not_checked").when(agrees, "agrees").otherwise("differs").alias("verdict"),
    )


def completed_matches(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Decided matches of two main innings by different teams: source_file, season and the innings' totals ``a`` and ``b``."""
    decided = final_matches.where(F.col("winning_team") != NO_RESULT).select("source_file", "season")
    scores = with_alias_rules(match_scores(docs).where(F.size("innings") == 2).join(decided, "source_file"), corrections, "team")

    def side(position: int) -> Column:
        inn = F.get("innings", F.lit(position))
        balls = F.when(inn["wickets"] >= ALL_OUT, FULL_INNINGS).otherwise(inn["balls"])
        return F.struct(apply_rewrites(inn["team"], F.col("_team_rules")).alias("team"), inn["runs"].alias("runs"), balls.alias("balls"))

    return scores.select("source_file", "season", side(0).alias("a"), side(1).alias("b")).where("a.team != b.team")


def net_run_rate(docs: DataFrame, final_matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Runs per over scored less runs per over conceded, per season and team, over decided matches."""

    def view(own: str, other: str) -> Column:
        return F.struct(F.col(own).alias("own"), F.col(other).alias("other"))

    totals = (
        completed_matches(docs, final_matches, corrections)
        .select("season", F.inline(F.array(view("a", "b"), view("b", "a"))))
        .groupBy("season", F.col("own.team").alias("team"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("own.runs").alias("runs_for"), F.sum("own.balls").alias("balls_for"),
            F.sum("other.runs").alias("runs_against"), F.sum("other.balls").alias("balls_against"),
        )
    )
    rate = ratio(6 * F.col("runs_for"), F.col("balls_for")) - ratio(6 * F.col("runs_against"), F.col("balls_against"))
    return totals.withColumn("net_run_rate", rate)


def player_impact(docs: DataFrame, final_matches: DataFrame) -> DataFrame:
    """Runs each player added with the bat or saved with the ball, against the average from the same position.

    A position is the innings with the legal balls and wickets before the
    delivery; there are a few thousand, however many matches were played, so
    their averages are sent to the deliveries.
    """
    innings = Window.partitionBy("source_file", "innings_pos")
    order = innings.orderBy("over_pos", "delivery_pos")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    published = final_matches.select("source_file").distinct()
    rows = main_deliveries(docs).where("delivery_pos IS NOT NULL").join(published, "source_file", "left_semi").select(
        "source_file", "innings_pos", "over_pos", "delivery_pos", "batter", "bowler", "runs",
        F.struct("innings_pos", before("legal").alias("balls"), before("wickets").alias("wickets")).alias("position"),
        (F.sum("runs").over(innings) - before("runs")).alias("to_come"),
    )
    expected = rows.groupBy("position").agg(F.avg("to_come").alias("expected"))
    after = expected.select(F.col("position").alias("next"), F.col("expected").alias("expected_next"))
    valued = (
        rows.withColumn("next", F.lead("position").over(order)).join(F.broadcast(expected), "position").join(F.broadcast(after), "next", "left")
        .withColumn("value", F.col("runs") + F.coalesce("expected_next", F.lit(0.0)) - F.col("expected"))
    )

    def role(player: str, bats: int) -> Column:
        return F.struct(F.col(player).alias("player"), F.lit(bats).alias("bats"), F.col("value"))

    return (
        valued.select(F.inline(F.array(role("batter", 1), role("bowler", 0)))).where("player IS NOT NULL")
        .groupBy("player")
        .agg(
            F.count_if(F.col("bats") == 1).alias("balls_faced"),
            F.sum(F.when(F.col("bats") == 1, F.col("value")).otherwise(0.0)).alias("batting_impact"),
            F.count_if(F.col("bats") == 0).alias("balls_bowled"),
            F.sum(F.when(F.col("bats") == 0, -F.col("value")).otherwise(0.0)).alias("bowling_impact"),
        )
    )


def scorecards(summary: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """One row per match with its innings summary, batting and bowling cards as sorted lists."""
    match = ["season", "match_no"]

    def card(rows: DataFrame, name: str) -> DataFrame:
        entry = F.struct(*[c for c in rows.columns if c not in match])
        return rows.groupBy(*match).agg(F.sort_array(F.collect_list(entry)).alias(name))

    cards = card(summary, "innings")
    for rows, name in ((batting, "batting"), (bowling, "bowling")):
        found = card(rows, name)
        none = F.from_json(F.lit("[]"), found.schema[name].dataType)
        cards = cards.join(found, match, "left").withColumn(name, F.coalesce(name, none))
    return cards
