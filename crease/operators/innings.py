"""Scorecard reports over silver deliveries, for every match at once.

Each report is keyed by ``K = (season, match_no)`` and the batting team, so
one job covers every match and a filter on ``K`` gives a single scorecard.
Windows are partitioned by (match, team) or finer, so no task ever holds
more than one innings per group.  Wicket-repeated rows count as stored.

The league's own formulas are kept: run rate reads 15 overs and 1 ball as
15.1 overs, the wicket count is distinct ``player_out`` values minus the
``N/A`` placeholder, overs bowled count no-balls, and dismissals other than
run out, bowled and caught print ``not out`` on the scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import BOWLER_WICKET_KINDS, NOT_AVAILABLE, overs_text, ratio, two_places

K = ["season", "match_no"]


def numbered(d: DataFrame) -> DataFrame:
    """Silver rows that carry a match number."""
    return d.where(F.col("match_no").isNotNull())


def by_innings(d: DataFrame, slices: int | None) -> DataFrame:
    """Numbered rows, dealt by match and batting team into ``slices`` tasks if given.

    Left to itself, Spark sizes the tasks by compressed bytes, and many
    millions of deliveries may be sorted in one.
    """
    return numbered(d).repartition(slices, *K, "team_batting") if slices else numbered(d)


def _innings_measures() -> list:
    """Runs, wickets (distinct ``player_out`` values, ``N/A`` included, less one) and last over.

    The distinct values are gathered as a set: an innings has a dozen at
    most, and a set merges map-side in the same exchange as the sums, where
    a distinct count would need a second shuffle.
    """
    return [
        F.sum("team_runs").alias("runs_scored"),
        (F.size(F.collect_set("player_out")) - 1).cast("long").alias("wicket"),
        F.max("over").alias("over"),
    ]


def innings_totals(d: DataFrame) -> DataFrame:
    """Runs, wickets and last over per match and batting team, super overs merged in."""
    return numbered(d).groupBy(*K, F.col("team_batting").alias("team")).agg(*_innings_measures())


def wide_adjusted_balls(d: DataFrame, slices: int | None = None) -> DataFrame:
    """Ball number less one when the team's previous delivery was a wide (one row back)."""
    order = Window.partitionBy(*K, "team_batting").orderBy("over", "ball", "source_file")
    previous_wide = F.lag("extras_wide", 1).over(order)
    return by_innings(d, slices).select(
        *K,
        F.col("team_batting").alias("team"),
        "over",
        "ball",
        "source_file",
        F.when(previous_wide >= 1, F.col("ball") - 1).otherwise(F.col("ball")).cast("int").alias("adjusted_ball"),
    )


def innings_last_ball(d: DataFrame, slices: int | None = None) -> DataFrame:
    """Adjusted ball of the last row of each (K, team) in (over, ball, file) order."""
    return (
        wide_adjusted_balls(d, slices)
        .groupBy(*K, "team")
        .agg(F.max_by("adjusted_ball", F.struct("over", "ball", "source_file")).alias("ball"))
    )


def innings_summary(d: DataFrame, slices: int | None = None) -> DataFrame:
    """Runs, wickets, overs and balls reached, and run rate as printed text.

    Totals and the last adjusted ball come from one aggregate over the
    wide-adjusted rows, whose window already clusters them by match and
    team, so the whole summary costs a single shuffle.
    """
    order = Window.partitionBy(*K, "team_batting").orderBy("over", "ball", "source_file")
    previous_wide = F.lag("extras_wide", 1).over(order)
    adjusted = by_innings(d, slices).select(
        *K,
        "team_batting",
        "over",
        "ball",
        "source_file",
        "team_runs",
        "player_out",
        F.when(previous_wide >= 1, F.col("ball") - 1).otherwise(F.col("ball")).cast("int").alias("adjusted_ball"),
    )
    per_innings = adjusted.groupBy(*K, F.col("team_batting").alias("team")).agg(
        *_innings_measures(),
        F.max_by("adjusted_ball", F.struct("over", "ball", "source_file")).alias("_b"),
    )
    b = F.col("_b")
    full_over = b >= 6
    divisor = F.when(full_over, F.col("over") + 1).otherwise(
        F.concat(F.col("over").cast("string"), F.lit("."), b.cast("string")).try_cast("double")
    )
    rate = F.round(ratio(F.col("runs_scored"), divisor), 1)
    return per_innings.select(
        *K,
        "team",
        "runs_scored",
        "wicket",
        "over",
        F.when(full_over, F.lit(6)).otherwise(b).cast("int").alias("ball"),
        two_places(rate).alias("run_rate"),
    )


def batter_totals(d: DataFrame) -> DataFrame:
    """Runs and balls faced per (K, team, batter); wides are not faced, no-balls are."""
    return (
        numbered(d)
        .where(F.col("extras_wide") == 0)
        .groupBy(*K, F.col("team_batting").alias("team"), F.col("batter_on_strike").alias("batter"))
        .agg(F.sum("batter_on_strike_runs").alias("runs"), F.count(F.lit(1)).alias("balls"))
    )


def boundary_counts(d: DataFrame) -> DataFrame:
    """Fours and sixes off the bat per match and batter, run fours included."""
    runs = F.col("batter_on_strike_runs")
    return (
        numbered(d)
        .groupBy(*K, F.col("batter_on_strike").alias("batter"))
        .agg(F.count_if(runs == 4).alias("fours"), F.count_if(runs == 6).alias("sixes"))
    )


def dismissal_text(kind, primary, secondary, bowler):
    return (
        F.when(kind == "run out", F.concat(F.lit("run out ("), primary, F.lit("/"), secondary, F.lit(")")))
        .when(kind == "bowled", F.concat(F.lit("b "), bowler))
        .when(kind == "caught", F.concat(F.lit("c "), primary, F.lit(" b "), bowler))
    )


def dismissals(d: DataFrame) -> DataFrame:
    """Scorecard text for every wicket: run out, bowled and caught are written out, other kinds are NULL."""
    return (
        numbered(d)
        .where(F.col("player_out") != NOT_AVAILABLE)
        .select(
            *K,
            F.col("team_batting").alias("team"),
            "over",
            "ball",
            "source_file",
            F.col("player_out").alias("batsmen"),
            dismissal_text(
                F.col("kind"),
                F.col("fielder_involved_primary"),
                F.col("fielder_involved_secondary"),
                F.col("bowler"),
            ).alias("dismissal"),
        )
    )


def batting_scorecard(d: DataFrame) -> DataFrame:
    """Batter totals with every matching dismissal and the batter's boundaries."""
    totals = batter_totals(d)
    outs = dismissals(d).select(*K, F.col("batsmen").alias("batter"), "dismissal")
    bounds = boundary_counts(d)
    return (
        totals.join(outs, on=[*K, "batter"], how="left")
        .join(bounds, on=[*K, "batter"], how="left")
        .select(
            *K,
            "team",
            F.col("batter").alias("batsmen"),
            F.coalesce(F.col("dismissal"), F.lit("not out")).alias("dismissal"),
            F.col("runs").alias("runs_scored"),
            F.col("balls").alias("balls_faced"),
            two_places(ratio(F.col("runs"), F.col("balls")) * 100).alias("strike_rate"),
            "fours",
            "sixes",
        )
    )


def bowler_overs(d: DataFrame) -> DataFrame:
    """Overs bowled per match, batting side and bowler, printed as the league prints them (no-balls count)."""
    return (
        numbered(d)
        .where(F.col("extras_wide") == 0)
        .groupBy(*K, F.col("team_batting").alias("team"), "bowler")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*K, "team", "bowler", overs_text(F.col("_n")).alias("bowls_bowled"))
    )


def ball_by_ball(d: DataFrame, season: int, match_no: int) -> DataFrame:
    """Every silver row of one match (the season filter prunes stored partitions)."""
    return d.where((F.col("season") == season) & (F.col("match_no") == match_no))


def bowler_deliveries(d: DataFrame, season: int, match_no: int, bowler) -> DataFrame:
    """One bowler's non-wide deliveries in one match.

    ``bowler`` is a name or a one-row DataFrame with a ``bowler`` column.
    """
    rows = ball_by_ball(d, season, match_no).where(F.col("extras_wide") == 0)
    if isinstance(bowler, DataFrame):
        chosen = F.broadcast(bowler.select(F.col("bowler").alias("_chosen")).limit(1))
        return rows.join(chosen, on=F.col("bowler") == F.col("_chosen"), how="left_semi")
    return rows.where(F.col("bowler") == bowler)


def extras_by_innings(d: DataFrame) -> DataFrame:
    """Extras conceded per innings by kind, and their total."""
    kinds = {
        "wides": "extras_wide",
        "noballs": "extras_noball",
        "byes": "extras_bye",
        "legbyes": "extras_legbye",
        "penalty": "extras_penalty",
    }
    sums = [F.sum(F.col(c).cast("long")).alias(name) for name, c in kinds.items()]
    return (
        d.groupBy("source_file", F.col("team_batting").alias("team"))
        .agg(F.first("season").alias("season"), F.first("match_no").alias("match_no"), *sums)
        .withColumn("extras", sum((F.col(n) for n in kinds), F.lit(0).cast("long")))
    )


def over_progression(d: DataFrame) -> DataFrame:
    """Runs and wickets per over with running totals within each innings."""
    per_over = d.groupBy("source_file", F.col("team_batting").alias("team"), "over").agg(
        F.sum("team_runs").alias("runs"),
        F.count_if(F.col("player_out") != NOT_AVAILABLE).alias("wickets"),
    )
    upto = Window.partitionBy("source_file", "team").orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    return per_over.select(
        "source_file",
        "team",
        "over",
        "runs",
        "wickets",
        F.sum("runs").over(upto).alias("cumulative_runs"),
        F.sum("wickets").over(upto).alias("cumulative_wickets"),
    )


def _partnership_stands(d: DataFrame) -> DataFrame:
    """Partnerships with the season and match number of their file."""
    a = F.least("batter_on_strike", "batter_non_strike")
    b = F.greatest("batter_on_strike", "batter_non_strike")
    order = Window.partitionBy("source_file", "team_batting").orderBy("over", "ball")
    rows = d.select(
        "source_file", "team_batting", "season", "match_no", "over", "ball", "team_runs", "extras_wide",
        a.alias("batter_a"), b.alias("batter_b"),
    )
    first_row = F.row_number().over(order) == 1
    same_pair = F.lag("batter_a").over(order).eqNullSafe(F.col("batter_a")) & F.lag("batter_b").over(
        order
    ).eqNullSafe(F.col("batter_b"))
    flagged = rows.withColumn("_new", F.when(first_row | ~same_pair, 1).otherwise(0))
    with_no = flagged.withColumn(
        "partnership_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return with_no.groupBy(
        "source_file", F.col("team_batting").alias("team"), "partnership_no", "batter_a", "batter_b"
    ).agg(
        F.first("season").alias("season"),
        F.first("match_no").alias("match_no"),
        F.sum("team_runs").alias("runs"),
        F.count_if(F.col("extras_wide") == 0).alias("balls"),
    )


def partnerships(d: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows with the same pair at the crease (gaps and islands)."""
    return _partnership_stands(d).select(
        "source_file", "team", "partnership_no", "batter_a", "batter_b", "runs", "balls"
    )


def partnership_records(d: DataFrame) -> DataFrame:
    """The highest partnership for each wicket (first, second, ...), ties all kept.

    ``d`` are scored deliveries.  A stand lasts while the same pair bats; its
    wicket is one more than have fallen, so a pair that comes together after a
    retirement still plays for the same wicket.  ``rank() <= 1`` is limited per
    task before the shuffle.
    """
    order = Window.partitionBy("source_file", "innings_pos").orderBy("over", "delivery_pos", "wicket_pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pair = F.struct("batter_a", "batter_b")
    rows = d.select("*", (~F.lag(pair).over(order).eqNullSafe(pair)).cast("int").alias("_new"), (F.coalesce(F.sum("wicket").over(before), F.lit(0)) + 1).cast("int").alias("_wicket"))
    stands = (
        rows.withColumn("_stand", F.sum("_new").over(order))
        .groupBy("source_file", "innings_pos", "_stand", "batter_a", "batter_b")
        .agg(
            F.min("_wicket").alias("wicket"), F.sum("runs").alias("runs"), F.sum("non_wide").alias("balls"),
            *(F.first(c).alias(c) for c in ("team", "season", "match_no")),
        )
    )
    best = Window.partitionBy("wicket").orderBy(F.col("runs").desc_nulls_last())
    return (
        stands.withColumn("_rank", F.rank().over(best))
        .where(F.col("_rank") <= 1)
        .select("wicket", "runs", "balls", "batter_a", "batter_b", "team", "source_file", "season", "match_no")
    )


def bowling_scorecard(d: DataFrame) -> DataFrame:
    """Bowling card of every match: overs as printed, runs conceded, wickets and economy.

    One aggregate per (K, batting team, bowler) gives both the printed overs
    (non-wide deliveries, no-balls included, as the overs report counts them)
    and the legal balls behind the economy rate.
    """
    wide = F.col("extras_wide")
    legal = (wide == 0) & (F.col("extras_noball") == 0)
    conceded = F.col("batter_on_strike_runs") + wide + F.col("extras_noball")
    return (
        numbered(d)
        .groupBy(*K, F.col("team_batting").alias("team"), "bowler")
        .agg(
            F.count_if(wide == 0).alias("_n"),
            F.count_if(legal).alias("balls"),
            F.sum(conceded).cast("long").alias("runs_conceded"),
            F.count_if(F.col("kind").isin(*BOWLER_WICKET_KINDS)).alias("wickets"),
        )
        .select(
            *K,
            "team",
            "bowler",
            overs_text(F.col("_n")).alias("overs"),
            "balls",
            "runs_conceded",
            "wickets",
            ratio(F.col("runs_conceded") * 6, F.col("balls")).alias("economy"),
        )
    )


def fall_of_wickets(d: DataFrame) -> DataFrame:
    """Score at each wicket of every innings, in delivery order, from scored deliveries.

    ``score`` holds the innings' runs up to and including the delivery, once
    also where two wickets fell on it; ``ball`` is the delivery's place in its over.
    """
    upto = Window.partitionBy("source_file", "innings_pos").orderBy("over", "delivery_pos", "wicket_pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        d.withColumns({"wicket_no": F.sum("wicket").over(upto).cast("int"), "score": F.sum("runs").over(upto)})
        .where("wicket = 1")
        .select("source_file", "season", "match_no", "team", "wicket_no", "score", "over",
                (F.col("delivery_pos") + 1).alias("ball"), F.col("player_out").alias("batsmen"))
    )


def phase_of_over(over) -> F.Column:
    """Innings phase of an over counted from 0: powerplay 0-5, middle 6-14, death 15 on."""
    return F.when(over <= 5, F.lit("powerplay")).when(over <= 14, F.lit("middle")).otherwise(F.lit("death"))


def phase_summary(d: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and run rate per season, batting team and innings phase.

    ``d`` are scored deliveries, so super overs stay out.  ``run_rate`` is runs
    per six legal balls, NULL without a legal ball.
    """
    return (
        d.where(F.col("over").isNotNull())
        .groupBy("season", "team", phase_of_over(F.col("over")).alias("phase"))
        .agg(
            F.count_distinct("source_file", "innings_pos").alias("innings"),
            F.sum("runs").alias("runs"),
            F.sum("wicket").alias("wickets"),
            F.sum("legal").alias("legal_balls"),
        )
        .withColumn("run_rate", ratio(F.col("runs") * 6, F.col("legal_balls")))
    )
