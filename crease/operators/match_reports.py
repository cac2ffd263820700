"""Reports over the final match table (one row per fixture, all seasons).

Every report is a grouped aggregate with map-side partial aggregation, so a
team or umpire present in a third of all matches costs a handful of partial
rows per task, not a third of the table in one task.  Conditional counts
(``count_if``) replace the repeated scans and self-joins a per-report SQL
script would need.  Reports return unordered DataFrames; sort when showing.

Decided rows exclude the markers ``match_abandoned`` and ``no_result``.  The
formulas are the league's own: points count playoff wins, a tie won on the
eliminator counts as a win, the team count looks at ``team_1`` only, and a
toss choice never made leaves that total NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ABANDONED, NO_RESULT, ordered_pair, ratio

MARKERS = (ABANDONED, NO_RESULT)


def decided(col: str) -> Column:
    """``col`` is a real name: not NULL and not a marker."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*MARKERS)


def decided_matches(m: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a real name (NULL and the markers drop)."""
    return m.where(decided(column))


def team_wins(m: DataFrame) -> DataFrame:
    """Matches won per team over all seasons; a tie won on the eliminator counts."""
    return (
        decided_matches(m, "winning_team")
        .groupBy("winning_team")
        .agg(F.count(F.lit(1)).alias("matches_won"))
    )


def team_losses(m: DataFrame) -> DataFrame:
    """Matches lost per team over all seasons."""
    return (
        decided_matches(m, "losing_team")
        .groupBy("losing_team")
        .agg(F.count(F.lit(1)).alias("matches_lost"))
    )


def team_win_loss(m: DataFrame) -> DataFrame:
    """Teams with at least one win and one loss."""
    wins = team_wins(m).withColumnRenamed("winning_team", "team")
    losses = team_losses(m).withColumnRenamed("losing_team", "team")
    return wins.join(losses, on="team", how="inner").select("team", "matches_won", "matches_lost")


def season_points(m: DataFrame) -> DataFrame:
    """League points per season and team: two per win, playoff wins included, none for no result."""
    return (
        decided_matches(m, "winning_team")
        .groupBy("season", "winning_team")
        .agg(F.count(F.lit(1)).alias("matches_won"))
        .withColumn("points", F.col("matches_won") * 2)
    )


def teams_per_season(m: DataFrame) -> DataFrame:
    """Teams taking part per season, counted the league's way: distinct ``team_1`` only."""
    return m.groupBy("season").agg(F.count_distinct("team_1").alias("number_of_teams"))


def toss_summary(m: DataFrame) -> DataFrame:
    """Tosses won per team and the choices made; a choice never made leaves its count (and the total) NULL."""
    rows = m.where(decided("toss_winner") & decided("toss_decision"))
    bat = F.sum(F.when(F.col("toss_decision") == "bat", F.lit(1)))
    field = F.sum(F.when(F.col("toss_decision") == "field", F.lit(1)))
    return (
        rows.groupBy("toss_winner")
        .agg(bat.cast("long").alias("toss_win_bat"), field.cast("long").alias("toss_win_field"))
        .select(
            "toss_winner",
            (F.col("toss_win_bat") + F.col("toss_win_field")).alias("times_won"),
            "toss_win_bat",
            "toss_win_field",
        )
    )


def player_awards(m: DataFrame) -> DataFrame:
    """Awards per player with ``'<match_no>-<season>'`` items in (season, match_no) order."""
    awards = decided_matches(m, "player_of_match")
    items = F.array_sort(F.collect_list(F.struct("season", "match_no")))
    return awards.groupBy(F.col("player_of_match").alias("player_of_the_match")).agg(
        F.count(F.lit(1)).alias("number_of_times"),
        F.array_join(
            F.transform(items, lambda x: F.concat_ws("-", x["match_no"].cast("string"), x["season"].cast("string"))),
            " | ",
        ).alias("awarded_in"),
    )


def player_awards_by_season(m: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player within each season."""
    return (
        decided_matches(m, "player_of_match")
        .groupBy("season", "player_of_match")
        .agg(F.count(F.lit(1)).alias("number_of_times"))
    )


def matches_by_city(m: DataFrame) -> DataFrame:
    """Fixtures staged per city (rows with a venue), abandoned fixtures included."""
    return m.groupBy("city").agg(F.count("venue").alias("total_matches_played"))


def matches_by_venue(m: DataFrame) -> DataFrame:
    """Fixtures staged per (city, venue), abandoned fixtures included."""
    return m.groupBy("city", "venue").agg(F.count("venue").alias("total_matches_played"))


def venue_toss_split(m: DataFrame) -> DataFrame:
    """Per venue: toss choices to bat or field and the fixtures abandoned there."""
    decision = F.col("toss_decision")
    return (
        m.groupBy("venue")
        .agg(
            F.count_if(decision == "bat").alias("toss_win_bat"),
            F.count_if(decision == "field").alias("toss_win_field"),
            F.count_if(decision == ABANDONED).alias("match_abandoned"),
        )
        .select(
            "venue",
            (F.col("toss_win_bat") + F.col("toss_win_field") + F.col("match_abandoned")).alias("total_matches"),
            (F.col("toss_win_bat") + F.col("toss_win_field")).alias("toss_times"),
            "toss_win_bat",
            "toss_win_field",
            "match_abandoned",
        )
    )


def venue_stats(m: DataFrame) -> DataFrame:
    """Fixtures per (city, venue) beside the venue's toss split (repeated under each city)."""
    staged = matches_by_venue(m).where(F.col("venue").isNotNull())
    toss = venue_toss_split(m).where(F.col("venue").isNotNull())
    return staged.join(toss, on="venue", how="inner").select(
        "city",
        "venue",
        "total_matches_played",
        F.col("match_abandoned").alias("matches_abandoned"),
        "toss_times",
        F.col("toss_win_bat").alias("batting_happened_first"),
        F.col("toss_win_field").alias("fielding_happened_first"),
    )


def field_umpires(m: DataFrame) -> DataFrame:
    """``umpire_1`` and ``umpire_2`` stacked into one ``umpire`` column (one scan)."""
    return m.select(F.explode(F.array("umpire_1", "umpire_2")).alias("umpire"))


def umpire_stats(m: DataFrame) -> DataFrame:
    """Appearances by role in one pass: each row emits (name, role) for its four officials."""
    roles = F.array(
        F.struct(F.col("umpire_1").alias("name"), F.lit("field").alias("role")),
        F.struct(F.col("umpire_2").alias("name"), F.lit("field").alias("role")),
        F.struct(F.col("umpire_3").alias("name"), F.lit("third").alias("role")),
        F.struct(F.col("reserve_umpire").alias("name"), F.lit("reserve").alias("role")),
    )
    stood = m.select(F.inline(roles)).where(F.col("name").isNotNull() & (F.col("name") != ABANDONED))
    return (
        stood.groupBy(F.col("name").alias("umpire"))
        .agg(
            F.count_if(F.col("role") == "field").alias("as_primary_umpire"),
            F.count_if(F.col("role") == "third").alias("as_third_umpire"),
            F.count_if(F.col("role") == "reserve").alias("as_reserve_umpire"),
        )
        .where(F.col("as_primary_umpire") > 0)
    )


def season_standings(m: DataFrame) -> DataFrame:
    """League table per season: every team named in ``team_1`` or ``team_2``.

    Wins and losses count wherever the team is named as winner or loser, also
    on rows whose document lists one or three teams and so names neither side.
    """
    part = lambda name, role: F.struct(name.alias("team"), F.lit(role).alias("role"))
    second = F.when(~F.col("team_2").eqNullSafe(F.col("team_1")), F.col("team_2"))
    parts = F.array(part(F.col("team_1"), "side"), part(second, "side"), part(F.col("winning_team"), "won"), part(F.col("losing_team"), "lost"))
    role = F.col("role")
    return (
        m.select("season", "tie", "winning_team", F.inline(parts))
        .where("team IS NOT NULL")
        .groupBy("season", "team")
        .agg(
            F.count_if(role == "side").alias("played"),
            F.count_if(role == "won").alias("won"),
            F.count_if(role == "lost").alias("lost"),
            F.count_if((role == "side") & (F.col("tie") == 1)).alias("tied"),
            F.count_if((role == "side") & (F.col("winning_team") == NO_RESULT)).alias("no_result"),
            F.count_if((role == "side") & (F.col("tie") == -1)).alias("abandoned"),
        )
        .where("played > 0")
        .withColumn("points", F.col("won") * 2)
    )


def head_to_head(m: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams: fixtures, wins of each side and the rest."""
    rows = m.where(F.col("team_1").isNotNull() & F.col("team_2").isNotNull() & (F.col("team_1") != F.col("team_2")))
    a, b = ordered_pair(F.col("team_1"), F.col("team_2"))
    return (
        rows.select(a.alias("team_a"), b.alias("team_b"), "winning_team")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winning_team") == F.col("team_a")).alias("team_a_wins"),
            F.count_if(F.col("winning_team") == F.col("team_b")).alias("team_b_wins"),
        )
        .withColumn("undecided", F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins"))
    )


def toss_match_outcome(m: DataFrame) -> DataFrame:
    """Per season, how often the toss winner went on to win a decided match."""
    rows = m.where(decided("winning_team") & F.col("toss_winner").isNotNull())
    return (
        rows.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("toss_winner") == F.col("winning_team")).alias("toss_winner_won"),
        )
        .withColumn("share", ratio(F.col("toss_winner_won"), F.col("matches")))
    )


def umpire_pairs(m: DataFrame) -> DataFrame:
    """How often each unordered pair of on-field umpires stood together."""
    u1, u2 = F.col("umpire_1"), F.col("umpire_2")
    rows = m.where(u1.isNotNull() & u2.isNotNull() & (u1 != u2) & (u1 != ABANDONED) & (u2 != ABANDONED))
    a, b = ordered_pair(u1, u2)
    return rows.groupBy(a.alias("umpire_a"), b.alias("umpire_b")).agg(F.count(F.lit(1)).alias("matches"))


def margin_summary(m: DataFrame) -> DataFrame:
    """Per season: wins by runs and by wickets and the mean positive margins."""
    runs, wkts = F.col("outcome_by_runs"), F.col("outcome_by_wickets")
    return m.groupBy("season").agg(
        F.count_if(runs > 0).alias("wins_by_runs"),
        F.count_if(wkts > 0).alias("wins_by_wickets"),
        F.avg(F.when(runs > 0, runs)).alias("avg_runs_margin"),
        F.avg(F.when(wkts > 0, wkts)).alias("avg_wickets_margin"),
    )


def list_matches(m: DataFrame) -> DataFrame:
    """All matches by season, then match number."""
    return m.orderBy("season", "match_no")
