"""Bronze layer: landed documents to flat match and delivery tables.

Everything here is a projection or a generator over the parsed documents, so
it runs map-side with no shuffle.  Field-extraction rules:

* season: year of the first listed date, 2008 → 1 … 2022 → 15; other years
  have no season.
* team_1 is the second listed team and team_2 the first, both only when
  exactly two teams are listed.
* a 'no result' outcome gives ``no_result`` as winner and loser; otherwise
  the winner is the eliminator (super-over winner) if present, else the
  outcome winner, and the loser the first listed team other than the winner.
* margins are ``by.runs`` and ``by.wickets`` with the missing one 0, and
  both NULL when the outcome has no ``by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ABANDONED, NO_RESULT, listed, season_from_dates

BRONZE_MATCH_COLUMNS = (
    "source_file", "season", "match", "revision", "city", "venue", "team_1", "team_2",
    "toss_winner", "toss_decision", "umpire_1", "umpire_2", "umpire_3", "reserve_umpire",
    "match_referee", "winner", "loser", "tie", "outcome_by_runs", "outcome_by_wickets",
    "player_of_match", "date",
)

BRONZE_DELIVERY_COLUMNS = (
    "source_file", "season", "match", "over", "match_date", "team_playing", "batter_on_strike",
    "bowler", "byes", "legbyes", "noballs", "penalty", "wides", "non_striker", "batter", "extras",
    "total", "kind", "player_out", "fielders_1", "was_substitute_1", "fielders_2",
    "was_substitute_2", "fielders_3", "was_substitute_3", "innings_pos", "delivery_pos", "wicket_pos",
)


def match_season(info: Column) -> Column:
    return season_from_dates(info["dates"])


def match_number(info: Column) -> Column:
    """``event.match_number`` when it is an integer (number or numeric text), else NULL."""
    return info["event"]["match_number"].try_cast("int")


def match_date(info: Column) -> Column:
    """First listed date, as text (a two-day match keeps its first day)."""
    return listed(info["dates"], 0)


def match_teams(info: Column) -> tuple[Column, Column]:
    teams = info["teams"]
    two = F.size(teams) == 2
    return F.when(two, listed(teams, 1)), F.when(two, listed(teams, 0))


def match_outcome(info: Column) -> tuple[Column, Column]:
    outcome = info["outcome"]
    teams = info["teams"]
    no_result = outcome["result"] == "no result"
    winner = F.coalesce(outcome["eliminator"], outcome["winner"])
    others = F.filter(teams, lambda t: t != winner)
    loser = F.when(F.array_contains(teams, winner), listed(others, 0))
    return (
        F.when(no_result, F.lit(NO_RESULT)).when(teams.isNotNull(), winner),
        F.when(no_result, F.lit(NO_RESULT)).when(teams.isNotNull(), loser),
    )


def match_result_kind(info: Column) -> Column:
    result = info["outcome"]["result"]
    return F.when(result == "tie", F.lit("tie")).when(result == "no result", F.lit(NO_RESULT))


def match_margins(info: Column) -> tuple[Column, Column]:
    by = info["outcome"]["by"]
    return (
        F.when(by.isNotNull(), F.coalesce(by["runs"], F.lit(0))).cast("int"),
        F.when(by.isNotNull(), F.coalesce(by["wickets"], F.lit(0))).cast("int"),
    )


def match_award(info: Column) -> Column:
    return F.coalesce(
        listed(info["player_of_match"], 0),
        F.when(info["outcome"]["result"] == "no result", F.lit(NO_RESULT)),
    )


def ingest_matches(docs: DataFrame) -> DataFrame:
    """Bronze matches: one typed row per usable document.

    ``docs`` is the output of ``parse_documents``; unusable documents are
    left to ``validate_documents``.
    """
    info = F.col("doc.info")
    officials = info["officials"]
    team_1, team_2 = match_teams(info)
    winner, loser = match_outcome(info)
    by_runs, by_wickets = match_margins(info)
    return docs.where(F.col("parsed")).select(
        F.col("source_file"),
        match_season(info).alias("season"),
        match_number(info).alias("match"),
        F.col("doc.meta.revision").cast("int").alias("revision"),
        info["city"].alias("city"),
        info["venue"].alias("venue"),
        team_1.alias("team_1"),
        team_2.alias("team_2"),
        info["toss"]["winner"].alias("toss_winner"),
        info["toss"]["decision"].alias("toss_decision"),
        listed(officials["umpires"], 0).alias("umpire_1"),
        listed(officials["umpires"], 1).alias("umpire_2"),
        listed(officials["tv_umpires"], 0).alias("umpire_3"),
        listed(officials["reserve_umpires"], 0).alias("reserve_umpire"),
        listed(officials["match_referees"], 0).alias("match_referee"),
        winner.alias("winner"),
        loser.alias("loser"),
        match_result_kind(info).alias("tie"),
        by_runs.alias("outcome_by_runs"),
        by_wickets.alias("outcome_by_wickets"),
        match_award(info).alias("player_of_match"),
        match_date(info).alias("date"),
    )


def explode_innings(docs: DataFrame) -> DataFrame:
    """One row per innings, with its 0-based position; no innings, no row."""
    info = F.col("doc.info")
    return docs.where(F.col("parsed")).select(
        "source_file",
        match_season(info).alias("season"),
        match_number(info).alias("match"),
        match_date(info).alias("match_date"),
        F.posexplode(F.col("doc.innings")).alias("innings_pos", "inn"),
    )


def explode_overs(innings: DataFrame) -> DataFrame:
    return innings.select(
        "source_file", "season", "match", "match_date", "innings_pos",
        F.col("inn.team").alias("team_playing"),
        F.explode(F.col("inn.overs")).alias("ov"),
    )


def explode_deliveries(overs: DataFrame) -> DataFrame:
    return overs.select(
        "source_file", "season", "match", "match_date", "innings_pos", "team_playing",
        F.col("ov.over").alias("over"),
        F.posexplode(F.col("ov.deliveries")).alias("delivery_pos", "d"),
    )


def explode_wickets(deliveries: DataFrame) -> DataFrame:
    """One row per wicket; a delivery without wickets keeps one row with NULL position."""
    return deliveries.select("*", F.posexplode_outer(F.col("d.wickets")).alias("wicket_pos", "w"))


def flatten_delivery(rows: DataFrame) -> DataFrame:
    """Players, runs, extras, dismissal and the first three fielders as columns."""
    d, w = F.col("d"), F.col("w")
    fielders = w["fielders"]
    slots = []
    for i in range(3):
        slots += [
            listed(fielders, i)["name"].alias(f"fielders_{i + 1}"),
            listed(fielders, i)["substitute"].alias(f"was_substitute_{i + 1}"),
        ]
    return rows.select(
        "source_file", "season", "match", "over", "match_date", "team_playing",
        d["batter"].alias("batter_on_strike"),
        d["bowler"].alias("bowler"),
        d["extras"]["byes"].alias("byes"),
        d["extras"]["legbyes"].alias("legbyes"),
        d["extras"]["noballs"].alias("noballs"),
        d["extras"]["penalty"].alias("penalty"),
        d["extras"]["wides"].alias("wides"),
        d["non_striker"].alias("non_striker"),
        d["runs"]["batter"].alias("batter"),
        d["runs"]["extras"].alias("extras"),
        d["runs"]["total"].alias("total"),
        w["kind"].alias("kind"),
        w["player_out"].alias("player_out"),
        *slots,
        F.col("innings_pos").cast("int").alias("innings_pos"),
        F.col("delivery_pos").cast("int").alias("delivery_pos"),
        F.col("wicket_pos").cast("int").alias("wicket_pos"),
    )


def ingest_deliveries(docs: DataFrame) -> DataFrame:
    """Bronze deliveries: one row per delivery and wicket of every usable document.

    Four generators in one stage; no shuffle.  Text is kept exactly.
    """
    return flatten_delivery(explode_wickets(explode_deliveries(explode_overs(explode_innings(docs)))))


def validate_documents(latest_all: DataFrame, parsed: DataFrame) -> DataFrame:
    """Quarantine listing: one row per landed file and failed check.

    ``latest_all`` is the current version of every landed file (any name);
    ``parsed`` the parsed current ``.json`` documents.  A file that is not
    named ``.json`` or cannot be parsed gets only that reason; a parsed
    document gets one row for each of ``no_season``, ``team_count`` and
    ``no_match_number`` that applies.
    """
    not_json = latest_all.where(~F.col("file_name").endswith(".json")).select(
        F.col("file_name").alias("source_file"), F.lit("not_json_name").alias("reason"), "modified"
    )
    info = F.col("doc.info")
    teams = info["teams"]
    checks = F.array(
        F.when(~F.col("parsed"), F.lit("unparseable")),
        F.when(F.col("parsed") & match_season(info).isNull(), F.lit("no_season")),
        F.when(F.col("parsed") & F.coalesce(F.size(teams) != 2, F.lit(True)), F.lit("team_count")),
        F.when(F.col("parsed") & match_number(info).isNull(), F.lit("no_match_number")),
    )
    failed = parsed.select(
        "source_file", "modified", F.explode(F.filter(checks, lambda r: r.isNotNull())).alias("reason")
    ).select("source_file", "reason", "modified")
    return not_json.unionByName(failed)


def abandoned_rows(fixtures: DataFrame) -> DataFrame:
    """Bronze-shaped match rows for fixtures that never started and have no document."""
    marker = F.lit(ABANDONED)
    return fixtures.select(
        F.lit(None).cast("string").alias("source_file"),
        F.col("season").cast("int").alias("season"),
        F.col("source_number").cast("int").alias("match"),
        F.lit(None).cast("int").alias("revision"),
        F.col("city"),
        F.col("venue"),
        F.col("team_1"),
        F.col("team_2"),
        *[marker.alias(c) for c in (
            "toss_winner", "toss_decision", "umpire_1", "umpire_2", "umpire_3",
            "reserve_umpire", "match_referee", "winner", "loser",
        )],
        F.lit("-1").alias("tie"),
        F.lit(-1).cast("int").alias("outcome_by_runs"),
        F.lit(-1).cast("int").alias("outcome_by_wickets"),
        marker.alias("player_of_match"),
        F.col("match_date").cast("string").alias("date"),
    )


def list_seasons(bronze_matches: DataFrame) -> DataFrame:
    """Distinct non-NULL seasons of a table."""
    return bronze_matches.where(F.col("season").isNotNull()).select(F.col("season").cast("int")).distinct()


def duplicate_documents(bronze_matches: DataFrame) -> DataFrame:
    """Fixtures (date, venue, unordered team pair) described by two or more files.

    The file lists are gathered with a map-side partial aggregate; one
    fixture holds only the few files that describe it.
    """
    known = bronze_matches.where(
        F.col("date").isNotNull() & F.col("venue").isNotNull() & F.col("team_1").isNotNull() & F.col("team_2").isNotNull()
    )
    return (
        known.select(
            F.col("date").alias("match_date"),
            F.least("team_1", "team_2").alias("team_a"),
            F.greatest("team_1", "team_2").alias("team_b"),
            "venue",
            "source_file",
        )
        .groupBy("match_date", "team_a", "team_b", "venue")
        .agg(F.array_sort(F.collect_set("source_file")).alias("files"))
        .select("match_date", "team_a", "team_b", "venue", F.size("files").cast("long").alias("n_files"), "files")
        .where(F.col("n_files") >= 2)
    )
