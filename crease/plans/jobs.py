"""Runnable jobs: one function per report or table, each taking ``(spark, folder)``.

``folder`` holds the league archive as Parquet: ``match_files`` and the
correction tables.  Each job opens the archive's ``Warehouse`` (which stores
the parsed, bronze and silver layers once per session) and returns the
result as a DataFrame; nothing is collected.

Set ``spark.crease.root`` in the session to a shared folder to keep the layers
and the progress of the streams there, for later sessions to go on from.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import careers, clean, correction_usage as usage, document_values, estimates, ingest, innings, match_reports, ratings, scores, season_outlook
from crease.plans.warehouse import Warehouse, kept_root, session_warehouse
from crease.sources import sinks
from crease.sources.tables import CORRECTION_TABLES, read_table

# Match shown by the single-match listings when no other is chosen.
DEFAULT_SEASON = 1
DEFAULT_MATCH_NO = 1


def build_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store all tables in one lasting place and count their rows by season.

    The place is ``root``, else below ``spark.crease.root``, else below the
    session's SQL warehouse folder, which a cluster's executors share.
    """
    lake = spark.conf.get("spark.crease.root", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/crease"
    return Warehouse.open(spark, folder, root=root or kept_root(folder, lake)).row_counts()


# -- bronze -------------------------------------------------------------------
def ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze matches; files that cannot be used are stored in the quarantine table."""
    wh = session_warehouse(spark, folder)
    wh.quarantine()
    return wh.bronze_matches()


def ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).bronze_deliveries()


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).quarantine()


def document_fields(spark: SparkSession, folder: str) -> DataFrame:
    return document_values.document_fields(session_warehouse(spark, folder).contents())


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    return document_values.reupload_changes(session_warehouse(spark, folder).contents())


def abandoned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.abandoned_rows(session_warehouse(spark, folder).corrections.abandoned_fixtures)


def list_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.list_seasons(session_warehouse(spark, folder).bronze_matches())


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_documents(session_warehouse(spark, folder).bronze_matches())


# -- silver -------------------------------------------------------------------
def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).silver_matches()


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Silver deliveries; files whose rows still lack a key are stored in the audit table."""
    wh = session_warehouse(spark, folder)
    wh.key_audit()
    return wh.silver_deliveries()


def publish_matches(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).final_matches()


def backfill_match_numbers(spark: SparkSession, folder: str) -> DataFrame:
    wh = session_warehouse(spark, folder)
    return clean.backfill_match_numbers(wh.bronze_deliveries(), wh.corrections)


def audit_delivery_keys(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).key_audit()


def correction_usage(spark: SparkSession, folder: str) -> DataFrame:
    """What each hand-made correction still changes, to find those mistyped or no longer needed."""
    wh = session_warehouse(spark, folder)
    stored = {name: read_table(spark, folder, name) for name in CORRECTION_TABLES}
    return usage.correction_usage(wh.bronze_matches(), wh.silver_matches(), wh.corrections, stored)


def rebuild_season(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON, silver_path: str | None = None) -> DataFrame:
    """Clean one season again and replace it in the stored silver table, or in the one at ``silver_path``."""
    return session_warehouse(spark, folder).rebuild_season(season, silver_path)


# -- match reports ------------------------------------------------------------
def _final(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).final_matches()


def team_wins(spark, folder):
    return match_reports.team_wins(_final(spark, folder))


def team_losses(spark, folder):
    return match_reports.team_losses(_final(spark, folder))


def team_win_loss(spark, folder):
    return match_reports.team_win_loss(_final(spark, folder))


def season_points(spark, folder):
    return match_reports.season_points(_final(spark, folder))


def teams_per_season(spark, folder):
    return match_reports.teams_per_season(_final(spark, folder))


def toss_summary(spark, folder):
    return match_reports.toss_summary(_final(spark, folder))


def player_awards(spark, folder):
    return match_reports.player_awards(_final(spark, folder))


def matches_by_city(spark, folder):
    return match_reports.matches_by_city(_final(spark, folder))


def matches_by_venue(spark, folder):
    return match_reports.matches_by_venue(_final(spark, folder))


def venue_toss_split(spark, folder):
    return match_reports.venue_toss_split(_final(spark, folder))


def venue_stats(spark, folder):
    return match_reports.venue_stats(_final(spark, folder))


def umpire_stats(spark, folder):
    return match_reports.umpire_stats(_final(spark, folder))


def season_standings(spark, folder):
    return match_reports.season_standings(_final(spark, folder))


def head_to_head(spark, folder):
    return match_reports.head_to_head(_final(spark, folder))


def toss_match_outcome(spark, folder):
    return match_reports.toss_match_outcome(_final(spark, folder))


def player_awards_by_season(spark, folder):
    return match_reports.player_awards_by_season(_final(spark, folder))


def umpire_pairs(spark, folder):
    return match_reports.umpire_pairs(_final(spark, folder))


def margin_summary(spark, folder):
    return match_reports.margin_summary(_final(spark, folder))


def list_matches(spark, folder):
    return match_reports.list_matches(_final(spark, folder))


def team_elo_ratings(spark, folder):
    return ratings.team_elo_ratings(_final(spark, folder))


def match_winner_model(spark, folder):
    from crease.operators import model

    return model.match_winner_predictions(_final(spark, folder))


def match_table_at(spark: SparkSession, folder: str, moment: datetime) -> DataFrame:
    """The final match table as the files that had landed by ``moment`` make it."""
    wh = session_warehouse(spark, folder)
    return clean.publish_matches(clean.clean_matches(wh.bronze_matches_at(moment), wh.corrections), wh.corrections)


def match_changes(spark: SparkSession, folder: str, since: datetime | None = None) -> DataFrame:
    """What files landed after ``since`` changed in the final match table; by default, those of the last 30 days with files."""
    if since is None:
        latest = session_warehouse(spark, folder).match_files().agg(F.max("modified")).first()[0]
        since = (latest or datetime.now()) - timedelta(days=30)
    return season_outlook.match_changes(match_table_at(spark, folder, since), _final(spark, folder))


def playoff_chances(spark, folder):
    return season_outlook.playoff_chances(_final(spark, folder), session_warehouse(spark, folder).corrections.playoff_numbers)


def opponent_adjusted_ratings(spark, folder):
    from crease.operators import ball_models

    return ball_models.opponent_adjusted_ratings(session_warehouse(spark, folder).silver_deliveries())


def chase_win_probability(spark, folder):
    from crease.operators import ball_models

    wh = session_warehouse(spark, folder)
    return ball_models.chase_win_probability(wh.documents(), wh.final_matches(), wh.corrections)


def scoring_resources(spark, folder):
    from crease.operators import scoring_resources as resources

    wh = session_warehouse(spark, folder)
    return resources.scoring_resources(wh.documents(), wh.final_matches(), wh.corrections)


# -- delivery reports ---------------------------------------------------------
def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return session_warehouse(spark, folder).silver_deliveries()


def innings_totals(spark, folder):
    return innings.innings_totals(_silver(spark, folder))


def wide_adjusted_balls(spark, folder):
    return innings.wide_adjusted_balls(_silver(spark, folder), session_warehouse(spark, folder).bucket_count)


def innings_last_ball(spark, folder):
    return innings.innings_last_ball(_silver(spark, folder), session_warehouse(spark, folder).bucket_count)


def innings_summary(spark, folder):
    return innings.innings_summary(_silver(spark, folder), session_warehouse(spark, folder).bucket_count)


def batter_totals(spark, folder):
    return innings.batter_totals(_silver(spark, folder))


def boundary_counts(spark, folder):
    return innings.boundary_counts(_silver(spark, folder))


def dismissals(spark, folder):
    return innings.dismissals(_silver(spark, folder))


def batting_scorecard(spark, folder):
    return innings.batting_scorecard(_silver(spark, folder))


def bowler_overs(spark, folder):
    return innings.bowler_overs(_silver(spark, folder))


def ball_by_ball(spark, folder, season: int = DEFAULT_SEASON, match_no: int = DEFAULT_MATCH_NO):
    return innings.ball_by_ball(_silver(spark, folder), season, match_no)


def bowler_deliveries(spark, folder, season: int = DEFAULT_SEASON, match_no: int = DEFAULT_MATCH_NO, bowler=None):
    """One bowler's non-wide deliveries; by default the match's first bowler in name order."""
    d = _silver(spark, folder)
    if bowler is None:
        match = innings.ball_by_ball(d, season, match_no)
        bowler = match.where(F.col("bowler").isNotNull()).agg(F.min("bowler").alias("bowler"))
    return innings.bowler_deliveries(d, season, match_no, bowler)


def bowling_scorecard(spark, folder):
    return innings.bowling_scorecard(_silver(spark, folder))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    wh = session_warehouse(spark, folder)
    return clean.scored_deliveries(wh.bronze_deliveries(), wh.corrections)


def partnership_records(spark, folder):
    return innings.partnership_records(_scored(spark, folder))


def fall_of_wickets(spark, folder):
    return innings.fall_of_wickets(_scored(spark, folder))


def phase_summary(spark, folder):
    return innings.phase_summary(_scored(spark, folder))


def publish_scorecards(spark, folder, season: int | None = None, match_no: int | None = None, output: str | None = None):
    """Write one JSON document per match, of every match or of those chosen, and return them as stored (gzip-compressed)."""
    d = _silver(spark, folder)
    for column, value in (("season", season), ("match_no", match_no)):
        if value is not None:
            d = d.where(F.col(column) == value)
    cards = scores.scorecards(innings.innings_summary(d, session_warehouse(spark, folder).bucket_count), innings.batting_scorecard(d), innings.bowler_overs(d))
    path = output or sinks.new_table_folder(spark, "scorecards")
    cards.write.json(path, compression="gzip")
    return spark.read.schema(cards.schema).json(path)


def reconcile_results(spark, folder):
    return scores.reconcile_results(session_warehouse(spark, folder).documents())


def net_run_rate(spark, folder):
    wh = session_warehouse(spark, folder)
    return scores.net_run_rate(wh.documents(), wh.final_matches(), wh.corrections)


def player_impact(spark, folder):
    wh = session_warehouse(spark, folder)
    return scores.player_impact(wh.documents(), wh.final_matches())


def extras_by_innings(spark, folder):
    return innings.extras_by_innings(_silver(spark, folder))


def over_progression(spark, folder):
    return innings.over_progression(_silver(spark, folder))


def partnerships(spark, folder):
    return innings.partnerships(_silver(spark, folder))


def batting_career(spark, folder):
    return careers.batting_career(_silver(spark, folder))


def bowling_figures(spark, folder):
    return careers.bowling_figures(_silver(spark, folder))


def bowling_career(spark, folder):
    return careers.bowling_career(_silver(spark, folder))


def fielding_summary(spark, folder):
    return careers.fielding_summary(_silver(spark, folder))


def batter_vs_bowler(spark, folder):
    return careers.batter_vs_bowler(_silver(spark, folder))


def top_scorers_by_season(spark, folder):
    return careers.top_scorers_by_season(_silver(spark, folder))


def top_innings_totals(spark, folder):
    return careers.top_innings_totals(_silver(spark, folder))


def highest_individual_scores(spark, folder):
    return careers.highest_individual_scores(_silver(spark, folder))


def player_index(spark, folder):
    return careers.player_index(_silver(spark, folder))


def dismissal_kinds_by_season(spark, folder):
    return careers.dismissal_kinds_by_season(_silver(spark, folder))


def season_summary(spark, folder):
    return careers.season_summary(_silver(spark, folder))


def venue_scoring(spark, folder):
    wh = session_warehouse(spark, folder)
    return careers.venue_scoring(wh.silver_deliveries(), wh.final_matches())


def approx_distinct_batters(spark, folder):
    return estimates.approx_distinct_batters(_silver(spark, folder))


def approx_innings_quantiles(spark, folder):
    return estimates.approx_innings_quantiles(_silver(spark, folder))


# -- continuous ingestion -----------------------------------------------------
# The archive folder doubles as the landing folder: its landed-files table is
# streamed in as it stands.  Progress is kept below ``spark.crease.root``, so
# that a later call takes only new files; without it each call starts afresh.
LANDED_GLOB = "match_files*.parquet"


def _stream_root(spark: SparkSession, folder: str, name: str) -> str:
    kept = kept_root(folder, spark.conf.get("spark.crease.root", None))
    return f"{kept}/{name}" if kept else sinks.new_table_folder(spark, name)


def ingest_matches_stream(spark, folder):
    from crease.streaming import landing

    return landing.ingest_matches_stream(spark, folder, _stream_root(spark, folder, "ingest_matches_stream"), LANDED_GLOB)


def ingest_deliveries_stream(spark, folder):
    from crease.streaming import landing

    return landing.ingest_deliveries_stream(spark, folder, _stream_root(spark, folder, "ingest_deliveries_stream"), LANDED_GLOB)


def season_points_stream(spark, folder):
    from crease.streaming import landing

    return landing.season_points_stream(
        spark, folder, _stream_root(spark, folder, "season_points_stream"), session_warehouse(spark, folder).corrections, LANDED_GLOB
    )


def innings_totals_stream(spark, folder):
    from crease.streaming import landing

    return landing.innings_totals_stream(
        spark, folder, _stream_root(spark, folder, "innings_totals_stream"), session_warehouse(spark, folder).corrections, LANDED_GLOB
    )
