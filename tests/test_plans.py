"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from crease.operators import clean
from crease.plans import jobs
from crease.plans.warehouse import Warehouse

REPORTS = [
    "team_wins", "season_points", "toss_summary", "player_awards", "venue_stats", "umpire_stats",
    "season_standings", "head_to_head", "innings_summary", "batting_scorecard", "bowler_overs",
    "bowling_figures", "batting_career", "fielding_summary", "partnerships", "over_progression",
    "player_index", "top_scorers_by_season", "top_innings_totals", "venue_scoring", "validate_documents",
    "duplicate_documents", "backfill_match_numbers",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, small_folder, name):
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_single_match_listing_prunes_seasons(spark, small_folder):
    text = plan_text(jobs.ball_by_ball(spark, small_folder, season=4, match_no=2))
    assert "PartitionFilters: [isnotnull(season" in text and "(season" in text


def test_ball_numbering_needs_no_shuffle_of_deliveries(spark, small_folder):
    wh = Warehouse.open(spark, small_folder)
    text = plan_text(clean.clean_deliveries(wh.bronze_deliveries(), wh.corrections))
    window_at = text.index("Window [row_number()")
    below = text[window_at:]
    scan_at = below.index("FileScan parquet spark_catalog")
    assert "Exchange hashpartitioning(source_file" not in below[:scan_at]


def test_per_innings_reports_need_no_shuffle(spark, small_folder):
    text = plan_text(jobs.extras_by_innings(spark, small_folder))
    assert "Exchange" not in text


@pytest.mark.parametrize(
    "name", ["top_innings_totals", "top_scorers_by_season", "highest_individual_scores", "partnership_records"]
)
def test_top_k_limits_before_the_shuffle(spark, small_folder, name):
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_versions_limited_before_the_shuffle(spark, small_folder):
    from crease.sources.landed import current_documents

    text = plan_text(current_documents(Warehouse.open(spark, small_folder).match_files()))
    assert "WindowGroupLimit [file_name" in text and "Partial" in text


def test_stored_layers_get_more_buckets_as_the_archive_grows(spark, odd_folder, monkeypatch):
    from crease.plans import warehouse

    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 40_000)
    wh = Warehouse(spark, odd_folder)
    assert wh.bucket_count == -(-wh.tables.match_file_bytes() // 40_000) > 8
    stored = wh.bronze_deliveries().inputFiles()
    bucket = [(f.split("season=")[1].split("/")[0], f.rsplit("_", 1)[1][:5]) for f in stored]
    assert len(bucket) == len(set(bucket))  # each task wrote one bucket


@pytest.mark.parametrize("name", ["wide_adjusted_balls", "innings_last_ball", "innings_summary"])
def test_innings_are_sorted_in_as_many_tasks_as_there_are_buckets(spark, small_folder, name):
    wh = Warehouse.open(spark, small_folder)
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    assert f", {wh.bucket_count}), REPARTITION_BY_NUM" in text


def test_player_impact_does_not_shuffle_deliveries(spark, small_folder):
    text = plan_text(jobs.player_impact(spark, small_folder))
    assert "SortMergeJoin [position" not in text and "SortMergeJoin [next" not in text


def test_scorecards_are_stored_compressed(spark, odd_folder):
    assert all(f.endswith(".json.gz") for f in jobs.publish_scorecards(spark, odd_folder).inputFiles())
