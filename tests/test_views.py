"""Ad hoc SQL through the registered views."""

from __future__ import annotations

from crease.operators.clean import consolidate_seasons
from crease.plans import jobs
from crease.plans.views import register_views


def test_parameterised_sql_over_views(spark, small_folder):
    register_views(spark, small_folder)
    got = spark.sql(
        """WITH wins AS (SELECT season, winning_team, count(*) AS n FROM matches
                         WHERE winning_team NOT IN ('match_abandoned', 'no_result') GROUP BY 1, 2)
           SELECT season, winning_team, n FROM wins WHERE season = :season""",
        args={"season": 2},
    ).collect()
    expected = jobs.season_points(spark, small_folder).where("season = 2").collect()
    assert sorted((r.season, r.winning_team, r.n) for r in got) == sorted(
        (r.season, r.winning_team, r.matches_won) for r in expected
    )
    assert spark.sql("SELECT count(*) FROM deliveries").first()[0] == jobs.clean_deliveries(spark, small_folder).count()


def test_consolidate_seasons_keeps_every_row(spark, small_folder):
    silver = jobs.clean_matches(spark, small_folder)
    parts = [silver.where(f"season = {s}") for s in range(1, 16)]
    assert sorted(consolidate_seasons(*parts).collect()) == sorted(silver.collect())


def test_list_matches_is_ordered(spark, small_folder):
    rows = jobs.list_matches(spark, small_folder).select("season", "match_no").collect()
    keys = [(r.season, r.match_no) for r in rows]
    assert keys == sorted(keys) and len(keys) == jobs.publish_matches(spark, small_folder).count()


def test_field_umpires_stacks_both_columns(spark, small_folder):
    from pyspark.sql import functions as F

    from crease.operators.match_reports import field_umpires

    final = jobs.publish_matches(spark, small_folder)
    stacked = field_umpires(final)
    assert stacked.count() == 2 * final.count()
    expected = final.where(F.col("umpire_1") == "match_abandoned").count() + final.where(
        F.col("umpire_2") == "match_abandoned"
    ).count()
    assert stacked.where(F.col("umpire") == "match_abandoned").count() == expected


def test_command_line_runner_writes_a_job(spark, small_folder, tmp_path):
    from crease.__main__ import job_names, main

    assert "season_points" in job_names() and "team_elo_ratings" in job_names()
    out = str(tmp_path / "points")
    main(["season_points", small_folder, "--output", out])
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(jobs.season_points(spark, small_folder).collect())


def test_command_line_runner_passes_match_options(spark, small_folder, tmp_path):
    from crease.__main__ import main

    out = str(tmp_path / "one_match")
    main(["ball_by_ball", small_folder, "--season", "2", "--match-no", "3", "--output", out])
    got = spark.read.parquet(out)
    assert got.count() == jobs.ball_by_ball(spark, small_folder, season=2, match_no=3).count() > 0
    assert {r.season for r in got.collect()} == {2}
