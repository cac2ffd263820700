"""Changes of the match table applied to the older one; playoff chances against all outcomes."""

from __future__ import annotations

import datetime
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from crease.operators import ingest
from crease.operators.season_outlook import playoff_chances
from crease.plans import jobs
from crease.sources.landed import current_documents
from crease.sources.schema import LANDED_FILE
from crease.sources.tables import CORRECTION_TABLES

FINAL = "season int, match_date date, team_1 string, team_2 string, winning_team string"


def test_changes_lead_from_the_old_table_to_the_new(spark, odd_folder):
    after = jobs.publish_matches(spark, odd_folder)
    files = jobs.session_warehouse(spark, odd_folder).match_files()
    moment = files.agg(F.percentile_approx("modified", 0.7)).first()[0]
    before = jobs.match_table_at(spark, odd_folder, moment)
    changes = jobs.match_changes(spark, odd_folder, since=moment).persist()
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"added", "changed"}
    columns = after.columns
    stay = before.join(changes, ["season", "match_no"], "left_anti").select(columns)
    followed = stay.unionByName(changes.where("change <> 'removed'").select(columns))
    assert followed.exceptAll(after).isEmpty() and after.exceptAll(followed).isEmpty()
    for r in changes.where("change = 'changed'").collect():
        assert r.changed_columns == [c for c in columns if c in r.changed_columns] != []
    latest = files.agg(F.max("modified")).first()[0]
    assert jobs.match_changes(spark, odd_folder, since=latest).isEmpty()
    assert {r.source_file for r in jobs.match_table_at(spark, odd_folder, datetime.datetime(1990, 1, 1)).collect()} == {None}


def test_only_changed_documents_are_parsed_for_an_earlier_table(spark, tmp_path):
    for name in CORRECTION_TABLES:  # not read here, but a warehouse looks for their files
        spark.range(0).write.parquet(f"{tmp_path}/{name}.parquet")
    days = [datetime.datetime(2020, 1, d) for d in range(1, 5)]
    text = '{"info": {"dates": ["2020-01-01"], "city": "%s"}}'
    # made up for the test, one text deliberately cut off
    landed = [
        ("a.json", days[1], text % "old"), ("a.json", days[3], text % "new"), ("a.json", days[1], text % "old"),
        ("b.json", days[0], text % "same"), ("b.json", days[0], text % "same"), ("c.json", days[2], text % "late"),
        ("d.json", days[0], text % "whole"), ("d.json", days[2], text[:20]), ("e.txt", days[0], text % "other"),
    ]
    spark.createDataFrame(landed, LANDED_FILE).write.parquet(f"{tmp_path}/match_files.parquet")
    wh = jobs.session_warehouse(spark, str(tmp_path))
    for moment in (days[0] - datetime.timedelta(1), *days):
        expected = ingest.ingest_matches(current_documents(wh.match_files().where(F.col("modified") <= F.lit(moment))))
        assert sorted(map(str, wh.bronze_matches_at(moment).collect())) == sorted(map(str, expected.collect()))
    before = wh.bronze_matches_at(days[1])
    assert {(r.source_file, r.city) for r in before.collect()} == {("a.json", "old"), ("b.json", "same"), ("d.json", "whole")}
    plan = before._jdf.queryExecution().optimizedPlan().toString()
    assert "lengthOfJsonArray" in plan[:plan.index("Join Inner")]  # texts are looked into after the join
    assert "lengthOfJsonArray" not in plan[plan.index("Join Inner"):]


def exact_chances(points, matches):
    """Average over all results of ``matches`` and all orders of the lots."""
    found, orders = dict.fromkeys(points, 0), list(permutations(points))
    for winners in product(*matches):
        total = {t: p + 2 * winners.count(t) for t, p in points.items()}
        for order in orders:
            for t in sorted(order, key=lambda t: -total[t])[:4]:
                found[t] += 1
    return {t: n / len(orders) / 2 ** len(matches) for t, n in found.items()}


def test_chances_equal_all_outcomes(spark):
    day = lambda n: datetime.date(2020, 4, n)
    played = [(1, "A", "B", "B"), (1, "D", "C", "C"), (1, "E", "F", "no_result"), (2, "A", "C", "A"), (2, "B", "D", None), (3, "C", "A", "A"), (3, "F", "E", "F"), (3, "F", "A", "A")]
    rows = [(1, day(n), *match) for n, *match in played]
    other = [(1, day(9), "A", "B", "A"), (1, None, "A", "B", "A"), (1, day(2), "A", "A", "A"), (1, day(2), None, "A", "A"), (2, day(1), "X", "Y", "X")]
    playoffs = spark.createDataFrame([(1, "2020-04-09", 60)], "season int, match_date string, match_number int")
    got = {(r.season, r.match_date, r.team): r for r in playoff_chances(spark.createDataFrame(rows + other, FINAL), playoffs).collect()}
    assert len(got) == 3 * 6 + 2
    for n in (1, 2, 3):
        points = {t: 2 * sum(w == t for d, _, _, w in played if d <= n) for t in "ABCDEF"}
        later = [(a, b) for d, a, b, _ in played if d > n]
        for t, chance in exact_chances(points, later).items():
            r = got[1, day(n), t]
            assert (r.points, r.matches_left) == (points[t], sum(t in m for m in later))
            assert r.chance == pytest.approx(chance, abs=0.02)
    assert got[2, day(1), "Y"].chance == 1


def test_four_teams_go_through(spark, small_folder):
    sums = jobs.playoff_chances(spark, small_folder).groupBy("season", "match_date").agg(F.sum("chance").alias("places"), F.count("*").alias("teams"))
    assert sums.count() and sums.where("abs(places - least(teams, 4)) > 1e-6").isEmpty()
