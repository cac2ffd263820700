"""Run rates, result checks and player impact on made-up matches worked out by hand."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from crease.operators import scores
from crease.plans import jobs
from crease.plans.warehouse import session_warehouse
from crease.sources.landed import parse_documents


def _innings(team, *balls, **more):
    """Each ball: runs, and maybe a kind of wicket or of extra."""
    deliveries = []
    for runs, *event in balls:
        ball = {"batter": f"{team} bat", "bowler": f"{team} foe", "runs": {"total": runs}}
        if event and event[0] in ("wides", "noballs"):
            ball["extras"] = {event[0]: 1}
        elif event:
            ball["wickets"] = [{"player_out": "x", "kind": kind} for kind in event]
        deliveries.append(ball)
    return {"team": team, "overs": [{"over": 0, "deliveries": deliveries}]} | more


@pytest.fixture(scope="module")
def docs(spark):
    outcomes = {
        "runs.json": ({"winner": "Ash", "by": {"runs": 3}}, [_innings("Ash", (4,), (1, "wides")), _innings("Elm", (2,), (0, *["bowled"] * 10))]),
        "wickets.json": ({"winner": "Elm", "by": {"wickets": 9}}, [_innings("Ash", (1,)), _innings("Elm", (2, "retired hurt"), (0, "caught"))]),
        "wrong.json": ({"winner": "Ash", "by": {"runs": 9}}, [_innings("Ash", (4,)), _innings("Elm", (2,))]),
        "tie.json": ({"result": "tie", "eliminator": "Elm"}, [_innings("Ash", (1,)), _innings("Elm", (1,)), _innings("Elm", (6,), super_over=True)]),
        "short.json": ({"winner": "Ash"}, [_innings("Ash", (1,))]),
        "none.json": ({"result": "no result"}, []),
        "idle.json": ({"winner": "Ash", "by": {"runs": 1}}, [_innings("Ash", (1,)), {"team": "Elm"}]),
    }
    rows = [(name, json.dumps({"info": {"dates": ["2008-04-18"], "outcome": outcome}, "innings": innings})) for name, (outcome, innings) in outcomes.items()]
    files = spark.createDataFrame([*rows, ("cut.json", "{")], "file_name string, content string")
    return parse_documents(files.withColumn("modified", F.current_timestamp()))


def test_results_are_checked_against_the_deliveries(docs):
    got = {r.source_file: tuple(r)[1:] for r in scores.reconcile_results(docs).collect()}
    assert got == {
        "runs.json": (1, "Ash", 5, "Elm", 2, 10, "agrees"),
        "wickets.json": (1, "Ash", 1, "Elm", 2, 1, "agrees"),
        "wrong.json": (1, "Ash", 4, "Elm", 2, 0, "differs"),
        "tie.json": (1, "Ash", 1, "Elm", 1, 0, "agrees"),
        "short.json": (1, None, None, None, None, None, "not_checked"),
        "none.json": (1, None, None, None, None, None, "not_checked"),
        "idle.json": (1, "Ash", 1, "Elm", 0, 0, "agrees"),
    }


def test_net_run_rate_counts_a_side_all_out_as_a_full_innings(spark, docs, odd_folder):
    final = spark.createDataFrame(
        [("runs.json", 1, "Ash"), ("wickets.json", 1, "Elm"), ("wrong.json", 1, None), ("tie.json", 1, "no_result"), ("short.json", 1, "Ash"), (None, 1, "match_abandoned")],
        "source_file string, season int, winning_team string",
    )
    no_rules = session_warehouse(spark, odd_folder).corrections
    no_rules = type(no_rules)(**(vars(no_rules) | {"name_aliases": no_rules.name_aliases.where("false")}))
    got = {r.team: tuple(r)[2:] for r in scores.net_run_rate(docs, final, no_rules).collect()}
    # Ash: 5 runs off 1 legal ball and 1 off 1; Elm: all out for 2, then 2 off 2 balls
    assert got == {"Ash": (2, 6, 2, 4, 122, 18 - 24 / 122), "Elm": (2, 4, 122, 6, 2, 24 / 122 - 18)}


def test_player_impact(spark, docs):
    final = spark.createDataFrame([("wrong.json",), ("short.json",)], "source_file string")
    got = {r.player: tuple(r)[1:] for r in scores.player_impact(docs, final).collect()}
    # first balls: 4 and 1 runs against an average of 2.5, which cancel out; the one second innings is its own average
    assert got == {"Ash bat": (2, 0.0, 0, 0.0), "Ash foe": (0, 0.0, 2, 0.0), "Elm bat": (1, 0.0, 0, 0.0), "Elm foe": (0, 0.0, 1, 0.0)}


def test_scorecards_hold_the_three_reports(spark, odd_folder):
    cards = jobs.publish_scorecards(spark, odd_folder)
    for column, report in (("innings", jobs.innings_summary), ("batting", jobs.batting_scorecard), ("bowling", jobs.bowler_overs)):
        rows = report(spark, odd_folder)
        shown = cards.select("season", "match_no", F.inline(column)).select(rows.columns)
        assert shown.exceptAll(rows).isEmpty() and rows.exceptAll(shown).isEmpty()
    first = cards.orderBy("season", "match_no").first()
    chosen = jobs.publish_scorecards(spark, odd_folder, season=first.season, match_no=first.match_no)
    assert chosen.collect() == [first]


def test_archive_is_stored_whole_and_again_the_same(spark, odd_folder):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    counts = sorted(map(str, jobs.build_archive(spark, odd_folder, root=root).collect()))
    assert sorted(map(str, jobs.build_archive(spark, odd_folder, root=root).collect())) == counts
    total = jobs.build_archive(spark, odd_folder, root=root).groupBy("table_name").agg(F.sum("row_count")).collect()
    reports = {
        "bronze_matches": jobs.ingest_matches, "bronze_deliveries": jobs.ingest_deliveries, "quarantine": jobs.validate_documents,
        "silver_matches": jobs.clean_matches, "silver_deliveries": jobs.clean_deliveries, "key_audit": jobs.audit_delivery_keys,
        "final_matches": jobs.publish_matches,
    }
    assert dict(map(tuple, total)) == {name: n for name, report in reports.items() if (n := report(spark, odd_folder).count())}
