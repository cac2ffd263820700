"""Reports on small made-up inputs whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.functions.columns import apply_rewrites
from crease.operators import clean, innings, match_reports
from crease.sources.landed import parse_documents
from crease.sources.tables import Corrections

MATCHES = "season int, team_1 string, team_2 string, winning_team string, losing_team string, tie int"


def test_standings_count_wins_of_documents_that_name_no_side(spark):
    matches = spark.createDataFrame([
        (1, "Ash", "Elm", "Ash", "Elm", 0),
        (1, None, None, "Ash", "Oak", 0),  # a document with three teams names neither side
        (1, "Elm", "Elm", "no_result", "no_result", 0),
        (1, "Ash", "Elm", "-1", "-1", -1),
    ], MATCHES)
    got = {r.team: tuple(r)[2:] for r in match_reports.season_standings(matches).collect()}
    assert got == {"Ash": (2, 2, 0, 0, 0, 1, 4), "Elm": (3, 0, 1, 0, 1, 1, 0)}


def test_only_whole_documents_are_parsed(spark):
    whole = '{"info": {"city": "Ashton", "teams": ["A", "B"]}, "innings": []}'
    texts = [whole[:i] for i in range(len(whole))] + [whole + " x", whole + whole, f"{whole},{whole}", "[1]", "7"]
    rows = [(f"{i}.json", t) for i, t in enumerate(texts)] + [("good.json", whole), ("spaced.json", f"\n {whole} \n")]
    files = spark.createDataFrame(rows, "file_name string, content string").withColumn("modified", F.current_timestamp())
    parsed = {r.source_file for r in parse_documents(files).where("parsed").collect()}
    assert parsed == {"good.json", "spaced.json"}


def test_many_rules_and_java_patterns(spark):
    rules = spark.range(12_000).select(F.struct(F.concat(F.lit("^n"), "id", F.lit("$")).alias("pattern"), F.concat(F.lit("n"), F.col("id") + 1).alias("replacement")).alias("r"), "id")
    chain = rules.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", "r"))), lambda x: x["r"])).scalar()
    one = F.array(F.struct(F.lit(r"\p{Lu}x").alias("pattern"), F.lit("y").alias("replacement")))
    row = spark.createDataFrame([("n0", "aÉx")], "a string, b string").withColumn("chain", chain).select(apply_rewrites(F.col("a"), F.col("chain")), apply_rewrites(F.col("b"), one)).first()
    assert tuple(row) == ("n12000", "ay")


@pytest.fixture
def scored(spark):
    """One innings: a retirement, then two wickets on one ball; and a super over."""
    row = lambda pos, ball, wicket, a, b, runs, out=None, kind=None: ("1.json", pos, 0, ball, wicket, a, b, runs, out, kind)
    rows = [
        row(0, 0, None, "p", "q", 4), row(0, 1, 0, "p", "q", 1, "q", "retired hurt"), row(0, 2, None, "p", "r", 2),
        row(0, 3, 0, "p", "r", 1, "p", "run out"), row(0, 3, 1, "p", "r", 1, "r", "obstructing the field"), row(0, 4, None, "s", "t", 6),
        row(2, 0, 0, "p", "q", 6, "p", "bowled"),
    ]
    schema = "source_file string, innings_pos int, over int, delivery_pos int, wicket_pos int, batter_on_strike string, non_striker string, total int, player_out string, kind string"
    deliveries = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1 AS season", "5 AS match", "'2008-04-18' AS match_date", "'Ash' AS team_playing", "0 AS wides", "CAST(NULL AS INT) AS noballs"
    )
    empty = {
        "playoff_numbers": "season int, match_date string, match_number int",
        "abandoned_fixtures": "season int, source_number int, match_date string, city string, venue string, team_1 string, team_2 string",
        "name_aliases": "rule_order int, target string, pattern string, replacement string",
        "excluded_sources": "kind string, season int, source_file string, match_number int",
        "venue_city_fixes": "season int, venue string, city string",
        "date_fixes": "season int, from_date string, to_date string",
    }
    corrections = Corrections.from_frames({name: spark.createDataFrame([], schema) for name, schema in empty.items()})
    return clean.scored_deliveries(deliveries, corrections)


def test_fall_of_wickets(scored):
    got = [(r.wicket_no, r.score, r.over, r.ball, r.batsmen) for r in innings.fall_of_wickets(scored).orderBy("wicket_no").collect()]
    assert got == [(1, 8, 0, 4, "p"), (2, 8, 0, 4, "r")]


def test_partnership_records(scored):
    got = {r.wicket: (r.runs, r.balls, r.batter_a, r.batter_b) for r in innings.partnership_records(scored).collect()}
    assert got == {1: (5, 2, "p", "q"), 3: (6, 1, "s", "t")}


def test_phase_summary(scored):
    assert [tuple(r) for r in innings.phase_summary(scored).collect()] == [(1, "Ash", "powerplay", 1, 14, 2, 5, 14 * 6 / 5)]
